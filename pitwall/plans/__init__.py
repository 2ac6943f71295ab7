"""End-to-end jobs. Each public job is a function of ``(spark, source_dir)``."""
