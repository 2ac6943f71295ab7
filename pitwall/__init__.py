"""pitwall: PySpark ingestion and analytics for racing results and web-shop landings.

Everything is a DataFrame or Spark SQL job on stock Apache Spark:

* ``sources``   - file readers (CSV, JSON, Parquet, text), header-aware delimited reads,
                  file inventory and the unified reader with a rescued-data column.
* ``functions`` - column expressions: strict base64 text, JSON checks, time parsing.
* ``operators`` - DataFrame-to-DataFrame building blocks: value rescue, file lineage,
                  audit columns, standings, profiling, map folding.
* ``tables``    - writes: overwrite sinks, versioned tables with history and snapshots,
                  MERGE-style upserts and load-once (COPY INTO style) ingestion.
* ``streaming`` - streaming tables fed by newly arriving files.
* ``plans``     - the end-to-end jobs, each a function of ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
