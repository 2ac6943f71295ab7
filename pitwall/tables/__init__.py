"""Writes: overwrite sinks, versioned tables, upserts and load-once ingestion."""
