"""Predefined queries over a folder of archived file tables (see `quayside.sources.tables`).

Each query takes a SparkSession and that folder and returns a DataFrame. Queries that produce files
write them to a new folder under `spark.checkpoint.dir`. Constants ending in `_SQL` hold the DuckDB
equivalent of the adjacent query, used to verify its result independently.
"""
