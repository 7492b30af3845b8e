"""Entry points that run each job and report against a directory of Parquet tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Writes go to a temporary lake, never to
`data_dir`. Each `_SQL` constant is the DuckDB reference query for the preceding function, written
against views named after the tables.
"""
