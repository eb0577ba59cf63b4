"""Named queries over a directory of Parquet tables. Each takes a SparkSession and the directory path.

The companion `*_sql.py` modules define equivalent DuckDB queries, and the tests compare the results.
"""
