"""Ready-made rule suites and the jobs built on them.

Each job takes a SparkSession and a folder of Parquet tables and returns a
DataFrame; jobs that write reports also take the report folder.
"""
