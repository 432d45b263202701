"""End-to-end jobs.

Each job takes a SparkSession and the folder that holds the input tables (one
Parquet dataset per table name) and returns a DataFrame; jobs that persist
results also take the output path. Nothing here names a particular folder.
"""
