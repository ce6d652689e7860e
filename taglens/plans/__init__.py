"""Spark jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also accept `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Most modules have a companion `_sql` module with equivalent DuckDB queries.
The tests validate each job against its reference query.
"""
