"""Job entry points. Each job takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also take `warehouse`, the output directory. If it is omitted, they use a
temporary warehouse under `spark.checkpoint.dir`. Each module has a companion `<module>_sql` with
equivalent DuckDB queries, which the tests use as the reference implementation.
"""
