"""Jobs exposed as `(spark, data_dir)` functions that run on a directory of Parquet tables.

Queries never modify that directory. Jobs that write use a new store or working directory under
`spark.checkpoint.dir`, so queries can serve as dry runs, benchmarks and usage examples.
"""
