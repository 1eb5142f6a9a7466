"""The named jobs.  Each is a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the landed tables as ``{name}.parquet``.  Jobs that
write (streams, text reports) place their files under
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
