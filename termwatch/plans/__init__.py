"""Predefined jobs that run on a directory of source tables, each with the signature ``(spark, data_dir)``.

Jobs write any saved output to a new directory under ``spark.checkpoint.dir``. To customize the
output path or settings, call the underlying function or stage directly.
"""
