"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. ``sql/`` contains single-node reference SQL for the jobs with exact results.
"""
