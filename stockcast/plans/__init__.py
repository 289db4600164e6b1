"""End-to-end jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that also write files accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
