"""Batch jobs.

Each job takes a SparkSession and the location of its inputs, and returns its result as a DataFrame. Jobs that
write data also take an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
