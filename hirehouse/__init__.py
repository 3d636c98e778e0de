"""Load, validate, back up and report on hiring records with Apache Spark.

``functions`` contains column expressions, ``sources`` readers and writers, ``operators`` batch
operations, ``streaming`` streaming jobs and ``plans`` end-to-end jobs over a dataset directory.
"""
