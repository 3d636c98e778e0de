"""End-to-end jobs over a dataset folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A dataset folder holds one ``<table>.parquet`` per table and is read-only. Jobs that write use
their own ``Workspace``. Each module has a companion ``<module>_sql`` that defines its expected
results in DuckDB SQL, and the tests compare the two.
"""
