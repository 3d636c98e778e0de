"""Readers and writers: Parquet and JDBC tables, CSV extracts, Avro files and scratch space."""
