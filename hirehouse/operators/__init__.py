"""Batch operators for DataFrames and tables: loading, ingestion, backups, audits and reports."""
