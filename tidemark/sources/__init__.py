"""Backups as DataFrames: from Parquet tables of lines and files, or from text directories."""
