"""Readers and writers: the Parquet tables and the line formats of the jobs."""
