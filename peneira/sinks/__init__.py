"""Sinks that write to Parquet tables on shared storage or to a SQL database."""
