"""Ingest commerce events into a Parquet warehouse with Spark, maintain its tables and generate reports."""
