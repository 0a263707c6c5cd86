"""Readers and writers: post tables, the post topic, landing Parquet, daily CSV, the report."""
