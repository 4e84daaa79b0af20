"""Sinks for loaded tables: a Parquet warehouse and relational databases."""
