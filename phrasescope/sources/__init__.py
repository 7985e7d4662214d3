"""Readers: the raw Parquet tables, JSON document decoding, delimited text,
catalog tables and JDBC."""
