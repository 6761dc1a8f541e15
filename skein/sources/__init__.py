"""Readers and writers: tables, text, CSV, Parquet, the topic store and commit log, Kafka options."""
