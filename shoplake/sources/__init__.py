"""Readers and writers: Parquet tables, Avro interchange files, external
tables, catalog tables with day partitions, and raw text lines."""
