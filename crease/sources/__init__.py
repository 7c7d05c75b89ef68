"""Readers and writers: raw Parquet tables, CSV shards and info files,
versioned table storage, CSV and JDBC sinks."""
