"""Readers and writers: Parquet tables, CSV at the edges, dated snapshots and upserts."""
