"""Readers and writers: typed raw exports, CSV with quarantine, Parquet snapshots."""
