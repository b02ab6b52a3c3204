"""Readers and writers: CSV archives, Parquet tables, message topics and scratch space."""
