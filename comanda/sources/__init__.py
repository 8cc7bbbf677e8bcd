"""Readers for CSV feeds, archived files, delivery messages and table snapshots."""
