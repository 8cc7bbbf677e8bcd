"""Batch jobs that load, merge and model the warehouse."""
