"""Validation of raw feeds and messages, and audits of warehouse tables."""
