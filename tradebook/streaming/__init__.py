"""Structured Streaming jobs that keep a ledger current as export files and edits land."""
