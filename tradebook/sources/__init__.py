"""Inputs: the Parquet input tables, CSV drop folders (batch and stream) and the seeds."""
