"""Batch jobs that write tables or models to an output folder."""
