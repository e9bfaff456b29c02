"""Batch jobs. Each reads an input directory and returns its result as a DataFrame."""
