"""Batch jobs that write output files or update stored tables."""
