"""Batch jobs that load whole funding years, and the refresh job that orchestrates the pipeline."""
