"""Spark jobs that load, model, validate and analyse versioned filings and their service lines."""

__version__ = "0.1.0"
