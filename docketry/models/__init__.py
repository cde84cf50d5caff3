"""Staging and mart models, and the job that builds them."""
