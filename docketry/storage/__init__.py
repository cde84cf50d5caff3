"""Parquet tables and the store folder that holds them."""
