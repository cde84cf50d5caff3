"""Operators that prepare text for training language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Nothing else in the
library imports this package.
"""
