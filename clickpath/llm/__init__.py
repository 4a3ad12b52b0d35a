"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents or web pages; ``jobs``
applies them to stored tables.
"""
