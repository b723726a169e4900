"""Preparing a text corpus for training language models.

Each module holds one operator over a table of documents or pages. Operators
take DataFrames and column names; ``queries`` applies them to a folder of
Parquet tables. Nothing else in the library imports this subpackage.
"""
