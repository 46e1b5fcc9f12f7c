"""Operators that turn web pages and raw documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``url`` and ``html`` columns. Operators
that add columns overwrite existing columns of the same name and preserve all others.
"""
