"""Operators that turn raw documents into training data for language models.

They work on tables with a ``doc_id`` and a ``text`` column. Nothing else in the library depends on them.
"""
