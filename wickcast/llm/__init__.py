"""Operators that turn raw text into training data for language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column; some operators also read
``lang`` and ``source``. A *word* is a sequence of characters other than ASCII whitespace. Nothing
else in the library depends on this package. See ``README.md`` in this directory for usage.
"""
