"""Operators that turn a raw text corpus into training data for language models.

They read the columns ``doc_id``, ``text``, ``lang`` and ``source`` by name and ignore all others.
Nothing else in the library depends on this package.
"""
