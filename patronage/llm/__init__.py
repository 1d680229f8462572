"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; ``queries`` applies them to
the landed ``documents``, ``benchmark``, ``labels`` and ``embeddings`` tables.
"""
