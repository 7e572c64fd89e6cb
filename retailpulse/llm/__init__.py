"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text`` and whatever else it carries) and the query that reports on it.
Nothing outside this subpackage imports it.
"""
