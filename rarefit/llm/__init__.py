"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Operators expect the standard column names (``doc_id``,
``text``, ``source`` and so on) and read only those, so extra columns do not affect them.
"""
