"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with the columns of a ``documents`` table
(``doc_id``, ``text``, ``lang``, ``source``); columns it does not name are
ignored, so extra columns cannot clash with its own.
"""
