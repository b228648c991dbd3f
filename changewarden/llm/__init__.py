"""Operators that prepare text corpora for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Per-document
operators are column functions; cross-document operators take and return DataFrames. The rest of
the library does not depend on this package.
"""
