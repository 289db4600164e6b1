"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this package. Unless documented otherwise, operators
take documents with ``doc_id`` and ``text`` columns, and words are delimited by ASCII whitespace.
"""
