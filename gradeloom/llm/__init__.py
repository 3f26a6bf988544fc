"""Operators that prepare a corpus for training language models. Nothing else in the library imports them.

They take a DataFrame of documents with `doc_id bigint` and `text string` and read only the columns they
reference explicitly, so additional columns can have any name.
"""
