"""Operators that prepare a text corpus for language model training.

They take document DataFrames with the columns ``doc_id`` (an integer) and ``text``, plus ``lang`` and
``source`` where needed. Nothing else in the library depends on this package.
"""
