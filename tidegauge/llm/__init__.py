"""Operators that prepare a text corpus for training a language model.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. It
reads only the columns listed in its docstring, so other columns can have any name. Empty input
produces empty output. Nothing else in the library imports this package.
"""
