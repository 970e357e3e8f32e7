"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. `documents` describes how these operators handle nulls, duplicate
rows and extra columns, and `queries` applies each operator to a directory of tables.
"""
