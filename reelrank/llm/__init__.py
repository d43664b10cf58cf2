"""Operators that prepare text, pages and vectors for training language models.

Each module is one operator on DataFrames; `queries` applies them to whole
tables. Nothing else in the library imports this subpackage.
"""
