"""Operators that prepare text for training language models.

Each module holds one operator with a general interface: the caller names the
columns, and columns that the operator does not know pass through untouched.
Nothing outside this package imports it.
"""
