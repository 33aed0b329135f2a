"""Operators that prepare a text corpus for training a language model.

Each operator takes and returns DataFrames, and ``queries`` applies them to the tables in a data
folder. Nothing else in the library depends on this subpackage.
"""
