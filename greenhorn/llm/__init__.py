"""Operators that prepare text for language model training: filtering, deduplication, tokenization and packing.

Each operator reads only the columns listed in its docstring; extra columns have no effect, regardless of their
names. Nothing else in the library depends on this package.
"""
