"""Operators that prepare text for training language models: filtering, tagging, de-duplication, mixing and encoding.

Each module holds one operator on DataFrames; ``queries`` binds them to a
folder of stored tables. Nothing else in the library imports this package.
"""
