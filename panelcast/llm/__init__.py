"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to
stored tables. The rest of the package does not depend on this one.
"""
