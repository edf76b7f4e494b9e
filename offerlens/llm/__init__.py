"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.  Texts are never truncated and rows never sampled or
dropped unless a function says that this is its purpose.
"""
