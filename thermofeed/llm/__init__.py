"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds one
short function per operator that applies it to a stored table. Nothing
outside this subpackage imports it.
"""
