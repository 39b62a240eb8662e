"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and,
at its end, the job that applies it to a stored table.
"""
