"""Operators that prepare text for training language models.

Each module holds one operator as a function over DataFrames and a thin query
of `(spark, folder)` that applies it to the `documents` table of a folder.
"""
