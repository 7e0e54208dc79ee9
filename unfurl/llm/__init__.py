"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame transform, and a thin query of
``(spark, folder)`` that applies it to a whole table and derives digests.
Nothing else in the library imports this package.
"""
