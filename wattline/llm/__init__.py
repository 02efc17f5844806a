"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` holds the
``(spark, root)`` functions that apply them to the stored tables with their
production parameters.  Nothing else in the library imports this package.
"""
