"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one
operator with a general interface (DataFrames in, DataFrames out) and a job
``(spark, root) -> DataFrame`` that applies it to a whole table below ``root``.
"""
