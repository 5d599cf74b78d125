"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and
a thin job of ``(spark, source_dir)`` that applies it to a whole input table.
"""
