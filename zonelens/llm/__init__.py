"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and its job of
``(spark, root)``, which applies the operator to a whole table of the folder ``root``.
"""
