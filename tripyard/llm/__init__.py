"""Operators for preparing language-model training data.

Each module holds one operator as functions of DataFrames and one job of
``(spark, folder)`` that applies it to the folder's tables. Nothing else in
the package imports this subpackage.
"""
