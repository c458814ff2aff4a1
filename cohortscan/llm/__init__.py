"""Operators for preparing text corpora and vectors that train language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and the ready-made
query ``(spark, folder) -> DataFrame`` that applies it to the folder's tables.
"""
