"""Corpus preparation for language-model training data.

One module per operator. Each takes and returns DataFrames and has a function
of ``(spark, tables)`` that applies it to a folder of Parquet tables.
"""
