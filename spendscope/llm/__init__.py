"""Preparation of text corpora for language-model training.

Each module holds one operator on a DataFrame of documents or pages and the
job ``(spark, folder)`` that applies it to a whole table. Nothing outside
this package imports it.
"""
