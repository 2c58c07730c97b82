"""Preparation of text, page and vector corpora for language-model training.

Each module holds one operator with its general interface and a function
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
