"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface and one thin job
``(spark, base_dir) -> DataFrame`` that applies it to a whole table with
production parameters.
"""
