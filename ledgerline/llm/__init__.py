"""Operators that prepare large text corpora for language-model training.

Each module holds one operator and a ``*_query(spark, folder)`` form that applies it to
whole tables.  Nothing else in the library imports this subpackage.
"""
