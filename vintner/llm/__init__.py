"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` has one function of
``(spark, folder)`` per operator that applies it to a whole stored table.
"""
