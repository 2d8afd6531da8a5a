"""Operators that prepare text, pages, vectors and conversations for training language models.

Each module holds one operator with a general interface over DataFrames and a
job of ``(spark, tables_dir)`` that applies it to a whole table.
"""
