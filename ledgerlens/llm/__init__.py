"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents or conversations,
and a ``run_*`` job of ``(spark, base_dir)`` that applies it to a whole table.
"""
