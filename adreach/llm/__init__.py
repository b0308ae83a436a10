"""Preparation of text corpora for language-model training.

Each module holds one operation over a ``documents`` table (doc_id, text,
lang, source, n_chars): an operator that takes and returns DataFrames, and a
job of ``(spark, source_dir)`` that applies it to the whole table.
"""
