"""Preparing text corpora for language-model training.

Each module is one operator over a ``documents`` table (doc_id, text, ...) and
ends with a function of (spark, table folder) that applies it to the whole table.
"""
