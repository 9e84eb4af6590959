"""Operators that prepare text corpora, conversations and embeddings for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to a folder of tables.
"""
