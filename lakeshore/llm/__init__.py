"""Preparation of text corpora for language-model training: deduplication, filtering,
sanitisation, extraction, tokenization and packing of documents, and vector search.

Every operator takes DataFrames and parameters and returns a DataFrame; ``queries`` holds the
named queries that apply them to a folder of tables.
"""
