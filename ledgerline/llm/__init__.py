"""Operators that prepare text corpora for language-model training.

Near-duplicate joins, duplicate-passage removal, toxicity and quality filters,
secret scans, tokenization and sequence packing, main-text extraction and
vector search. Nothing outside this package imports it.
"""
