"""Preparation of text corpora for language-model training, as Spark jobs.

Filters (quality rules, web hosts), duplicates (documents, passages, vectors),
private data (secrets, personal data), conversations, tokens and packing.
"""
