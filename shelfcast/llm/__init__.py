"""Preparation of language-model training data: text corpora, vectors and web archives."""
