"""Operators for building language-model training corpora from document, page and embedding tables."""
