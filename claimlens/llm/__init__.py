"""Preparation of text corpora for language-model training: de-duplication, screening, scoring and packing."""
