"""Preparation of text corpora for language models: deduplication, filtering and encoding.

Nothing else in the package imports this subpackage.
"""
