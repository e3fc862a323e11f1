"""Operators that prepare text corpora and embeddings for training language models.

The rest of the library does not depend on this package.
"""
