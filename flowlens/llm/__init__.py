"""Operators that prepare text corpora and vectors for model training."""
