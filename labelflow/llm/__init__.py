"""Operators that clean, filter, deduplicate and tokenize text corpora for model training."""
