"""Operators that clean, de-duplicate, score, tokenize and pack text corpora for language-model training."""
