"""Operators that prepare text and vector corpora for language-model training."""
