"""Operators that clean, score, order and pack text for language-model training."""
