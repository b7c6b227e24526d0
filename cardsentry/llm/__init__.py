"""Operators that clean, score, de-duplicate and mix text for language-model training."""
