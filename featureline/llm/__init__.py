"""Operators for preparing language-model training data: filtering, scanning,
deduplicating, tokenizing and scoring document collections."""
