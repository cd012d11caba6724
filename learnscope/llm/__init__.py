"""Operators that prepare web text and documents as training data for language models."""
