"""Operators that turn crawls, documents and conversations into training data for language models."""
