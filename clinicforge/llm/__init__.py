"""Whole-corpus jobs that prepare training data for language models."""
