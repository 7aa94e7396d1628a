"""Preparation of text, conversations and vectors for training language models."""
