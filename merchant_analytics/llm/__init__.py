"""Preparation of text, web pages and embeddings for training language models."""
