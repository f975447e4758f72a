"""Preparation of text, vector and chat data for training language models."""
