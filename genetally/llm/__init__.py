"""Preparation of text corpora for training language models: cleaning, scoring, de-duplication, encoding."""
