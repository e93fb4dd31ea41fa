"""Operators that prepare documents for training language models: cleaning,
near-duplicate removal, scoring, tokenising and packing."""
