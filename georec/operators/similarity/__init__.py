"""Exact similarity search over sparse and dense vectors."""
