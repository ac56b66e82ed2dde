"""Operators for preparing text corpora: quality, duplicates, leaks, tokens, chat turns."""
