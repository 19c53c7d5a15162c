"""Operators for preparing text corpora: duplicates, personal data, tokens, quality, language and order."""
