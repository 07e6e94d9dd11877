"""Shared utilities for corpus operators: tokenization, hashing, filters, joins and sampling."""
