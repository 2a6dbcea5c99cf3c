"""Readers: stored tables, files by suffix, CSV text, seeds and inline rows."""
