"""Readers and parsers of the raw inputs, and the curated table store."""
