"""Parsing, decoding and filtering of feed messages."""
