"""Readers and writers for datasets, text files, topics and stored tables."""
