"""Column expressions for timestamps, windows, encodings, term lists, words and line formats."""
