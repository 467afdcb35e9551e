"""Approximate queries backed by bounded-size sketches."""
