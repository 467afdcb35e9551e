"""Tests for the tagtide package."""
