"""End-to-end jobs that take input DataFrames and write to output locations.

Batch jobs run immediately. Streaming jobs return a `LiveJob` that has not been started.
"""
