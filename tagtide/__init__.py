"""Find what is trending in a stream of tweets, with Spark batch and streaming jobs."""

__version__ = "0.1.0"
