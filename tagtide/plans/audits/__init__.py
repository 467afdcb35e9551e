"""Health checks for the feed, the loaders and the stored data."""
