"""Machine learning queries: forecasts, suggestions, clusters, topics and embeddings."""
