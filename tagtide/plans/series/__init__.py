"""Queries that serve and transform the stored time series and leaderboards."""
