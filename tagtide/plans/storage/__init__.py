"""Queries that load, repair and export the archive and the time series."""
