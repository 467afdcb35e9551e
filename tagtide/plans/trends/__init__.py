"""Entity counts and leaderboards from the archive."""
