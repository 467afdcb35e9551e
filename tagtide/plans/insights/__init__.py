"""Reports on volume, authors, retweets and words."""
