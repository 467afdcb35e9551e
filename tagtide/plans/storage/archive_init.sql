SELECT * FROM tweet_archive
