"""Time ranges, cutoffs and common inputs for analyses of the recorded event."""

from pyspark.sql import DataFrame

from tagtide.functions.times import TimeRange, utc
from tagtide.operators.tweets import archived_tweets, occurrences, topic_tweets
from tagtide.sources.dataset import Dataset

EVENT_RANGE = TimeRange.parse("2024-10-19T22:00:00", "2024-10-20T06:00:00")
BACKFILL_RANGE = TimeRange.parse("2024-10-19T22:30:00", "2024-10-19T23:30:00")
BACKFILL_CUTOFF = utc("2024-10-19T22:45:00")
CONSUMER_PAUSE = utc("2024-10-20T02:00:00")
REPLAY_START = utc("2024-10-20T04:00:00")
TRAINING_CUTOFF = utc("2024-10-20T03:00:00")


class EventDataset(Dataset):
    """A dataset with convenience methods for reading parsed tweets."""

    def archived_tweets(self) -> DataFrame:
        """Return the valid tweets from the archive."""
        return archived_tweets(self.table("tweet_archive"))

    def topic_tweets(self) -> DataFrame:
        """Return the valid tweets from the topic."""
        return topic_tweets(self.table("tweet_topic"))

    def occurrences(self) -> DataFrame:
        """Return the entity occurrences in the archive, with each tweet's `id` and `author`."""
        return occurrences(self.archived_tweets(), "id", "author")
