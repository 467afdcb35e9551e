"""A directory of tables recorded for one event, each stored as `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide import schemas
from tagtide.functions.terms import UNSET, TermList
from tagtide.sources.folders import read_parquet_stream

TABLE_SCHEMAS = {
    "tweet_archive": schemas.ARCHIVE_SCHEMA,
    "tweet_topic": schemas.TOPIC_SCHEMA,
    "tweet_envelopes": schemas.ENVELOPES_SCHEMA,
    "pull_responses": schemas.PULLS_SCHEMA,
    "entity_series": schemas.SERIES_SCHEMA,
    "series_snapshot": schemas.SERIES_SCHEMA,
    "count_lines": schemas.COUNT_LINES_SCHEMA,
    "top_pushes": schemas.PUSHES_SCHEMA,
    "dashboard_requests": schemas.REQUESTS_SCHEMA,
    "entity_groups": schemas.GROUPS_SCHEMA,
    "term_lists": schemas.TERM_LISTS_SCHEMA,
    "documents": schemas.DOCUMENTS_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_parquet_stream(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def term_list(self, name: str) -> TermList:
        """Return the named term list, or `UNSET` if it is not configured."""
        rows = self.table("term_lists").filter(col("list_name") == name).take(1)
        return TermList(rows[0].terms) if rows else UNSET
