"""Replay a recorded topic at a controlled rate to reproduce a streaming job's output."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tagtide import schemas
from tagtide.functions.times import format_utc_hour
from tagtide.sources.folders import Folder, read_parquet_stream


class HourlyReplay:
    """Replays topic records as a stream, one hour of arrivals at a time."""

    def __init__(self, records: DataFrame, path: str) -> None:
        self._inbox = Folder(records.sparkSession, path).create()
        hourly_df = records.withColumn("hour", format_utc_hour("arrived_at"))
        self._waiting = self._inbox.stage(hourly_df.write.partitionBy("hour").parquet)

    def stream(self) -> DataFrame:
        """Read the released records as a stream."""
        return read_parquet_stream(
            self._inbox.spark, self._inbox.path, schemas.TOPIC_SCHEMA
        )

    def release_hours(self) -> Iterator[str]:
        """Atomically release one hourly partition to the stream per iteration and yield its hour."""
        for partition_name in self._waiting.names():
            hour = partition_name.removeprefix("hour=")
            (self._waiting / partition_name).move_to(self._inbox / hour)
            yield hour
