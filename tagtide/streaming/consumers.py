"""Consumer groups: streaming jobs that each track their own offset in a topic."""

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.sources.folders import Folder
from tagtide.sources.offsets import EARLIEST_OFFSET, OffsetTopic, Segments
from tagtide.streaming.job import LiveJob

SEGMENTS_PER_BATCH = 1000
_POLL_SECONDS = 1
_POLLS_UNTIL_IDLE = 5


class ConsumerGroup:
    """Runs a `LiveJob` on an `OffsetTopic` in catch-up, follow or drain mode.

    `job_factory` builds the job from a record stream and must always use the same state directory.
    The stream covers only unconsumed segments, so startup and polling costs do not grow with the
    topic. The offset is saved after the job commits those segments; if the job stops in between,
    its checkpoint prevents them from being processed twice.

    A new group begins at the earliest record, or at the `start` offset or timestamp, inclusive.
    An existing group resumes from its saved offset and ignores `start`.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: OffsetTopic,
        state_dir: str,
        job_factory: Callable[[DataFrame], LiveJob],
        start: int | datetime | None = None,
        batch_limit: int | None = None,
    ) -> None:
        self._segments = Segments(spark, topic.path)
        self._build = job_factory
        self._batch_limit = batch_limit or SEGMENTS_PER_BATCH
        self._positions = Folder(spark, f"{state_dir}/positions")
        if isinstance(start, datetime):
            start = self._segments.offset_at(start)
        saved_start = Folder(spark, f"{state_dir}/start").pinned(
            EARLIEST_OFFSET if start is None else start
        )
        self._start = int(saved_start)
        self.position = max(map(int, self._positions.names()), default=self._start)
        self._next_segment = self._segments.number_of(self.position)

    def catch_up(self) -> "ConsumerGroup":
        """Process all available records, then stop."""
        segment_count = len(self._segments)
        while segment_ids := range(self._next_segment, segment_count)[
            : self._batch_limit
        ]:
            self._job(segment_ids).catch_up()
            self._next_segment = segment_ids.stop
            self.position = max(self.position, self._segments[segment_ids[-1]].last + 1)
            (self._positions / str(self.position)).create()
        return self

    def follow(self, until: Callable[[], bool] = lambda: False) -> "ConsumerGroup":
        """Process records as they are published, stopping when `until` returns true.

        While the topic is idle, the job runs with empty input so that its timers still fire.
        """
        empty_polls = 0
        while not until():
            empty_polls = 0 if self._has_news() else empty_polls + 1
            if not empty_polls:
                self.catch_up()
            elif empty_polls < _POLLS_UNTIL_IDLE:
                time.sleep(_POLL_SECONDS)
            else:
                self._job(range(0)).follow(lambda: self._has_news() or until())
        return self

    def drain(self) -> "ConsumerGroup":
        """Process all available records and flush the job's pending state."""
        self.catch_up()._job(range(0)).drain()
        return self

    def _has_news(self) -> bool:
        return self._segments.has(self._next_segment)

    def _job(self, segment_ids: range) -> LiveJob:
        return self._build(
            self._segments.stream(segment_ids).filter(col("record_id") >= self._start)
        )
