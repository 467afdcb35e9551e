"""Late data handling, applied upstream of the stateful stages.

Spark's late-row metric is measured after partial aggregation and kept only in memory. The ingestion
stage therefore applies the watermark itself so it can report exactly what each batch dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size, timestamp_seconds, unix_millis, when

from tagtide.functions.windows import Windows
from tagtide.operators.parsing import IS_OK, rejects
from tagtide.streaming.intake import PANE_COUNTS_SCHEMA, count_by_pane
from tagtide.streaming.job import Batch, LiveJob

OPEN_PANE_COUNTS_SCHEMA = f"{PANE_COUNTS_SCHEMA}, closed_until bigint"
# `late` occurrences missed at least one of their windows, and `dropped` ones missed all.
LATE_REPORT_SCHEMA = (
    "batch bigint, closed_until timestamp, occurrences bigint, late bigint, dropped bigint,"
    " missed_windows bigint"
)


def _build_late_report(
    tweets: DataFrame, windows: Windows, watermark: int | None
) -> DataFrame:
    last_closed_slot = "NULL" if watermark is None else watermark // windows.slide
    missed_expr = (
        f"least(greatest({last_closed_slot} - first_slot + 1, 0), slots) AS missed"
    )
    return (
        tweets.select(size("entities").alias("cnt"), *windows.span("ts"))
        .selectExpr("cnt", "last_slot - first_slot + 1 AS slots", missed_expr)
        .selectExpr(
            "zeroifnull(sum(cnt)) AS occurrences",
            "zeroifnull(sum(if(missed > 0, cnt, 0))) AS late",
            "zeroifnull(sum(if(missed = slots, cnt, 0))) AS dropped",
            "zeroifnull(sum(cnt * missed)) AS missed_windows",
        )
    )


def open_tallies(
    job: LiveJob,
    windows: Windows,
    lateness: int | None,
    tweets: DataFrame,
    batch: Batch,
) -> DataFrame:
    """Return a batch's pane counts with the watermark as `closed_until`, in epoch seconds.

    The counts apply only to windows that end after the watermark, which is the latest event time
    of all earlier batches minus `lateness`. Unless `lateness` is `None` (unlimited), a late data
    report (`LATE_REPORT_SCHEMA`) is appended to the job's `reports` log.
    """
    watermark = None
    if lateness is not None:
        batch_max_ts = tweets.selectExpr("max(unix_seconds(ts))").first()[0]
        if (
            previous_max_ts := job.greatest_before("latest", batch, batch_max_ts)
        ) is not None:
            watermark = previous_max_ts - lateness
        report = _build_late_report(tweets, windows, watermark).select(
            lit(batch.number).cast("bigint").alias("batch"),
            timestamp_seconds(lit(watermark)).alias("closed_until"),
            "*",
        )
        job.log("reports").append(report, batch.tag)
    return count_by_pane(tweets, windows.pane).withColumn(
        "closed_until", lit(watermark).cast("long")
    )


def quarantine_late_tweets(
    job: LiveJob,
    tweets: DataFrame,
    batch: Batch,
    lateness: int | None,
    reason: str = "too_late",
) -> DataFrame:
    """Quarantine late tweets and return the rest.

    A tweet is late if it is at least `lateness` seconds behind the latest event time of earlier
    batches, so a downstream watermark with that delay drops nothing. `None` keeps all tweets.
    """
    if lateness is None:
        return tweets
    batch_max_ms = tweets.selectExpr("max(unix_millis(ts))").first()[0]
    previous_max_ms = lit(job.greatest_before("latest_ms", batch, batch_max_ms))
    is_late = unix_millis("ts") + 1000 * lateness <= previous_max_ms
    flagged_df = tweets.withColumn("status", when(is_late, reason).otherwise("ok"))
    content = "to_json(struct(tweet_id, original_id, unix_millis(ts) AS timestamp_ms, entities))"
    job.log("quarantine").append(
        rejects(flagged_df, "record_id", content), f"{batch.tag}-old"
    )
    return flagged_df.filter(IS_OK)
