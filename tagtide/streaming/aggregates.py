"""Stateful operators on pre-aggregated `(entity, ts, cnt)` streams, using Spark-managed state.

All except `totals` require a watermark on `ts` and emit each row once the watermark passes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    session_window,
    unix_micros,
    when,
)

from tagtide.functions.times import (
    HOUR,
    TEN_MINUTES,
    millis_between,
    period_number,
    add_seconds,
)
from tagtide.functions.windows import Windows

TWEET_OBSERVATIONS_SCHEMA = "id bigint, ts timestamp, as_retweet boolean, cnt bigint"

# A burst needs at least 3 occurrences in a bucket and at least 3x the preceding hour's mean.
BURST_MIN_COUNT = 3
BURST_FACTOR = 3
BURST_WINDOWS = Windows(HOUR + TEN_MINUTES, TEN_MINUTES)

RETWEET_SALT_BUCKETS = 4


def window_counts(
    pane_counts: DataFrame, windows: Windows, bundle: int = 1
) -> DataFrame:
    """Count occurrences per window and entity, returning `(window_end, entity, cnt)`.

    A row contributes only to windows that end after its `closed_until`.

    Each group of `bundle` consecutive windows shares one state row and is emitted when its last
    window closes. This delays the earlier windows but cuts state rows by a factor of almost
    `bundle`.
    """
    span = (bundle - 1) * windows.slide
    bundled_windows = Windows(windows.size + span, windows.slide + span)
    # Window ends and the event time `at` are offsets in seconds from the end of the bundle.
    offsets = range(-span, 1, windows.slide)
    sum_exprs = [
        f"sum(if(at >= {end - windows.size} AND past < {end}, cnt, 0))"
        for end in offsets
    ]
    window_end = f"timestamp_seconds(unix_seconds(window.end) - {span} + place * {windows.slide})"
    return (
        pane_counts.withColumn("window", bundled_windows.grouping("ts"))
        .selectExpr("*", "unix_seconds(ts) - unix_seconds(window.end) AS at")
        .selectExpr(
            "*", "greatest(at, closed_until - unix_seconds(window.end)) AS past"
        )
        .groupBy("window", "entity")
        .agg(expr(f"array({', '.join(sum_exprs)}) AS counts"))
        .selectExpr("window", "entity", "posexplode(counts) AS (place, cnt)")
        .filter("cnt > 0")
        .selectExpr(f"{window_end} AS window_end", "entity", "cnt")
    )


def totals(pane_counts: DataFrame) -> DataFrame:
    """Return each entity's running total `cnt` and latest event time `as_of`, for update mode."""
    return pane_counts.groupBy("entity").agg(
        F.sum("cnt").alias("cnt"), F.max("ts").alias("as_of")
    )


def bursts(pane_counts: DataFrame, windows: Windows = BURST_WINDOWS) -> DataFrame:
    """Detect spikes in entity counts, returning `(bucket_start, entity, cnt, baseline_cnt)`.

    The last slide of each window is the bucket and the rest is its baseline, so the window closes
    with the bucket. A row contributes only to windows that end after its `closed_until`.
    """
    bucket_seconds = windows.slide
    baseline_seconds = windows.size - windows.slide
    bucket_start = add_seconds("window.end", -bucket_seconds)
    in_bucket = col("ts") >= bucket_start
    return (
        pane_counts.withColumn("window", windows.grouping("ts"))
        .filter("closed_until IS NULL OR unix_seconds(window.end) > closed_until")
        .groupBy("window", "entity")
        .agg(
            F.sum(when(in_bucket, col("cnt")).otherwise(0)).alias("cnt"),
            F.sum(when(in_bucket, 0).otherwise(col("cnt"))).alias("baseline_cnt"),
        )
        .filter(f"cnt >= {BURST_MIN_COUNT}")
        .filter(
            f"cnt * {baseline_seconds} >= baseline_cnt * {BURST_FACTOR * bucket_seconds}"
        )
        .select(bucket_start.alias("bucket_start"), "entity", "cnt", "baseline_cnt")
    )


def explode_pane_bounds(pane_counts: DataFrame) -> DataFrame:
    """Emit rows for each pane's first and last event time, which suffice for sessionization."""
    return pane_counts.selectExpr(
        "entity", "stack(2, first_ts, 0L, ts, cnt) AS (ts, cnt)"
    )


def episodes(pane_bounds: DataFrame, gap_seconds: int = TEN_MINUTES) -> DataFrame:
    """Return `(entity, first_seen, last_seen, cnt)` sessions, split at gaps over `gap_seconds`."""
    return (
        pane_bounds.groupBy("entity", session_window("ts", f"{gap_seconds} seconds"))
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.sum("cnt").alias("cnt"),
        )
        .drop("session_window")
    )


def extract_tweet_observations(tweets: DataFrame) -> DataFrame:
    """Return when each ID was tweeted or retweeted (`as_retweet`) in a deduplicated batch.

    Retweets are pre-aggregated by timestamp to bound the rows a viral tweet sends to one task.
    """
    tweets = tweets.filter("tweet_id IS NOT NULL")
    retweets = (
        tweets.filter("original_id IS NOT NULL")
        .groupBy(col("original_id").alias("id"), "ts")
        .agg(lit(True).alias("as_retweet"), count("*").alias("cnt"))
    )
    return retweets.union(tweets.selectExpr("tweet_id", "ts", "false", "1L"))


def pickups(
    originals: DataFrame, retweets: DataFrame, max_delay: int = TEN_MINUTES
) -> DataFrame:
    """Join originals to their early retweets, returning `(tweet_id, ts, retweets, first_delay_ms)`.

    Both streams come from `extract_tweet_observations`. Only retweets within `max_delay` seconds
    after the original count; either side may arrive first. To limit skew from viral tweets, the
    join key includes a time period and a salt, and originals are replicated across both.
    """
    period = period_number("ts", max_delay)
    all_salts = lit(list(range(RETWEET_SALT_BUCKETS)))
    salt = pmod(F.hash(unix_micros("ts")), lit(RETWEET_SALT_BUCKETS))
    retweets = retweets.withColumns({"period": period, "lane": salt})
    originals = originals.withColumn("period", explode(array(period, period + 1)))
    originals = originals.withColumn("lane", explode(all_salts))
    join_condition = expr(
        "retweet.id = original.id AND retweet.period = original.period"
        " AND retweet.lane = original.lane AND retweet.ts >= original.ts"
        f" AND retweet.ts <= original.ts + INTERVAL {max_delay} SECONDS"
    )
    return (
        originals.alias("original")
        .join(retweets.alias("retweet"), join_condition)
        .select(
            col("original.id").alias("tweet_id"),
            "original.ts",
            "retweet.cnt",
            millis_between("original.ts", "retweet.ts").alias("delay"),
        )
        .groupBy("tweet_id", "ts")
        .agg(F.sum("cnt").alias("retweets"), F.min("delay").alias("first_delay_ms"))
    )
