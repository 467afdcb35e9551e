"""Data quality checks that report what needs repair in the archive, the series and the cache."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tagtide.frames import (
    broadcast_if_small,
    checkpoint,
    repartition_small_scan,
    sum_by,
    union_all,
)
from tagtide.functions.ids import in_spans_sql
from tagtide.functions.times import HOUR, MICROS_PER_SECOND, TEN_MINUTES, floor_time
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.operators.archive import (
    build_delivery_report,
    get_first_deliveries,
    flatten_messages,
    filter_new_rows,
)
from tagtide.operators.counts import count_runs
from tagtide.operators.deliveries import explode_pulled_messages
from tagtide.operators.spans import split_into_blocks


def count_unarchived_tweets(tweets: DataFrame, archive: DataFrame) -> DataFrame:
    """Count the topic's archivable `tweets` and those `missing` from the archive per 10 minutes."""
    tweet_ids = (
        tweets.filter("tweet_id IS NOT NULL AND text IS NOT NULL")
        .groupBy("tweet_id")
        .agg(F.min("ts").alias("ts"))
    )
    return (
        tweet_ids.join(archive.select("id").distinct(), expr("tweet_id = id"), "left")
        .groupBy(floor_time("ts", TEN_MINUTES).alias("bucket_start"))
        .agg(
            count("*").alias("tweets"),
            expr("count_if(id IS NULL) AS missing"),
            expr("min(tweet_id) FILTER (WHERE id IS NULL) AS first_missing_id"),
        )
    )


def audit_pulls(pulls: DataFrame, archive: DataFrame) -> DataFrame:
    """Report what each non-empty pull would add to the archive, without loading it."""
    pulls = pulls.filter("size(received) > 0")
    flattened = flatten_messages(explode_pulled_messages(repartition_small_scan(pulls)))
    messages = checkpoint(flattened.select("delivery_id", "status", "id"))
    first_deliveries = get_first_deliveries(messages)
    added = filter_new_rows(
        first_deliveries,
        lambda spans: archive.filter(in_spans_sql("id", spans)),
        ["id"],
    )
    report = build_delivery_report(
        messages, added, pulls.selectExpr("pull_id AS delivery_id")
    )
    return report.withColumnRenamed("delivery_id", "pull_id")


def audit_series_drift(
    occurrences: DataFrame, series: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Reconcile stored points against counts recomputed from the occurrences, per hour.

    Keys are `agreeing` or `differing` if both sides have them, `missing` if they are only
    recomputed and `extra` if they are only stored. `repeated` keys are stored more than once.
    The recomputed side stays run-length encoded, so `missing` is the total run length minus the
    number of matched points.
    """
    if HOUR % windows.slide:
        raise ValueError("The window slide must divide an hour")
    hour_start = f"timestamp_seconds(block * {HOUR}) AS hour_start"
    runs = checkpoint(
        split_into_blocks(
            count_runs(occurrences, windows), HOUR // windows.slide
        ).selectExpr("* EXCEPT (block)", hour_start)
    )
    step = windows.slide * MICROS_PER_SECOND
    stored = (
        series.groupBy("entity", "ts")
        .agg(F.max("frequency").alias("frequency"), count("*").alias("copies"))
        .withColumn("hour_start", floor_time("ts", HOUR))
        .selectExpr(
            "*",
            f"if(unix_micros(ts) % {step} = 0, unix_micros(ts) div {step}, NULL) slot",
        )
    )
    join_condition = expr(
        "point.entity = run.entity AND point.hour_start = run.hour_start"
        " AND slot BETWEEN first_slot AND last_slot"
    )
    joined = stored.alias("point").join(
        runs.hint("merge").alias("run"), join_condition, "left"
    )
    return sum_by(
        ["hour_start"],
        joined.selectExpr(
            "point.hour_start",
            "int(cnt = frequency) AS agreeing",
            "int(cnt != frequency) AS differing",
            "-int(cnt IS NOT NULL) AS missing",
            "int(cnt IS NULL) AS extra",
            "int(copies > 1) AS repeated",
        ),
        runs.selectExpr("hour_start", "last_slot - first_slot + 1 AS missing"),
    )


def audit_cache_staleness(snapshot: DataFrame, series: DataFrame) -> DataFrame:
    """Count each cached entity's inconsistencies that survive a refresh and require a purge.

    Of its `cached` timestamps, `stale` ones now have a different frequency and `orphaned` ones are
    no longer in the series. `skipped` timestamps are stored and within the cached range, but are
    not cached.
    """
    cached_ranges = snapshot.groupBy("entity").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    stored = series.join(broadcast_if_small(cached_ranges), "entity").filter(
        "ts BETWEEN first_ts AND last_ts"
    )
    combined = union_all(
        snapshot.selectExpr("entity", "ts", "frequency AS shown"),
        stored.selectExpr("entity", "ts", "frequency AS actual"),
    )
    return (
        combined.groupBy("entity", "ts")
        .agg(F.max("shown").alias("shown"), F.max("actual").alias("actual"))
        .groupBy("entity")
        .agg(
            count("shown").alias("cached"),
            expr("count_if(shown != actual) AS stale"),
            expr("count_if(actual IS NULL) AS orphaned"),
            expr("count_if(shown IS NULL) AS skipped"),
        )
        .selectExpr("*", "stale + orphaned + skipped > 0 AS needs_purge")
    )
