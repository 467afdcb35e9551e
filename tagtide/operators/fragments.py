"""Split series into hourly JSON fragments and detect the changes to publish."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tagtide.functions.times import HOUR, ceil_time
from tagtide.operators.documents import POINT_SUM_SQL, point_sql

# `points` holds the exact points rendered in `body`; `digest` is their hash, for change detection.
FRAGMENT_SCHEMA = (
    "entity string, hour_end timestamp, status string, point_count bigint, count_sum bigint,"
    " body string, points array<struct<ts: timestamp, frequency: bigint, copies: bigint>>,"
    " digest binary"
)
FRAGMENT_KEY = ("entity", "hour_end")


def build_hourly_fragments(series: DataFrame) -> DataFrame:
    """Build one fragment of sorted points per entity and end-inclusive hour, without JSON text."""
    distinct_points = series.groupBy("entity", "ts", "frequency").agg(
        count("*").alias("copies")
    )
    return aggregate_fragments(with_hour_end(distinct_points))


def with_hour_end(points: DataFrame) -> DataFrame:
    """Add the `hour_end` of the fragment that each point belongs to."""
    return points.withColumn("hour_end", ceil_time("ts", HOUR))


def aggregate_fragments(distinct_points: DataFrame) -> DataFrame:
    """Like `build_hourly_fragments`, but for distinct points with `copies` and `hour_end`."""
    digest_input_sql = (
        "transform(points, p -> struct(unix_micros(p.ts), p.frequency, p.copies))"
    )
    return (
        distinct_points.groupBy(*FRAGMENT_KEY)
        .agg(
            expr("sum(copies) AS point_count"),
            expr(f"try_cast({POINT_SUM_SQL} AS bigint) AS count_sum"),
            expr("sort_array(collect_list(struct(ts, frequency, copies))) AS points"),
        )
        .withColumn("digest", expr(f"unhex(sha2(string({digest_input_sql}), 256))"))
    )


def diff_fragments(fragments: DataFrame, published: DataFrame) -> DataFrame:
    """Return the fragments that differ from `published`, as `FRAGMENT_SCHEMA` rows.

    `status` is `new`, `changed` or, if no points remain, `withdrawn`. Only keys and digests are
    read from the published fragments, and only the differing fragments are rendered.
    """
    published_digests = published.select(*FRAGMENT_KEY, col("digest").alias("known"))
    status_sql = "if(known IS NULL, 'new', if(digest IS NULL, 'withdrawn', 'changed'))"
    point_texts_sql = (
        f"transform(points, p -> {point_sql('p.ts', 'p.frequency', 'p.copies')})"
    )
    body_sql = (
        f"concat('[', trim(LEADING ',' FROM array_join({point_texts_sql}, '')), ']')"
    )
    return (
        fragments.join(published_digests, list(FRAGMENT_KEY), "full")
        .filter("digest IS DISTINCT FROM known")
        .selectExpr(
            "* EXCEPT (known)", f"{status_sql} AS status", f"{body_sql} AS body"
        )
    )


def explode_fragment_points(fragments: DataFrame) -> DataFrame:
    """Explode fragments back into the original series, including duplicates."""
    return (
        fragments.selectExpr("entity", "inline(points)")
        .selectExpr("*", "explode(sequence(1L, copies))")
        .select("entity", "ts", "frequency")
    )
