"""Batch jobs that validate, count, summarise or export a bounded input."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from tagtide.frames import checkpoint, checkpoint_and_aggregate, repartition_small_scan
from tagtide.functions.lines import count_line
from tagtide.functions.terms import UNSET, TermList
from tagtide.operators import series, sketches, text
from tagtide.operators.counts import entity_counts
from tagtide.operators.leaderboards import board_lines, rank_counts
from tagtide.operators.parsing import IS_OK, rejects
from tagtide.operators.tweets import occurrences, parse_tweets, summarize_tweets
from tagtide.sources.folders import BatchLog, new_batch_tag
from tagtide.sources.text import write_lines

logger = logging.getLogger(__name__)


def _store(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def validate_records(
    records: DataFrame, quarantine_dir: str, strict: bool = False
) -> DataFrame:
    """Return a summary of each topic record. Quarantine invalid records, or fail if `strict`."""
    parsed_df = parse_tweets(repartition_small_scan(records), strict=strict)
    parsed_df = parsed_df.selectExpr("*", f"if({IS_OK}, NULL, payload) AS content")
    summaries = checkpoint(summarize_tweets(parsed_df, "record_id", "content"))
    BatchLog(quarantine_dir).append(
        rejects(summaries, "record_id", "content"), new_batch_tag()
    )
    return summaries.drop("content")


def count_entities(documents: DataFrame, json_col: str, path: str) -> DataFrame:
    """Write and return `entity,count` for the JSON tweets in `json_col`."""
    tweets = parse_tweets(
        repartition_small_scan(documents.select(json_col)), json_col
    ).filter(IS_OK)
    counts = checkpoint(entity_counts(occurrences(tweets)))
    write_lines(counts.selectExpr("concat(entity, ',', cnt) AS line"), path)
    return counts


def count_words(lines: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write `word: count` lines and return the counts and the number of blank input lines."""
    blank_count_expr = expr("coalesce(sum(if(word IS NULL, cnt, 0)), 0)")
    counts, blank_count = checkpoint_and_aggregate(
        text.word_counts(repartition_small_scan(lines)), blank_count_expr
    )
    counts = counts.filter("word IS NOT NULL")
    write_lines(counts.selectExpr("concat(word, ': ', cnt) AS line"), path)
    logger.info("The input has %d blank lines", blank_count)
    return counts, blank_count


def export_series(points: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write and return one count line per stored point."""
    lines = points.select(count_line("ts", count="frequency"))
    write_lines(lines, path, single_file)
    return lines


def export_boards(
    points: DataFrame, path: str, stop: TermList = UNSET, single_file: bool = False
) -> DataFrame:
    """Rebuild the leaderboard for every stored timestamp, then write and return the lines."""
    eligible_df = series.deduplicate_points(points.filter(stop.spares(lower("entity"))))
    leaderboard_lines = checkpoint(
        board_lines(rank_counts(eligible_df.toDF("entity", "window_end", "cnt")))
    )
    write_lines(leaderboard_lines, path, single_file)
    return leaderboard_lines


def write_downsampled(
    points: DataFrame, path: str, period_seconds: int = 300
) -> DataFrame:
    """Downsample the series to per-period aggregates, then write and return the table."""
    return _store(series.downsample(points, period_seconds), path)


def write_author_sketches(tweets: DataFrame, path: str) -> DataFrame:
    """Write each entity's hourly author sketches as a table, and return the table."""
    return _store(
        sketches.build_hourly_author_sketches(occurrences(tweets, "author")), path
    )


def write_count_min_sketch(tweets: DataFrame, path: str) -> DataFrame:
    """Write the count-min sketch of all occurrences as a table, and return the table."""
    return _store(sketches.build_count_min_sketch(occurrences(tweets)), path)
