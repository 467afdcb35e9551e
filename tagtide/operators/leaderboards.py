"""Rank entities per window and track ranking changes. Ties are broken by name, ascending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from tagtide.frames import broadcast_if_small, checkpoint, checkpoint_and_aggregate
from tagtide.functions.lines import format_leaderboard_line
from tagtide.functions.terms import UNSET, TermList
from tagtide.functions.times import add_seconds
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.operators.counts import author_runs, bucket_counts, count_runs, gain_runs
from tagtide.operators.spans import split_into_blocks, explode_runs
from tagtide.operators.tweets import drop_stop_listed

# A leaderboard has ten entries, and the dashboard shows the first five.
BOARD_SIZE = 10
DISPLAY_SIZE = 5

_PRUNING_BLOCK_SLOTS = 32


def top_k(rows: DataFrame, group: str, order: str, k: int) -> DataFrame:
    """Return the first `k` rows per group in the given SQL sort order, with their `rank`.

    Spark limits each group to `k` rows per task before the shuffle, so skewed groups are safe.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {group} ORDER BY {order}) AS rank"
    return rows.selectExpr("*", rank_sql).filter(f"rank <= {k}")


def rank_counts(
    counts: DataFrame, stop: TermList = UNSET, k: int = BOARD_SIZE
) -> DataFrame:
    """Rank counts with one row per window and entity into `(window_end, rank, entity, cnt)`."""
    ranked = top_k(drop_stop_listed(counts, stop), "window_end", "cnt DESC, entity", k)
    return ranked.select("window_end", "rank", "entity", "cnt")


def rank_runs(
    runs: DataFrame, score_col: str, windows: Windows, k: int = BOARD_SIZE
) -> DataFrame:
    """Return the top `k` entities per window from runs with a positive integer `score_col`.

    If `k` entities maintain some score throughout a block of windows, no lower score can rank in
    that block. This exact lower bound prunes the long tail before runs are exploded into windows.
    `runs` is read twice, so it should be checkpointed.
    """
    segments = split_into_blocks(runs, _PRUNING_BLOCK_SLOTS)
    min_scores = (
        segments.filter(f"{score_col} > 1")
        .groupBy("block", "entity")
        .agg(
            F.min(score_col).alias("floor"),
            expr("sum(last_slot - first_slot + 1) AS slots"),
        )
        .filter(f"slots = {_PRUNING_BLOCK_SLOTS}")
    )
    thresholds = (
        top_k(min_scores, "block", "floor DESC", k)
        .filter(f"rank = {k}")
        .select("block", "floor")
    )
    with_thresholds = segments.join(broadcast_if_small(thresholds), "block", "left")
    candidates = with_thresholds.filter(f"{score_col} >= coalesce(floor, 0)")
    scores = explode_runs(candidates.drop("block", "floor"), windows)
    ranked = top_k(scores, "window_end", f"{score_col} DESC, entity", k)
    return ranked.selectExpr("window_end", "rank", "* EXCEPT (window_end, rank)")


def top_entities(
    occurrences: DataFrame,
    stop: TermList = UNSET,
    windows: Windows = TRENDING_WINDOWS,
    k: int = BOARD_SIZE,
) -> DataFrame:
    """Return `(window_end, rank, entity, cnt)` for the top entities not on the stop list."""
    runs = count_runs(drop_stop_listed(occurrences, stop), windows)
    return rank_runs(checkpoint(runs), "cnt", windows, k)


def top_by_authors(
    occurrences: DataFrame,
    stop: TermList = UNSET,
    windows: Windows = TRENDING_WINDOWS,
    k: int = BOARD_SIZE,
) -> DataFrame:
    """Return `(window_end, rank, entity, authors)` for the top entities by distinct authors."""
    runs = author_runs(drop_stop_listed(occurrences, stop), windows)
    return rank_runs(checkpoint(runs), "authors", windows, k)


def rising_entities(
    occurrences: DataFrame,
    stop: TermList = UNSET,
    windows: Windows = TRENDING_WINDOWS,
    k: int = BOARD_SIZE,
) -> DataFrame:
    """Return `(window_end, rank, entity, cnt, previous_cnt)` for the largest count increases."""
    runs = gain_runs(drop_stop_listed(occurrences, stop), windows)
    return rank_runs(checkpoint(runs), "gain", windows, k).drop("gain")


def board_lines(ranked: DataFrame) -> DataFrame:
    """Format each window's ranking as one leaderboard line, returning `(window_end, line)`."""
    entries = sort_array(collect_list(struct("rank", "entity", "cnt")))
    leaderboards = ranked.groupBy("window_end").agg(entries.alias("entries"))
    return leaderboards.select("window_end", format_leaderboard_line("window_end"))


def compute_board_changes(
    ranked: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Label entities `kept`, `entered` or `dropped` versus the leaderboard one slide earlier."""
    stack_sql = "stack(2, window_end, rank, NULL, next_end, NULL, rank)"
    return (
        ranked.withColumn("next_end", add_seconds("window_end", windows.slide))
        .selectExpr("entity", f"{stack_sql} AS (window_end, rank, previous_rank)")
        .repartition("window_end")
        .groupBy("window_end", "entity")
        .agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"))
        .selectExpr("*", "count(rank) OVER (PARTITION BY window_end) AS board_size")
        .filter("board_size > 0")
        .selectExpr(
            "window_end",
            "entity",
            "CASE WHEN rank IS NULL THEN 'dropped' WHEN previous_rank IS NULL THEN 'entered'"
            " ELSE 'kept' END AS movement",
            "rank",
            "previous_rank",
        )
    )


def compute_board_streaks(
    ranked: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Return each entity's streaks of consecutive leaderboards, with length and best rank."""
    row_number_sql = "row_number() OVER (PARTITION BY entity ORDER BY window_end)"
    return (
        ranked.selectExpr(
            "*", f"{windows.slot_sql('window_end')} - {row_number_sql} AS stay"
        )
        .groupBy("entity", "stay")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("stay")
    )


def find_stop_list_candidates(
    occurrences: DataFrame, stop: TermList = UNSET
) -> DataFrame:
    """Find entities that rank in the top ten in at least half of the active ten-minute buckets."""
    ranked = top_k(
        bucket_counts(occurrences), "bucket_start", "cnt DESC, entity", BOARD_SIZE
    )
    top_ranked, active_buckets = checkpoint_and_aggregate(
        ranked, expr("count_if(rank = 1)")
    )
    return (
        top_ranked.groupBy("entity")
        .agg(count("*").alias("top_buckets"))
        .withColumn("active_buckets", lit(active_buckets).cast("bigint"))
        .filter("2 * top_buckets >= active_buckets")
        .withColumn("listed", stop.holds(col("entity")))
    )
