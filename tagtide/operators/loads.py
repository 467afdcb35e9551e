"""Load count lines into time series points `(entity, ts, frequency)`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit, split

from tagtide.frames import sum_by, union_all, with_column_once
from tagtide.functions.lines import parse_integer, parse_line_time
from tagtide.operators.parsing import first_failure, load_status, rejects

POINT_KEY = ["entity", "ts"]
POINT_COLUMNS = ("entity", "ts", "frequency")
IS_LOADABLE = "status IN ('ok', 'zeroed')"
_IS_REPAIR = "(origin <=> 'recovery')"


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into point columns and a `status`.

    Lines marked `bad_fields` or `bad_time` get null point columns. A non-integer count defaults
    to zero, and its line is marked `zeroed` but still loaded.
    """
    status = first_failure(
        bad_fields="line IS NULL OR size(fields) != 3",
        bad_time="time IS NULL",
        zeroed="amount IS NULL",
    )
    parsed_cols = {
        "time": parse_line_time(get("fields", 0)),
        "amount": parse_integer(get("fields", 2)),
    }
    return (
        with_column_once(lines, "fields", split("line", ","))
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .selectExpr(
            "* EXCEPT (fields, time, amount)",
            f"if({IS_LOADABLE}, get(fields, 1), NULL) AS entity",
            f"if({IS_LOADABLE}, time, NULL) AS ts",
            f"if({IS_LOADABLE}, coalesce(amount, 0), NULL) AS frequency",
        )
    )


def parse_loads(lines: DataFrame) -> DataFrame:
    """Parse count lines, marking channels other than `live` or `recovery` as `bad_channel`."""
    status = expr("if(channel IN ('live', 'recovery'), status, 'bad_channel')")
    return parse_count_lines(lines).withColumn("status", status)


def get_line_statuses(parsed: DataFrame) -> DataFrame:
    """Return each line's `load_id` and `status`, plus `line_id` and `line` if it was skipped."""
    skipped_cols = [
        f"if({IS_LOADABLE}, NULL, {name}) AS {name}" for name in ("line_id", "line")
    ]
    return parsed.selectExpr("load_id", "status", *skipped_cols)


def get_skipped_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that cannot be loaded, with the rejection `reason`."""
    return rejects(parsed, "line_id", "line", passes=IS_LOADABLE)


def get_latest_points(parsed: DataFrame) -> DataFrame:
    """Deduplicate points by key, keeping the highest `load_id` and then the highest frequency."""
    latest_frequency = expr("max(struct(load_id, frequency)).frequency AS frequency")
    return parsed.filter(IS_LOADABLE).groupBy(*POINT_KEY).agg(latest_frequency)


def compute_net_changes(parsed: DataFrame) -> DataFrame:
    """Compute net changes `(entity, ts, frequency, copies, replaces)` in `load_id` order.

    The result has each key's latest repair, which `replaces` the stored points, and the live points
    that do not precede it. Duplicates are pre-aggregated, so a hot key contributes only one row per
    load and value to the join.
    """
    points = parsed.filter(IS_LOADABLE)
    latest_repair = expr("max(struct(load_id, frequency)) AS repair")
    repairs = (
        points.filter("channel = 'recovery'").groupBy(*POINT_KEY).agg(latest_repair)
    )
    appended = (
        points.filter("channel = 'live'")
        .groupBy(*POINT_COLUMNS, "load_id")
        .count()
        .join(repairs, POINT_KEY, "left")
        .filter("repair IS NULL OR load_id >= repair.load_id")
        .groupBy(*POINT_COLUMNS)
        .agg(F.sum("count").alias("copies"), lit(False).alias("replaces"))
    )
    return appended.union(
        repairs.selectExpr(*POINT_KEY, "repair.frequency", "1L", "true")
    )


def count_upserts_per_load(parsed: DataFrame, series: DataFrame) -> DataFrame:
    """Return `(load_id, deleted, inserted)` as if the loads were upserted in `load_id` order.

    A key's first load deletes its stored rows, and each later load deletes the previous load's row.
    """
    load_keys = parsed.filter(IS_LOADABLE).select("load_id", *POINT_KEY).distinct()
    stored_counts = series.groupBy(*POINT_KEY).agg(count("*").alias("stored"))
    first_loads = load_keys.groupBy(*POINT_KEY).agg(F.min("load_id").alias("load_id"))
    return sum_by(
        ["load_id"],
        load_keys.selectExpr("load_id", "1 AS deleted", "1 AS inserted"),
        first_loads.join(stored_counts, POINT_KEY, "left").selectExpr(
            "load_id", "coalesce(stored, 0) - 1 AS deleted"
        ),
    )


def get_repair_points(parsed: DataFrame) -> DataFrame:
    """Return the highest-frequency point per key and recovery load, with `origin` and `load_id`."""
    max_frequency = F.max("frequency").alias("frequency")
    points = (
        parsed.filter(IS_LOADABLE).groupBy(*POINT_KEY, "load_id").agg(max_frequency)
    )
    return points.withColumn("origin", lit("recovery"))


def count_repair_changes(
    points_with_lineage: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Return `(origin, load_id, deleted, inserted)` per new repair, allowing out-of-order loads.

    A repair deletes its key's rows back to and including the previous repair.
    """
    combined = union_all(points_with_lineage, repairs.withColumn("is_new", lit(True)))
    window_spec = "PARTITION BY entity, ts ORDER BY load_id, is_repair DESC, is_new"
    return (
        combined.groupBy(
            *POINT_KEY, "load_id", expr(f"{_IS_REPAIR} AS is_repair"), "is_new"
        )
        .count()
        .selectExpr("*", f"sum(count) OVER ({window_spec}) - count AS earlier")
        .filter("is_repair")
        .selectExpr(
            "*", f"earlier - lag(earlier, 1, 0) OVER ({window_spec}) AS deleted"
        )
        .filter("is_new")
        .selectExpr("'recovery' AS origin", "load_id", "deleted", "1L AS inserted")
    )


def build_load_report(
    parsed: DataFrame, keys: list[str], *metrics: DataFrame
) -> DataFrame:
    """Report each load's `received` and `accepted` line counts, summed `metrics` and `status`."""
    lines = parsed.selectExpr(*keys, "1 AS received", f"int({IS_LOADABLE}) AS accepted")
    return sum_by(keys, lines, *metrics).withColumn(
        "status", load_status("received", "accepted")
    )


def audit_loads(lines: DataFrame, series: DataFrame) -> DataFrame:
    """Build the report for each `channel` and load. Only `recovery` loads delete stored rows."""
    parsed = parse_count_lines(lines)
    upsert_counts = count_upserts_per_load(
        parsed.filter("channel = 'recovery'"), series
    )
    delete_counts = upsert_counts.selectExpr(
        "'recovery' AS channel", "load_id", "deleted"
    )
    return build_load_report(parsed, ["channel", "load_id"], delete_counts)
