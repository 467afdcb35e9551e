"""Apply repairs with merge-on-read, so writing a repair never rewrites stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def apply_repairs(df: DataFrame, repairs: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest repair per key, plus the rows it does not supersede.

    Two rows that both have a `load_id` are ordered by it, with the repair first on a tie. Otherwise
    rows are ordered by `written_at`, nulls first. Ties between repairs are resolved by the greatest
    value, so a repair that is stored twice is applied once.
    """
    value_cols = [name for name in df.columns if name not in (*keys, "written_at")]
    repair_struct = f"struct(written_at, {', '.join(value_cols)})"
    latest_sql = f"max({repair_struct})"
    superseded_checks = ["written_at < repair.written_at", "true"]
    if "load_id" in value_cols:
        sort_key = f"struct(load_id AS first, {', '.join(value_cols)})"
        latest_by_load = (
            f"max_by({repair_struct}, {sort_key}) FILTER (WHERE load_id IS NOT NULL)"
        )
        latest_sql = (
            f"greatest({latest_by_load}, {latest_sql} FILTER (WHERE load_id IS NULL))"
        )
        superseded_checks.insert(0, "load_id < repair.load_id")
    latest_repairs = repairs.groupBy(keys).agg(expr(f"{latest_sql} AS repair"))
    is_current = f"repair IS NULL OR NOT coalesce({', '.join(superseded_checks)})"
    # Force a sort-merge join: Spark would estimate the broadcast size from the files, where a
    # sorted point compresses to less than a byte.
    current = (
        df.join(latest_repairs.hint("merge"), keys, "left")
        .filter(is_current)
        .drop("repair")
    )
    return current.unionByName(latest_repairs.select(*keys, "repair.*"))
