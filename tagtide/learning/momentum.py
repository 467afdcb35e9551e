"""Models that predict an entity's activity in the next ten minutes from its recent counts.

Models train only on buckets whose following bucket ends at or before the cutoff, and score buckets
from the cutoff onward. Features never use data from later buckets.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, when

from tagtide.frames import checkpoint, checkpoint_and_aggregate
from tagtide.functions.times import TEN_MINUTES, period_number, add_seconds
from tagtide.operators.counts import bucket_counts
from tagtide.operators.leaderboards import BOARD_SIZE, top_k

_REGULARISATION = 1e-4
_TOLERANCE = 1e-3


def _window_aggregate_sql(aggregate: str, start_offset: int, end_offset: int) -> str:
    """Build SQL that aggregates an entity's buckets within an offset range, defaulting to 0."""
    bounds = [
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        for offset in (start_offset, end_offset)
    ]
    window_spec = (
        f"PARTITION BY entity ORDER BY bucket RANGE BETWEEN {bounds[0]} AND {bounds[1]}"
    )
    return f"coalesce({aggregate} OVER ({window_spec}), 0)"


_HISTORY_FEATURES = {
    "level": "log1p(cnt)",
    "is_single_use": "double(cnt = 1)",
    "level_before": f"log1p({_window_aggregate_sql('sum(cnt)', -1, -1)})",
    "level_two_before": f"log1p({_window_aggregate_sql('sum(cnt)', -2, -2)})",
    "level_of_hour": f"log1p({_window_aggregate_sql('sum(cnt)', -6, -1)})",
    "level_of_three_hours": f"log1p({_window_aggregate_sql('sum(cnt)', -18, -1)})",
    "presence_in_hour": f"{_window_aggregate_sql('count(*)', -6, -1)} / 6",
    "presence_in_three_hours": f"{_window_aggregate_sql('count(*)', -18, -1)} / 18",
}

# Leaderboard entry threshold features. Entity names break ties, so they decide low-volume buckets.
_COMPETITION_FEATURES = {
    "level_to_beat": "log1p(last_place.cnt)",
    "wins_tie": "double(entity < last_place.entity) / last_place.cnt",
    "sorts_early": "double(startswith(entity, '#')) / last_place.cnt",
}


def _build_examples(
    counts: DataFrame, features: dict[str, str], label_expr: str
) -> DataFrame:
    feature_exprs = [f"{sql} AS {name}" for name, sql in features.items()]
    indexed_counts = counts.withColumn(
        "bucket", period_number("bucket_start", TEN_MINUTES)
    )
    return indexed_counts.selectExpr(
        "*", *feature_exprs, f"double({label_expr}) AS label"
    )


def _fit_and_predict(
    examples: DataFrame, features: Iterable[str], family: str, cutoff: datetime
) -> DataFrame:
    """Train on examples before the cutoff and return those at or after it with a `prediction`."""
    is_training = add_seconds("bucket_start", 2 * TEN_MINUTES) <= cutoff
    training_label = when(is_training, col("label"))
    examples, (min_label, max_label) = checkpoint_and_aggregate(
        examples, array(F.min(training_label), F.max(training_label))
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    scoring_set = assembled.filter(col("bucket_start") >= cutoff)
    if min_label == max_label:
        return scoring_set.withColumn("prediction", lit(min_label or 0.0))
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_REGULARISATION, tol=_TOLERANCE
    )
    return estimator.fit(assembled.filter(is_training)).transform(scoring_set)


def forecast_counts(occurrences: DataFrame, cutoff: datetime) -> DataFrame:
    """Return `(entity, bucket_start, cnt, forecast)` using linear regression on log counts."""
    examples = _build_examples(
        bucket_counts(occurrences),
        _HISTORY_FEATURES,
        f"log1p({_window_aggregate_sql('sum(cnt)', 1, 1)})",
    )
    return _fit_and_predict(examples, _HISTORY_FEATURES, "gaussian", cutoff).selectExpr(
        "entity", "bucket_start", "cnt", "greatest(expm1(prediction), 0) AS forecast"
    )


def predict_breakouts(occurrences: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the `probability` that an entity not on a bucket's leaderboard enters the next one."""
    counts = checkpoint(bucket_counts(occurrences))
    thresholds = (
        top_k(counts, "bucket_start", "cnt DESC, entity", BOARD_SIZE)
        .groupBy("bucket_start")
        .agg(expr("max_by(struct(cnt, entity), rank) AS last_place"))
    )
    flagged_counts = counts.join(thresholds, "bucket_start").selectExpr(
        "*",
        "cnt > last_place.cnt OR cnt = last_place.cnt AND entity <= last_place.entity on_board",
    )
    features = _HISTORY_FEATURES | _COMPETITION_FEATURES
    examples = _build_examples(
        flagged_counts, features, _window_aggregate_sql("max(int(on_board))", 1, 1)
    ).filter("NOT on_board")
    return _fit_and_predict(examples, features, "binomial", cutoff).selectExpr(
        "entity", "bucket_start", "cnt", "prediction AS probability"
    )
