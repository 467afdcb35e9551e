"""Summarise a set of tweet ids as a few spans for Parquet data skipping.

A tweet id stores its millisecond timestamp above the low 22 bits. The ids of a batch therefore
cluster in a few dense spans, except for outliers that are redelivered much later.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright

# Ids that differ only in this many low bits share a 70-minute or one-minute bucket, respectively.
BITS_PER_RANGE = 44
_BITS_PER_MINUTE = 38
MAX_SPANS = 128
_MAX_CELLS = 4096


class IdSpan(NamedTuple):
    """An inclusive id range from `least` to `greatest`, with its row count in `rows`."""

    least: int
    greatest: int
    rows: int


def compute_id_spans(frame: DataFrame, max_spans: int = MAX_SPANS) -> list[IdSpan]:
    """Return at most `max_spans` spans that cover every `id`, split at the largest gaps.

    Ids are aggregated into one-minute buckets, or coarser ones if there would be too many.
    """
    for shift_bits in (_BITS_PER_MINUTE, BITS_PER_RANGE, 65 - _MAX_CELLS.bit_length()):
        grouped = frame.filter("id IS NOT NULL").groupBy(shiftright("id", shift_bits))
        bucket_stats = grouped.agg(F.min("id"), F.max("id"), count("*")).take(
            _MAX_CELLS + 1
        )
        if len(bucket_stats) <= _MAX_CELLS:
            break
    buckets = sorted(IdSpan(*row[1:]) for row in bucket_stats)
    gaps = {
        i: buckets[i].least - buckets[i - 1].greatest for i in range(1, len(buckets))
    }
    largest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: max_spans - 1]
    splits = sorted(i for i in largest_gap_indices if gaps[i] >> _BITS_PER_MINUTE)
    groups = [
        buckets[start:stop]
        for start, stop in zip([0, *splits], [*splits, None], strict=True)
    ]
    return [
        IdSpan(group[0].least, group[-1].greatest, sum(b.rows for b in group))
        for group in groups
        if group
    ]


def in_spans_sql(column: str, spans: list[IdSpan], shift_bits: int = 0) -> str:
    """Build a SQL predicate matching any span, with the bounds right-shifted by `shift_bits`."""
    bounds = sorted(
        {(span.least >> shift_bits, span.greatest >> shift_bits) for span in spans}
    )
    predicates = (
        (
            f"{column} = {low}L"
            if low == high
            else f"({column} >= {low}L AND {column} <= {high}L)"
        )
        for low, high in bounds
    )
    return " OR ".join(predicates) or "false"


def split_points_and_ranges(spans: list[IdSpan]) -> list[list[IdSpan]]:
    """Split spans into point lookups and ranges for separate scans, if both are present.

    A Bloom filter can only rule out equality predicates, and Parquet uses it to skip a row group
    only if it rules out the entire condition.
    """
    point_spans = [span for span in spans if span.least == span.greatest]
    range_spans = [span for span in spans if span.least < span.greatest]
    return [point_spans, range_spans] if point_spans and range_spans else [spans]
