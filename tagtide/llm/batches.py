"""Arrow and NumPy helpers for processing record batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

SLICE_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_workers(spark: SparkSession) -> None:
    """Add the driver's import path for this package to the Python workers' `PYTHONPATH`.

    Also limit Arrow batches to about `SLICE_BYTES`, unless the session already sets a limit. Larger
    batches would only be buffered in both the JVM and Python, using up executor memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields named NumPy or Arrow columns."""
    configure_python_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_text_spans(texts: pa.Array, span_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about `span_bytes` each, to bound working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(*span)
        for span in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // span_bytes)
        )
    )


def split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the size of each batch's `text` column."""
    return (batch[span] for batch in batches for span in iter_text_spans(batch["text"]))


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group is split, yielding each batch with its group offsets.

    The input must be sorted by `keys`, which must be non-null integer columns.
    """
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = find_run_offsets(*(combined[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield combined[: offsets[-1]], offsets
        remainder = combined[offsets[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(keys[0])]])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_blobs(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into a binary value, which Spark transfers faster than an array."""
    byte_offsets = pa.array(row_offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-null binary column into a flat numeric array and its row offsets."""
    blobs = blobs.cast(pa.large_binary())
    offsets = np.frombuffer(
        blobs.buffers()[1], np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    values = np.frombuffer(blobs.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_byte_strings(strings: pa.Array) -> np.ndarray:
    """Convert strings to Python bytes. Safe for invalid UTF-8."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_byte_strings(strings)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`.

    This lets per-word computations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace, treating nulls as empty."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        empty_idx = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
        encoded = tokens.dictionary_encode()
        offsets = token_lists.offsets.to_numpy()
        codes = np.delete(encoded.indices.to_numpy(), empty_idx)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_idx, offsets)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        return hash_strings(self.vocabulary)[self.codes]
