"""Lossless vector compression for shuffles and checkpoints.

Mean-centring makes sparse vectors dense, but most components of each vector still equal a scalar
multiple of a shared *background* vector. A packed vector stores that scale factor, a bitmask and
the components that differ. The background is read from column metadata, and columns without one
are left uncompressed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

BACKGROUND = "background"
_FACTOR_WORDS = 2


@dataclass(frozen=True)
class Packing:
    """Lossless codec for a vector column."""

    background: np.ndarray | None

    @classmethod
    def of(cls, df: DataFrame, col_name: str) -> "Packing":
        """Create a codec from the column's metadata."""
        background = np.array(df.schema[col_name].metadata.get(BACKGROUND, []))
        return cls(background if background.any() else None)

    def packed(self, col_name: str) -> Column:
        """Encode a vector column as binary, or return it unchanged if there is no background."""

        @arrow_udf("binary")
        def pack(vectors: pa.Array) -> pa.Array:
            return self._encode(_to_matrix(vectors))

        return col(col_name) if self.background is None else pack(col_name)

    def unpacked(self, col_name: str) -> Column:
        """Decode a `packed` column back to the original vectors."""

        @arrow_udf("array<float>")
        def unpack(packed: pa.Array) -> pa.Array:
            points = self.matrix(packed)
            offsets = np.arange(len(points) + 1, dtype=np.int32) * points.shape[1]
            return pa.ListArray.from_arrays(offsets, points.ravel())

        return col(col_name) if self.background is None else unpack(col_name)

    def matrix(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode `packed` values into a matrix with one vector per row."""
        if isinstance(packed, pa.ChunkedArray):
            packed = packed.combine_chunks()
        return (
            _to_matrix(packed)
            if self.background is None
            else self._decode(packed.to_pylist())
        )

    def _multiples(self, factors: np.ndarray) -> np.ndarray:
        return (factors * self.background).astype(np.float32).view(np.uint32)

    def _factors(self, points: np.ndarray) -> np.ndarray:
        """Estimate each vector's scale factor relative to the background.

        Uses the midpoint of the range of factors that, after rounding, reproduce every component
        whose ratio to the background is close to the median.
        """
        nonzero = self.background != 0
        ratios = points[:, nonzero] / self.background[nonzero]
        errors = np.abs(np.spacing(points[:, nonzero]) / self.background[nonzero]) / 2
        median_ratio = np.median(ratios, axis=1, keepdims=True)
        is_inlier = np.abs(ratios - median_ratio) <= 4 * errors
        float_max = np.finfo(float).max
        lower = np.max(ratios - errors, axis=1, where=is_inlier, initial=-float_max)
        upper = np.min(ratios + errors, axis=1, where=is_inlier, initial=float_max)
        return ((lower + upper) / 2).reshape(-1, 1)

    def _encode(self, points: np.ndarray) -> pa.Array:
        factors = self._factors(points)
        bits = points.view(np.uint32)
        differs = bits != self._multiples(factors)
        bitmasks = np.packbits(
            np.pad(differs, ((0, 0), (0, -differs.shape[1] % 32))), axis=1
        )
        headers = np.hstack([factors.view(np.uint8), bitmasks])
        parts = zip(headers, bits, differs, strict=True)
        return pa.array(
            [header.tobytes() + row[mask].tobytes() for header, row, mask in parts]
        )

    def _decode(self, packed: list[bytes]) -> np.ndarray:
        dim = len(self.background)
        words = np.frombuffer(b"".join(packed), np.uint32)
        starts = np.cumsum([0, *map(len, packed)])[:-1] // words.itemsize
        header_idx = starts[:, None] + np.arange(_FACTOR_WORDS + (dim + 31) // 32)
        bits = self._multiples(words[header_idx[:, :_FACTOR_WORDS]].view(float))
        bitmasks = words[header_idx[:, _FACTOR_WORDS:]].view(np.uint8)
        bits[np.unpackbits(bitmasks, axis=1, count=dim).view(bool)] = np.delete(
            words, header_idx.ravel()
        )
        return bits.view(np.float32)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
