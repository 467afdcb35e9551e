"""Byte-level BPE encoding and decoding using the ranks from a `.tiktoken` file.

A regex pre-tokenizes each text into pieces. A piece found in the vocabulary maps directly to its
token id; other pieces go through the BPE merges described in `merging`. Pieces are deduplicated
within each batch, so each distinct piece is merged only once.

Special tokens, such as the sentinels in `infilling`, are extracted first and never merged.
"""

import unicodedata
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tagtide.llm.batches import (
    Batches,
    Columns,
    Words,
    to_byte_strings,
    lengths_to_offsets,
    from_blobs,
    map_batches,
    ranges,
    configure_python_workers,
    split_text_batches,
    iter_text_spans,
    to_blobs,
)
from tagtide.llm.merging import TOMBSTONE, MergeTable
from tagtide.llm.tokens import TOKEN_DTYPE

# Matches contractions; runs of letters, digits or symbols (optional leading space); and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


def _build_token_array(tokens_by_id: Mapping[int, bytes]) -> pa.Array:
    """Build an array of tokens indexed by id, with nulls for unused ids and one trailing null."""
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())


def _pretokenize(texts: list[str], split: Callable[[str], list[str]]) -> Words:
    piece_to_code = defaultdict(count().__next__)
    codes = array("i")
    offsets = [0]
    for text in texts:
        codes.extend(map(piece_to_code.__getitem__, split(text)))
        offsets.append(len(codes))
    return Words(
        pa.array(list(piece_to_code), pa.string()), np.array(codes), np.array(offsets)
    )


class BytePairCodec:
    """Byte-level BPE encoder and decoder. All 256 byte values must have a rank.

    `pattern` must not contain capturing groups or match the empty string. `special` maps special
    tokens to unique, unused ids. If two of them match at the same position, the longer one is used.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        special: Mapping[str, int] | None = None,
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = ranks
        self._pattern = pattern
        self._special = special or {}
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        special_by_id = {
            token_id: token.encode()
            for token, token_id in self._special.items()
            if token and token_id >= 0
        }
        if len(special_by_id.keys() - tokens_by_id.keys()) < len(self._special):
            raise ValueError(
                "Every special token needs a string, and a free id of its own"
            )
        self._tokens = _build_token_array(tokens_by_id)
        self._spellings = _build_token_array(tokens_by_id | special_by_id)

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(self._ranks)

    def encode(
        self, texts: pa.Array, marked: Sequence[bool] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts are treated as empty.

        Special tokens are recognized only where `marked` is true; elsewhere they are ordinary text.
        """
        strings = [
            text.decode(errors="replace")
            for text in to_byte_strings(texts.fill_null(""))
        ]
        if not (self._special and any(marked)):
            return self._encode_ordinary(strings)
        longest_first = sorted(self._special, key=len, reverse=True)
        split = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})").split
        split_texts = [
            split(text) if allow_special else [text]
            for text, allow_special in zip(strings, marked, strict=True)
        ]
        ids, offsets = self._encode_ordinary(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        special_ids = [
            self._special[token] for parts in split_texts for token in parts[1::2]
        ]
        # Within a text, every segment except the first is preceded by a special token.
        special_counts = np.array([len(parts) // 2 for parts in split_texts])
        first_segments = lengths_to_offsets(special_counts + 1)
        insert_positions = offsets[ranges(first_segments[:-1] + 1, special_counts)]
        return np.insert(ids, insert_positions, special_ids), offsets[
            first_segments
        ] + lengths_to_offsets(special_counts)

    def decode(self, blobs: pa.Array) -> pa.Array:
        """Decode each row of ids to bytes, or null if it is null, truncated or has unknown ids."""
        is_complete = (
            pc.binary_length(blobs).fill_null(1).to_numpy() % TOKEN_DTYPE.itemsize == 0
        )
        ids, offsets = from_blobs(pc.if_else(is_complete, blobs, b""), TOKEN_DTYPE)
        tokens = self._spellings.take(ids.clip(max=len(self._spellings) - 1))
        unknown_cumsum = lengths_to_offsets(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        token_bytes, token_offsets = from_blobs(tokens.fill_null(b""), np.uint8)
        all_known = np.diff(unknown_cumsum[offsets]) == 0
        return pc.if_else(
            is_complete & all_known, to_blobs(token_bytes, token_offsets[offsets]), None
        )

    def _encode_ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._split(texts)
        encoded_pieces = self._encode_pieces(pieces.vocabulary.view(pa.binary()))
        ids, offsets = from_blobs(encoded_pieces.take(pieces.codes), TOKEN_DTYPE)
        return ids, offsets[pieces.bounds]

    def _split(self, texts: list[str]) -> Words:
        pieces = _pretokenize(texts, regex.compile(self._pattern).findall)
        chars = set("".join(pieces.vocabulary.to_numpy(zero_copy_only=False)))
        if all(unicodedata.category(char) != "Cn" for char in chars):
            return pieces
        # `regex` recognizes newly assigned Unicode letters before the tokenizer libraries do. For
        # such input, fall back to the slower engine that uses those libraries' Unicode tables.
        split = Split(Regex(self._pattern), "removed", invert=True).pre_tokenize_str
        return _pretokenize(texts, lambda text: [piece for piece, _ in split(text)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        piece_bytes, offsets = from_blobs(pieces, np.uint8)
        starts, lengths = offsets[:-1], np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(TOMBSTONE).to_numpy()
        is_token = vocab_ids != TOMBSTONE
        ids = np.where(is_token.repeat(lengths), TOMBSTONE, self._byte_ids[piece_bytes])
        ids[starts[is_token]] = vocab_ids[is_token]
        self._merges.apply(ids, starts[~is_token], lengths[~is_token])
        return to_blobs(
            ids[ids != TOMBSTONE].astype(TOKEN_DTYPE),
            lengths_to_offsets(ids != TOMBSTONE)[offsets],
        )


@lru_cache(maxsize=1)
def _load_codec(
    ranks_path: str, pattern: str, *special: tuple[str, int]
) -> BytePairCodec:
    return BytePairCodec(read_ranks(ranks_path), pattern, dict(special))


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    special: Mapping[str, int] | None = None,
    marked: Column | bool = True,
) -> DataFrame:
    """Tokenize each row's full text and return `(doc_id, n_tokens, ids)`.

    `ranks_path` must be readable on every executor. `ids` contains little-endian unsigned 32-bit
    integers. When pairs have equal rank, the leftmost is merged first. Null or empty texts produce
    no ids, and invalid UTF-8 is replaced with U+FFFD. Texts and pieces have no length limit. Rows
    are encoded independently, even if `doc_id` is null or duplicated. Other columns are ignored,
    and empty input produces no rows.

    Tokens in `special` map to their ids only in rows where `marked` is true. Where it is false or
    null they are encoded as ordinary text, so a document that quotes one cannot inject the token.
    """
    special_items = tuple((special or {}).items())

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            codec = _load_codec(ranks_path, pattern, *special_items)
            ids, offsets = codec.encode(batch["text"], batch["marked"].to_pylist())
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_blobs(ids, offsets),
            }

    texts = docs.select(col("doc_id").cast("long"), "text", lit(marked).alias("marked"))
    return map_batches(texts, encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(
    df: DataFrame, ranks_path: str, special: Mapping[str, int] | None = None
) -> DataFrame:
    """Decode `ids`, as written by `encode_texts` with the same `special`, into a `decoded` column.

    The result is binary because model-generated ids may not decode to valid UTF-8. It is null if
    `ids` is null, truncated or contains an out-of-vocabulary id, and empty if `ids` is empty. Rows
    are decoded independently, with no length limit. Other columns may be null and pass through
    unchanged, except that an existing `decoded` column is overwritten.
    """
    configure_python_workers(df.sparkSession)
    special_items = tuple((special or {}).items())

    @arrow_udf("binary")
    def decode(blobs: pa.Array) -> pa.Array:
        codec = _load_codec(ranks_path, SPLIT_PATTERN, *special_items)
        return pa.concat_arrays(
            [codec.decode(blobs[span]) for span in iter_text_spans(blobs)]
        )

    return df.withColumn("decoded", decode("ids"))
