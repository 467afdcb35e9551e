"""The fill-in-the-middle (FIM) transformation (Bavarian et al., "Efficient Training of Language
Models to Fill in the Middle", 2022).

Each text is split at two unit boundaries, such as line breaks, and the middle segment is moved to
the end after a sentinel token. Split points are sampled as unit indices. An indexable skip list
maps each index to a code point offset (Pugh, "A Skip List Cookbook", 1990).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, substring_index, when

from tagtide.llm.batches import (
    Batches,
    Columns,
    to_byte_strings,
    lengths_to_offsets,
    map_batches,
    ranges,
    splitmix64,
    split_text_batches,
)

# Each pattern's matches cover the entire text. A word includes its trailing whitespace.
UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}

_FAN_OUT = 4
# Invalid UTF-8 bytes round-trip as one code point each.
_ENCODING_ERROR_HANDLER = "surrogateescape"
_RESULT_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipListLevel(NamedTuple):
    """One skip list level: each node's link widths and its index in the level below."""

    units: np.ndarray
    code_points: np.ndarray
    below: np.ndarray


class SkipLists:
    """Indexable skip lists over text units, one list per text in a batch.

    There is a node before each unit and one after the last. About one in four nodes is promoted to
    the next level, and each text's head node appears in every level. Each level stores all texts
    in shared arrays, so lookups are vectorized across texts.
    """

    def __init__(self, unit_lengths: np.ndarray, counts: np.ndarray) -> None:
        """Build the lists from `unit_lengths` (in code points) and `counts` (units per text)."""
        unit_indices = ranges(0, counts + 1)
        # The link after a text's last node counts as a unit, so lookups never reach the next text.
        code_points = np.insert(unit_lengths, lengths_to_offsets(counts)[1:], 0)
        self.lanes = [
            SkipListLevel(
                np.ones_like(unit_indices), code_points, np.arange(len(unit_indices))
            )
        ]
        is_head = unit_indices == 0
        random_bits = splitmix64(unit_indices.astype(np.uint64))
        while (promoted := np.flatnonzero(random_bits % _FAN_OUT == 0)).size > len(
            counts
        ):
            units, code_points, _ = self.lanes[-1]
            link_widths = (
                np.add.reduceat(width, promoted) for width in (units, code_points)
            )
            self.lanes.append(SkipListLevel(*link_widths, promoted))
            is_head = is_head[promoted]
            random_bits = random_bits[promoted] // _FAN_OUT
        self._heads = np.flatnonzero(is_head)

    def code_points_before(self, unit_indices: np.ndarray) -> np.ndarray:
        """Convert one unit index per text to its code point offset in that text."""
        nodes = self._heads.copy()
        remaining = unit_indices.copy()
        offsets = np.zeros_like(unit_indices)
        for level in reversed(self.lanes):
            while (active := np.flatnonzero(level.units[nodes] <= remaining)).size:
                remaining[active] -= level.units[nodes[active]]
                offsets[active] += level.code_points[nodes[active]]
                nodes[active] += 1
            nodes = level.below[nodes]
        return offsets


class Sentinels(NamedTuple):
    """Tokens that mark the start of each segment.

    No sentinel may contain another, or have a proper suffix that is a prefix of any sentinel.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class InfillingSettings:
    """Settings for the FIM transformation.

    `unit` is the split granularity, `rate` is the percentage of texts to transform, and
    `suffix_first_rate` is the percentage of transformed texts that put the suffix first.
    """

    unit: str = "line"
    rate: int = 100
    suffix_first_rate: int = 50
    seed: int = 7
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"The unit must be one of {', '.join(UNIT_PATTERNS)}")
        sentinels = self.sentinels
        has_nested = sum(
            inner in outer for inner in sentinels for outer in sentinels
        ) > len(sentinels)
        suffixes = tuple(
            sentinel[i:] for sentinel in sentinels for i in range(1, len(sentinel))
        )
        if has_nested or any(sentinel.startswith(suffixes) for sentinel in sentinels):
            raise ValueError(
                "Sentinels that overlap could not be told from the text around them"
            )

    def draws(self, doc_ids: list[int | None]) -> np.ndarray:
        """Return a `(4, n)` array of 32-bit values from the SHA-256 prefix of each `seed:id`."""
        keys = (
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
            for doc_id in doc_ids
        )
        digests = b"".join(sha256(key).digest()[:16] for key in keys)
        return np.frombuffer(digests, ">u4").reshape(-1, 4).T.astype(np.int64)

    def arrange(self, text: str, form: str, middle_start: int, middle_end: int) -> str:
        """Format `text` according to `form`: `psm`, `spm` or `plain` (unchanged)."""
        if form == "plain":
            return text
        prefix = self.sentinels.prefix + text[:middle_start]
        suffix = self.sentinels.suffix + text[middle_end:]
        middle = self.sentinels.middle + text[middle_start:middle_end]
        return "".join(
            (prefix, suffix, middle) if form == "psm" else (suffix, prefix, middle)
        )


DEFAULT_SETTINGS = InfillingSettings()


def _transform(batch: pa.RecordBatch, settings: InfillingSettings) -> Columns:
    texts = [
        text.decode(errors=_ENCODING_ERROR_HANDLER)
        for text in to_byte_strings(batch["text"].fill_null(""))
    ]
    split = re.compile(UNIT_PATTERNS[settings.unit]).findall
    unit_lengths = [list(map(len, split(text))) for text in texts]
    unit_counts = np.array(list(map(len, unit_lengths)))
    skip_lists = SkipLists(
        np.fromiter(chain.from_iterable(unit_lengths), np.int64), unit_counts
    )

    *split_draws, rate_draw, form_draw = settings.draws(batch["doc_id"].to_pylist())
    middle_starts, middle_ends = map(
        skip_lists.code_points_before, np.sort(split_draws % (unit_counts + 1), axis=0)
    )
    has_sentinel = [
        any(sentinel in text for sentinel in settings.sentinels) for text in texts
    ]
    is_plain = (unit_counts == 0) | has_sentinel | (rate_draw % 100 >= settings.rate)
    forms = np.select(
        [is_plain, form_draw % 100 < settings.suffix_first_rate],
        ["plain", "spm"],
        "psm",
    )
    outputs = map(settings.arrange, texts, forms, middle_starts, middle_ends)
    encoded = [output.encode(errors=_ENCODING_ERROR_HANDLER) for output in outputs]
    return {
        "doc_id": batch["doc_id"],
        "n": unit_counts,
        "form": forms,
        "prefix_chars": pa.array(middle_starts, mask=is_plain),
        "middle_chars": pa.array(middle_ends - middle_starts, mask=is_plain),
        "output": pa.array(encoded, pa.binary()).view(pa.string()),
    }


def fill_in_middle(
    docs: DataFrame, settings: InfillingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the FIM transformation to each row's full text.

    Returns `(doc_id, n, form, prefix_chars, middle_chars, output)`, where `n` is the unit count.
    `form` is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle), or `plain` for an
    unchanged text, whose segment lengths are null. Null texts are treated as empty. Empty texts and
    texts containing a sentinel are always `plain`. Equal split points produce an empty middle.

    Sampling depends only on the seed and `doc_id`, so reruns and duplicate rows give the same
    result. Rows with a null `doc_id` share the same random values. Other columns are ignored, and
    empty input produces no rows.
    """

    def transform(batches: Batches) -> Iterator[Columns]:
        return (_transform(batch, settings) for batch in split_text_batches(batches))

    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"), transform, _RESULT_SCHEMA
    )


def restored(
    output: Column, form: Column, sentinels: Sentinels = DEFAULT_SETTINGS.sentinels
) -> Column:
    """Reconstruct the exact input text of `fill_in_middle` from its `output` and `form` columns."""

    def extract_between(text: Column, start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(text, start_token, -1), end_token, 1)

    context = substring_index(output, sentinels.middle, 1)
    segments = (
        extract_between(context, sentinels.prefix, sentinels.suffix),
        substring_index(output, sentinels.middle, -1),
        extract_between(context, sentinels.suffix, sentinels.prefix),
    )
    return when(form == "plain", output).otherwise(concat(*segments))
