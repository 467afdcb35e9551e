"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagtide.llm.batches import (
    Words,
    to_byte_strings,
    lengths_to_offsets,
    from_blobs,
    to_blobs,
)

TOKEN_DTYPE = np.dtype("<u4")
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_CACHE_BYTES = 96 << 20
_ENCODE_BATCH_SIZE = 64
_PROBE_TEXT = " It's  a\tTest,\n\nof 12 3 cafés \u0301x .\r\n. \x0b's \x0c"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer path, in `TOKENIZER_DIR` by default. It must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenation of its
    words' ids. Each distinct word is then encoded once and cached, which is many times faster.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_IDS_SCHEMA.empty_table()
        encoded_text, *encoded_words = to_byte_strings(
            self._encode(pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()]))
        )
        self.by_word = encoded_text == b"".join(encoded_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ids and text offsets, with `end_id` after each text. Nulls count as empty."""
        if self.by_word:
            words = Words.of(texts)
            encoded_words = self._encode_words(words.vocabulary).take(words.codes)
            ids, word_offsets = from_blobs(encoded_words, TOKEN_DTYPE)
            offsets = word_offsets[words.bounds]
        else:
            ids, offsets = from_blobs(self._encode(texts.fill_null("")), TOKEN_DTYPE)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], vocabulary)
        cached_indices = indices.drop_null().to_numpy()
        new_indices = np.delete(np.arange(len(vocabulary)), cached_indices)
        new_words = vocabulary.take(new_indices)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        new_ids = self._encode(new_words)
        if len(new_words) and self._known.get_total_buffer_size() < _CACHE_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=_WORD_IDS_SCHEMA)
            self._known = pa.concat_tables([self._known, new_entries])
        order = np.concatenate([cached_indices, new_indices]).argsort()
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids, lengths = array("I"), []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in to_byte_strings(texts[start:][:_ENCODE_BATCH_SIZE])
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return to_blobs(np.array(ids, TOKEN_DTYPE), lengths_to_offsets(lengths))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(path)
