"""Byte-pair encoding (BPE) merges, using a segment tree over each piece's byte positions.

The leaf at a token's first byte packs the rank of its merge with the next token into the high bits
and its own position into the low bits. Each internal node holds the minimum of its children, so the
root is the leftmost pair with the lowest rank. A merge changes three leaves: those of the merged
token, the removed right token and the preceding token. Each is an `O(log n)` point update, so a
piece of `n` bytes takes `O(n log n)` steps even on highly repetitive input.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from tagtide.llm.batches import ranges

TOMBSTONE = -1
_NO_PAIR = 1 << 62
_POSITION_MASK = (1 << 32) - 1
# Below this many similarly sized pieces, vectorized merging is slower than sequential merging.
_MIN_VECTORIZED_BATCH = 24
_LEAVES_PER_FOREST = 1 << 17


class MergeTable:
    """Maps pairs of tokens to their merged token, whose id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(self._by_pair, np.int64))
        self._keys = np.array(
            [*(rank << 32 for rank in self._by_pair.values()), _NO_PAIR]
        )

    def apply(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Apply merges in place to the pieces in `ids`, which starts with one id per byte.

        Each token's id ends up at its first byte, and its other bytes are set to `TOMBSTONE`.
        """
        depths = np.frexp(lengths - 1)[1]
        for depth in np.unique(depths).tolist():
            bucket = np.flatnonzero(depths == depth)
            batch_size = max(1, _LEAVES_PER_FOREST >> depth)
            for pieces in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                if len(pieces) >= _MIN_VECTORIZED_BATCH:
                    positions = ranges(starts[pieces], lengths[pieces])
                    ids[positions] = self.merge_in_step(
                        ids[positions], lengths[pieces], depth
                    )
                    continue
                for start, length in zip(starts[pieces], lengths[pieces], strict=True):
                    ids[start : start + length] = self.merge(
                        ids[start : start + length].tolist()
                    )

    def merge(self, ids: list[int]) -> list[int]:
        """Apply merges to a single piece of any length."""
        size, ids = len(ids), [*ids, TOMBSTONE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def compute_leaf(pos: int) -> int:
            rank = self._by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])
            return _NO_PAIR if rank is None else rank << 32 | pos

        def update_tree(pos: int) -> None:
            node, min_key = size + pos, compute_leaf(pos)
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node >> 1

        tree = [_NO_PAIR] * size + [compute_leaf(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> 32, TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_tree(pos)
        return ids[:size]

    def merge_in_step(
        self, flat_ids: np.ndarray, lengths: np.ndarray, depth: int
    ) -> np.ndarray:
        """Apply vectorized merges to pieces of up to `2 ** depth` bytes, one pair each per round.

        Each piece occupies a slice of every array: first its internal nodes, with the root at
        offset 1, then its leaves. Positions are leaf indices, so the slots on either side of a
        piece never hold a token.
        """
        width = 1 << depth
        offsets = np.arange(len(lengths)) * 2 * width
        leaves = ranges(offsets + width, lengths)
        positions = np.arange(2 * width * len(lengths) + 1)
        ids = np.full_like(positions, TOMBSTONE)
        tree = np.full_like(positions, _NO_PAIR)
        prev_pos, next_pos = positions - 1, positions + 1
        ids[leaves] = flat_ids

        def set_leaves(pos: np.ndarray) -> None:
            tree[pos] = (
                self._keys[self._pairs.get_indexer(ids[pos] << 32 | ids[next_pos[pos]])]
                | pos
            )

        set_leaves(leaves)
        forest = tree[:-1].reshape(len(lengths), -1)
        for level in reversed(range(depth)):
            children = forest[:, 2 << level : 4 << level]
            forest[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        while (offsets := offsets[tree[offsets + 1] < _NO_PAIR]).size:
            roots = tree[offsets + 1]
            left = roots & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = roots >> 32, TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.stack(
                [right, left, np.maximum(prev_pos[left], offsets + width)]
            )
            set_leaves(changed.ravel())
            nodes = changed - offsets
            for _ in range(depth):
                nodes >>= 1
                children = offsets + 2 * nodes
                tree[offsets + nodes] = np.minimum(tree[children], tree[children + 1])
        return ids[leaves]
