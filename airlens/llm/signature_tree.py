"""Set similarity self-join using a tree of bitmap signatures.

Each set's shingles are mapped to a bitmap. A node stores the bitwise OR of its subtree's bitmaps and
the range of its set sizes. The bits shared by two nodes give an upper bound on the overlap between
any set in one and any set in the other. Node pairs that cannot reach the threshold are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from airlens.llm.text import counts_to_offsets

_LEAF_SIZE = 16
_BITS_PER_SHINGLE = 16


@dataclass(frozen=True, eq=False)
class _Node:
    sets: np.ndarray
    bitmap: np.ndarray
    min_size: int
    max_size: int
    # Maximum collision count of any set: shingles that map to a bit already used by the same set.
    hidden: int
    children: tuple["_Node", ...]


class SignatureTree:
    """A signature tree over sorted, non-empty sets concatenated into one flat array.

    Sets in the same ``group`` are never compared with each other.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, group: np.ndarray):
        self.group = group.copy()
        self._shingles = shingles
        self._sizes = sizes
        self._bounds = counts_to_offsets(sizes)
        self._bitmaps, self._hidden = _compute_signatures(shingles, sizes)
        self._root = self._build(self._leaf_order())

    def links(
        self, threshold: Fraction, *, merge: bool = False
    ) -> Iterator[tuple[int, int, int]]:
        """Yield set pairs whose Jaccard similarity meets the threshold, with their exact overlap.

        With ``merge``, each match merges its two groups under the smaller group id, which skips
        later comparisons between sets that are already connected.
        """
        for left, right in self._candidates(self._root, self._root, threshold):
            min_group, max_group = sorted((self.group[left], self.group[right]))
            if min_group == max_group:
                continue
            overlap = len(
                np.intersect1d(self._set(left), self._set(right), assume_unique=True)
            )
            if meets_jaccard_threshold(
                overlap, self._sizes[left] + self._sizes[right], threshold
            ):
                if merge:
                    self.group[self.group == max_group] = min_group
                yield left, right, overlap

    def _candidates(
        self, a: _Node, b: _Node, threshold: Fraction
    ) -> Iterator[tuple[int, int]]:
        common_bits = int(np.bitwise_count(a.bitmap & b.bitmap).sum())
        max_overlap = min(common_bits + min(a.hidden, b.hidden), a.max_size, b.max_size)
        if not meets_jaccard_threshold(
            max_overlap, a.min_size + b.min_size, threshold
        ) or self._is_one_group(a, b):
            return
        if len(a.sets) < len(b.sets):
            a, b = b, a
        if not a.children:
            yield from self._leaf_candidates(a, b, threshold)
        elif a is b:
            left, right = a.children
            for pair in ((left, left), (right, right), (left, right)):
                yield from self._candidates(*pair, threshold)
        else:
            for child in a.children:
                yield from self._candidates(child, b, threshold)

    def _leaf_candidates(
        self, a: _Node, b: _Node, threshold: Fraction
    ) -> Iterator[tuple[int, int]]:
        is_cross_group = self.group[a.sets, None] != self.group[b.sets]
        rows, columns = (
            is_cross_group & (a.sets[:, None] < b.sets) if a is b else is_cross_group
        ).nonzero()
        left, right = a.sets[rows], b.sets[columns]
        common_bits = np.bitwise_count(self._bitmaps[left] & self._bitmaps[right])
        max_overlap = common_bits.sum(axis=1, dtype=int) + np.minimum(
            self._hidden[left], self._hidden[right]
        )
        is_candidate = meets_jaccard_threshold(
            max_overlap, self._sizes[left] + self._sizes[right], threshold
        )
        return zip(left[is_candidate].tolist(), right[is_candidate].tolist())

    def _is_one_group(self, a: _Node, b: _Node) -> bool:
        group = self.group[a.sets[0]]
        return (self.group[b.sets] == group).all() and (
            self.group[a.sets] == group
        ).all()

    def _set(self, set_id: int) -> np.ndarray:
        return self._shingles[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _leaf_order(self) -> np.ndarray:
        """Order sets by size bucket, then minimum hash, so similar sets tend to be adjacent."""
        return np.lexsort(
            (self._shingles[self._bounds[:-1]], np.rint(2 * np.log2(self._sizes)))
        )

    def _build(self, set_ids: np.ndarray) -> _Node:
        halves = np.array_split(set_ids, 2) if len(set_ids) > _LEAF_SIZE else []
        children = tuple(map(self._build, halves))
        bitmaps = [child.bitmap for child in children] or self._bitmaps[set_ids]
        sizes = self._sizes[set_ids]
        max_collisions = int(self._hidden[set_ids].max())
        union_bitmap = np.bitwise_or.reduce(bitmaps)
        return _Node(
            set_ids,
            union_bitmap,
            int(sizes.min()),
            int(sizes.max()),
            max_collisions,
            children,
        )


def meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap and collision count. Shingles unique to one set need no bit."""
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    n_words = int(min(is_shared.sum(), _BITS_PER_SHINGLE * sizes.mean())) // 64 + 1
    shared_mask = is_shared[shingle_ids]
    bit_positions = (np.cumsum(is_shared) % (64 * n_words))[shingle_ids[shared_mask]]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    bits = np.zeros((len(sizes), 64 * n_words), bool)
    bits[set_ids, bit_positions] = True
    n_collisions = np.bincount(set_ids, minlength=len(sizes)) - bits.sum(axis=1)
    return np.packbits(bits, axis=1).view(np.uint64), n_collisions
