"""Byte-level byte-pair encoding (BPE), vectorized to apply merges to many words at once.

Each task processes its partition in chunks and stores the distinct uncached words as one linked
list of bytes. An inverted index maps each pair of adjacent tokens to its positions in those words.
Merges are applied in rank order, each to all its positions at once, and only the pairs adjacent to
a merged token are reindexed. Merge cost therefore scales with distinct words rather than
occurrences, a word of n bytes costs O(n log n), and no text is shuffled.
"""

import base64
import heapq
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from airlens.llm.text import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    map_texts,
    iter_text_chunks,
)

# GPT-2 pre-tokenization pattern, which splits text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task size limit for cached words and their token ids (about 400,000 words).
WORD_CACHE_BYTES = 16 << 20

_NONE = -1
# Pre-tokenize this much text at a time, since words take ten times the memory as Python strings.
_SPLIT_BYTES = 1 << 16


class Vocabulary:
    """A trained byte-level BPE vocabulary, with tokens in merge order.

    A token's rank is its id. Every single byte must be a token. The split pattern classifies
    letters and digits using the Unicode version of the ``regex`` package, so tokenizers built on
    another version may split recently added characters differently.
    """

    def __init__(self, tokens: Sequence[bytes], split_pattern: str = SPLIT_PATTERN):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.split_pattern = split_pattern
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_idx]] * len(tokens) + ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (len(tokens) ** 2, _NONE)]
        ).T.copy()

    @classmethod
    def from_rank_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)],
            split_pattern,
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of tokens, or -1 if the pair has no merge."""
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._merged[indices], _NONE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a non-empty array to token ids."""
        return WordCache(self).encode(texts)

    def split(self, texts: pa.Array) -> pa.ChunkedArray:
        """Pre-tokenize each text into words, as bytes. Merges never cross word boundaries."""
        find_words = regex.compile(self.split_pattern).findall
        list_type = pa.list_(pa.binary())
        chunks = (
            chunk.to_pylist() for chunk in iter_text_chunks([texts], _SPLIT_BYTES)
        )
        return pa.chunked_array(
            [pa.array(map(find_words, chunk), list_type) for chunk in chunks], list_type
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes; null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        token_bytes = self.tokens.take(pc.if_else(is_known, flat_ids, None))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(to_list_array(token_bytes, lengths), b""),
            None,
        )


class WordCache:
    """A cache of token ids by word, so that merges are only computed for new words.

    When it exceeds ``max_bytes``, it evicts all words except those in the latest batch of texts.
    """

    def __init__(self, vocabulary: Vocabulary, max_bytes: int = WORD_CACHE_BYTES):
        self._vocabulary = vocabulary
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __len__(self) -> int:
        return len(self._words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a non-empty array to token ids."""
        words = self._vocabulary.split(texts)
        text_offsets = counts_to_offsets(pc.list_value_length(words).to_numpy())
        cache_indices = self._enter(pc.list_flatten(words))
        ids_per_word = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            recent_indices = cache_indices.unique()
            self._words, self._ids = self._words.take(recent_indices), self._ids.take(
                recent_indices
            )
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def _enter(self, words: pa.ChunkedArray) -> pa.Array:
        """Append new words to the cache and return each word's index. Existing indices are kept."""
        n_cached = len(self)
        dict_encoded = pa.concat_arrays(
            [self._words, *words.chunks]
        ).dictionary_encode()
        new_ids = _BpeMerger(
            self._vocabulary, dict_encoded.dictionary[n_cached:].to_pylist()
        ).run()
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        return dict_encoded.indices[n_cached:]


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    round_trip: bool = False,
    slab_bytes: int = 4 << 20,
) -> DataFrame:
    """Add a ``token_ids`` column and, with ``round_trip``, a ``decoded`` column of their bytes.

    Special tokens are not supported: their strings are encoded as ordinary text. Null text is
    treated as empty and yields no ids. Texts are never truncated, and each row is encoded
    independently, including duplicates. Existing columns with the output names are overwritten and
    all others are preserved. Empty input returns an empty DataFrame. Each task needs about thirty
    times ``slab_bytes`` of memory; that setting does not affect the ids.
    """
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )
    # Each task deserializes its own empty copy of the cache.
    word_cache = WordCache(vocabulary)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = word_cache.encode(texts)
        if round_trip:
            return to_struct_array(token_ids=ids, decoded=vocabulary.decode(ids))
        return to_struct_array(token_ids=ids)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    encoded = map_texts(text_col, encode_chunk, schema, slab_bytes)
    return docs.withColumns({name: encoded[name] for name in output_types})


def decode_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes; null if it is null or has a null or unknown id."""

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return arrow_udf(decode, "binary")(token_ids)


class _BpeMerger:
    """Applies BPE merges to a doubly linked list of tokens, each stored at its starting byte."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        self.vocabulary = vocabulary
        self.bounds = counts_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        self.token = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        positions = np.arange(len(self.token), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.bounds[:-1]] = _NONE
        self.after[self.bounds[1:] - 1] = _NONE
        # The index maps each merge rank to its pair positions. Entries are invalidated lazily: an
        # entry is stale once ``pending`` holds a different rank for its position.
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks_due: list[int] = []
        self.pending = np.full(len(self.token), _NONE, np.int32)
        for chunk in np.array_split(positions, len(positions) // 500_000 + 1):
            self._index_pairs(chunk)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self.ranks_due:
            rank = heapq.heappop(self.ranks_due)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.pending[positions] == rank]
            if len(positions):
                self._merge(rank, self._without_overlaps(np.sort(positions)))
        token_positions = np.flatnonzero(self.token != _NONE)
        return to_list_array(
            self.token[token_positions],
            np.diff(token_positions.searchsorted(self.bounds)),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of overlapping pairs (as in "aaaa"), from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, rank: int, left: np.ndarray) -> None:
        right = self.after[left]
        next_pos = self.after[right]
        self.token[left], self.token[right] = rank, _NONE
        self.pending[left] = self.pending[right] = _NONE
        self.after[left] = next_pos
        has_next = next_pos != _NONE
        self.before[next_pos[has_next]] = left[has_next]
        prev_pos = self.before[left]
        has_unmerged_prev = prev_pos != _NONE
        has_unmerged_prev[1:] &= prev_pos[1:] != left[:-1]
        self._index_pairs(np.concatenate([prev_pos[has_unmerged_prev], left]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Add the pair starting at each position to the index, if it can be merged."""
        positions = positions[self.after[positions] != _NONE]
        ranks = self.vocabulary.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        self.pending[positions] = ranks
        can_merge = ranks != _NONE
        positions = positions[can_merge]
        ranks = ranks[can_merge]
        if not len(ranks):
            return
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks_due, rank)
            self.index[rank].append(positions[start:stop])
