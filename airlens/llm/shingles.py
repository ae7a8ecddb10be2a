"""Compute a text's set of shingles (word n-grams) as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from airlens.llm.hashing import splitmix64
from airlens.llm.text import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    map_texts,
    split_words,
)


def shingle_set(
    text: Column | str, ngram_size: int, sample_fraction: float = 1.0
) -> Column:
    """Return a struct of the set's ``size``, 128-bit ``fingerprint`` and sorted ``shingles``.

    ASCII letters are lowercased before hashing. A text with fewer than ``ngram_size`` words has one
    shingle, and a null or blank text has none. ``shingles`` is sampled by hash at
    ``sample_fraction``, consistently across texts; ``size`` and ``fingerprint`` cover the full set.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = _hash_shingle_sets(texts, ngram_size)
        sampled = (
            sets
            if sample_fraction >= 1
            else [
                hashes[hashes & 0xFFFF < sample_fraction * 0x10000] for hashes in sets
            ]
        )
        return to_struct_array(
            size=np.array([len(hashes) for hashes in sets]),
            fingerprint=pa.array([xxhash.xxh3_128_digest(hashes) for hashes in sets]),
            shingles=to_list_array(
                np.concatenate(sampled), [len(hashes) for hashes in sampled]
            ),
        )

    return map_texts(
        text, compute_shingles, "size long, fingerprint binary, shingles array<long>"
    )


def _hash_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a short one forms a full shingle without running into the next.
    padded = np.zeros(len(words.codes) + ngram_size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + ngram_size * words.text_of] = word_hashes[
        words.codes
    ]
    hashes = padded
    for offset in range(1, ngram_size):
        hashes = splitmix64(hashes[:-1]) + padded[offset:]
    hashes = hashes.view(np.int64)
    shingle_counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    return [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(
            counts_to_offsets(words.counts + ngram_size).tolist(),
            shingle_counts.tolist(),
        )
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
