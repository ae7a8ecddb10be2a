"""Helpers for vectorised text processing within a Spark task, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slab_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts as an Arrow UDF that returns ``return_type``.

    ``func`` receives nulls as empty strings and invalid UTF-8 bytes as U+FFFD.

    Spark's default 64 MB Arrow batch is copied several times off-heap, where it counts against the
    executor's memory overhead. This function therefore lowers the session's batch size unless it
    is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_text_chunks(batches, slab_bytes))
        # Python workers are reused across tasks and would otherwise retain memory the JVM needs.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(make_valid_utf8(text))


def iter_text_chunks(
    batches: Iterable[pa.Array], slab_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Rebatch texts, in order, into chunks that exceed ``slab_bytes`` by at most one text."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        texts, start = batch.fill_null(""), 0
        for stop, n_bytes in enumerate(pc.binary_length(texts).to_pylist(), 1):
            buffer_bytes += n_bytes + _ROW_OVERHEAD_BYTES
            if buffer_bytes >= slab_bytes:
                yield pa.concat_arrays([*buffer, texts[start:stop]])
                buffer, buffer_bytes, start = [], 0, stop
        buffer.append(texts[start:])
    if buffer_bytes:
        yield pa.concat_arrays(buffer)


class Tokens(NamedTuple):
    """The words or lines of a chunk of texts, flattened and dictionary-encoded."""

    distinct: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Tokens":
        """Build from one list of strings per text, dropping empty strings."""
        strings = token_lists.flatten()
        is_non_empty = pc.not_equal(strings, "")
        encoded = strings.filter(is_non_empty).dictionary_encode()
        text_indices = (
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        )
        counts = np.bincount(text_indices, minlength=len(token_lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum ``token_values``, one value per distinct token, over the tokens of each text."""
        return np.bincount(self.text_of, token_values[self.codes], len(self.counts))


def split_words(texts: pa.Array) -> Tokens:
    """Split each text into words, as defined by ``WORD_PATTERN``."""
    return Tokens.of(pc.ascii_split_whitespace(texts))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of the strings and the source string index of each."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    string_indices = np.repeat(
        np.arange(len(strings)), pc.utf8_length(strings).to_numpy()
    )
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), string_indices


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Map each code point to a uint8 class id, calling ``classify`` once per distinct character."""
    lookup = np.bincount(code_points)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [classify(chr(point)) for point in distinct_points]
    return lookup.astype(np.uint8)[code_points]
