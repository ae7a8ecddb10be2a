"""Span-level language identification.

Each word's script restricts the candidates to the languages written in that script. Candidates are
scored with naive Bayes over the word's character n-grams. Viterbi decoding then assigns a language
to every word, with a penalty for each language switch, so that a foreign sentence gets its own span
but a single ambiguous word does not.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from airlens.llm.text import (
    WORD_PATTERN,
    Tokens,
    to_struct_array,
    counts_to_offsets,
    classify_code_points,
    to_code_points,
    map_texts,
    iter_text_chunks,
    split_words,
)

UNDETERMINED = "und"
# The model uses about 256 KB per language, and every task holds a copy in memory.
MAX_LANGUAGES = 256

# First code point of each range of Unicode blocks whose letters share a script.
_SCRIPT_STARTS = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "other",
    0x0750: "Arabic",
    0x0780: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3130: "Hangul",
    0x3190: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "other",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "other",
    0x20000: "Han",
}
_SCRIPT_START_POINTS = tuple(_SCRIPT_STARTS)
_SCRIPTS = ("no letter", *dict.fromkeys(_SCRIPT_STARTS.values()))
# Minimum fraction of a language's words in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.02

_NGRAM_HASH_BITS = 16
_N_BUCKETS = 1 << _NGRAM_HASH_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(2654435761)
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and a mask of the scripts used, for each language."""

    languages: tuple[str, ...]
    gram_log_probs: np.ndarray
    scripts: np.ndarray

    def word_scores(self, spelling: "_Spelling") -> np.ndarray:
        """Return each word's log likelihood per language, relative to its best language."""
        n_words = len(spelling.script)
        scores = np.zeros((len(self.languages), n_words))
        for word_indices, buckets in spelling.grams():
            for lang_scores, log_probs in zip(scores, self.gram_log_probs):
                lang_scores += (
                    np.bincount(word_indices, log_probs[buckets], n_words)
                    / _MAX_NGRAM_LENGTH
                )
        # A word with no letters, or in a script that no language uses, scores equally for all.
        is_candidate = self.scripts[:, spelling.script]
        scores = np.where(is_candidate, scores, -1e9)
        scores -= scores.max(axis=0)
        # Clip scores so that one outlier, such as a name, cannot outweigh the surrounding sentence.
        clipped = np.maximum(scores, -(6 + spelling.n_letters / 8))
        return np.where(is_candidate, clipped, scores).T.astype(np.float32, order="C")


def fit_language_model(
    docs: DataFrame,
    *,
    docs_per_language: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of about ``docs_per_language`` documents per language.

    Documents are sampled by id hash, and features are counted on the executors. Rows with a null
    language or no letters are ignored, and texts are deduplicated within each language. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).alias("text"),
        (pmod(xxhash64(id_col), lit(1 << 52)) / float(1 << 52)).alias("draw"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = np.zeros((len(doc_counts), _N_BUCKETS + len(_SCRIPTS)))
    if doc_counts:
        lang_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
            "int"
        )
        sample_rates = lit(
            [docs_per_language / n_docs for n_docs in doc_counts.values()]
        )
        totals = (
            labelled_df.filter(col("draw") < get(sample_rates, lang_index))
            .select(lang_index.alias("language"), make_valid_utf8("text").alias("text"))
            .distinct()
            .mapInArrow(_count_features, "language long, feature long, n double")
            .groupBy("language", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
            "n"
        ].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.split(counts, [_N_BUCKETS], axis=1)
    )
    # Smooth all languages equally, or unseen n-grams would favor the one with the least data.
    log_probs = np.log(ngram_freqs + 0.01 / _N_BUCKETS).astype(np.float32)
    return LanguageModel(
        tuple(doc_counts), log_probs, script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = 14.0,
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` and ``score`` columns, replacing any that already exist.

    Spans cover the full text without truncation. Each has a ``start``, an exclusive ``end`` (both
    in code points) and a ``lang``. ``lang_pred`` is the language with the most letters, with ties
    broken alphabetically. ``score`` is its fraction of the letters times the model's confidence
    over its spans. Null texts and texts without letters get ``und``, score 0 and no spans, as do
    all texts if the model has no languages. Rows are scored independently, including duplicates.
    Empty input produces empty output. Does not shuffle.
    """
    predictions = map_texts(
        text_col,
        lambda texts: _predict_languages(texts, model, switch_penalty),
        "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>",
        slab_bytes=(32 << 20) // max(len(model.languages), 4),
    )
    return docs.withColumns(
        {name: predictions[name] for name in ("lang_pred", "score", "spans")}
    )


def viterbi_decode(
    words: Tokens, scores: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi state of each word, given ``scores`` indexed by distinct word and state.

    Texts are decoded as one batch, sorted longest first so the active texts always form a prefix.
    """
    order = np.argsort(-words.counts)
    starts = counts_to_offsets(words.counts)[order]
    lengths = words.counts[order]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = np.zeros((len(order), scores.shape[1]))
    best_prev_state = np.zeros(len(words.codes), np.uint8)
    switched = np.zeros((len(words.codes), scores.shape[1]), bool)
    for step, n_active in enumerate(active_counts):
        positions = starts[:n_active] + step
        prev_scores = path_scores[:n_active]
        switch_scores = prev_scores.max(axis=1, keepdims=True) - switch_penalty
        best_prev_state[positions], switched[positions] = (
            prev_scores.argmax(axis=1),
            prev_scores < switch_scores,
        )
        path_scores[:n_active] = np.maximum(prev_scores, switch_scores) + scores.take(
            words.codes[positions], axis=0
        )
    path = np.zeros(len(words.codes), np.int64)
    state = path_scores.argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        positions = starts[:n_active] + step
        current = state[:n_active]
        path[positions] = current
        state[:n_active] = np.where(
            switched[positions, current], best_prev_state[positions], current
        )
    return path


class _Spelling(NamedTuple):
    """Lowercased letter code points of distinct words, with a space on each side of every word."""

    points: np.ndarray
    word_of: np.ndarray
    n_letters: np.ndarray
    script: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Spelling":
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words).cast(pa.string()), "", " "
        )
        code_points, word_indices = to_code_points(padded)
        scripts = classify_code_points(code_points, _get_script_index)
        is_letter = scripts > 0
        n_letters = np.bincount(word_indices[is_letter], minlength=len(words))
        first_script = np.append(scripts[is_letter], 0)[
            counts_to_offsets(n_letters)[:-1]
        ]
        keep_mask = (
            is_letter | (code_points == ord(" ")) & (n_letters > 0)[word_indices]
        )
        return cls(
            code_points[keep_mask],
            word_indices[keep_mask],
            n_letters,
            first_script * (n_letters > 0),
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and hash buckets of all n-grams, one n-gram length at a time."""
        hashes = np.ones(len(self.points) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + self.points[offset:]
            ) * _HASH_MULTIPLIER
            word_indices = self.word_of[offset:]
            within_word = word_indices == self.word_of[: len(word_indices)]
            yield word_indices[within_word], (
                hashes[within_word] >> (32 - _NGRAM_HASH_BITS)
            ).astype(np.intp)


def _get_script_index(character: str) -> int:
    if not character.isalpha():
        return 0
    return _SCRIPTS.index(
        _SCRIPT_STARTS[
            _SCRIPT_START_POINTS[bisect_right(_SCRIPT_START_POINTS, ord(character)) - 1]
        ]
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language. Script feature ids follow the bucket ids."""
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            counts = np.zeros(_N_BUCKETS + len(_SCRIPTS))
            for texts in iter_text_chunks(
                [batch["text"].filter(pc.equal(batch["language"], language))]
            ):
                words = split_words(texts)
                spelling = _Spelling.of(words.distinct)
                word_counts = np.bincount(words.codes) * (spelling.n_letters > 0)
                counts[_N_BUCKETS:] += np.bincount(
                    spelling.script, word_counts, len(_SCRIPTS)
                )
                for word_indices, buckets in spelling.grams():
                    counts[:_N_BUCKETS] += np.bincount(
                        buckets, word_counts[word_indices], _N_BUCKETS
                    )
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(feature_ids), language),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    labels = [UNDETERMINED] * len(texts)
    confidence = np.zeros(len(texts))
    spans = [[]] * len(texts)
    if model.languages:
        words = split_words(texts)
        spelling = _Spelling.of(words.distinct)
        scores = model.word_scores(spelling)
        paths = viterbi_decode(words, scores, switch_penalty)
        offsets = counts_to_offsets(words.counts)
        for row in np.flatnonzero(words.total(spelling.n_letters)).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            codes = words.codes[row_slice]
            path = paths[row_slice]
            letter_counts = np.bincount(path, spelling.n_letters[codes])
            main_lang = letter_counts.argmax()
            log_likelihoods = scores.take(codes[path == main_lang], axis=0).sum(
                axis=0, dtype=float
            )
            odds = np.exp(log_likelihoods - log_likelihoods.max())
            labels[row] = model.languages[main_lang]
            confidence[row] = (
                letter_counts[main_lang]
                / letter_counts.sum()
                * odds[main_lang]
                / odds.sum()
            )
            spans[row] = _build_spans(texts[row].as_py(), path, model.languages)
    return to_struct_array(
        lang_pred=pa.array(labels), score=confidence, spans=pa.array(spans, _SPANS_TYPE)
    )


def _build_spans(
    text: str, path: np.ndarray, languages: tuple[str, ...]
) -> list[tuple[int, int, str]]:
    switch_indices = (np.flatnonzero(path[1:] != path[:-1]) + 1).tolist()
    word_starts = (
        [match.start() for match in re.finditer(WORD_PATTERN, text)]
        if switch_indices
        else []
    )
    boundaries = [0, *(word_starts[i] for i in switch_indices), len(text)]
    return list(
        zip(
            boundaries,
            boundaries[1:],
            (languages[path[i]] for i in [0, *switch_indices]),
        )
    )
