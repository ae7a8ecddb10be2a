"""Language-agnostic document statistics for separating prose from low-quality text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from airlens.llm.text import (
    Tokens,
    to_struct_array,
    classify_code_points,
    to_code_points,
    map_texts,
    split_words,
)

STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "short_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
)

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
# Punctuation used in ordinary prose. Any other punctuation counts as a symbol.
_PROSE_PUNCTUATION = ".,;:!?'\"()-–—…¿¡«»“”‘’。、，！？"


def text_statistics(text: Column | str) -> Column:
    """Return a struct with one double per name in ``STATISTICS``, all 0 for null or blank text."""
    return map_texts(
        text, _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = Tokens.of(pc.split_pattern(pc.ascii_trim_whitespace(texts), "\n"))
    n_texts = len(texts)
    vocab_size = len(words.distinct)

    code_points, word_indices = to_code_points(words.distinct)
    char_classes = classify_code_points(code_points, _classify_character)
    class_counts = (
        np.bincount(word_indices * 5 + char_classes, minlength=5 * vocab_size)
        .reshape(-1, 5)
        .T
    )
    lower, upper, digits, punctuation, symbols = map(
        words.total, class_counts.astype(float, order="C")
    )
    n_chars = lower + upper + digits + punctuation + symbols
    ends_sentence = pc.ends_with(words.distinct, ".").to_numpy(zero_copy_only=False)

    is_same_text = words.text_of[1:] == words.text_of[:-1]
    first = words.codes[:-1][is_same_text]
    second = words.codes[1:][is_same_text]
    bigram_text_indices = words.text_of[1:][is_same_text]
    n_bigrams = np.maximum(words.counts - 1, 0)
    n_distinct_words, top_word_count = _distinct_and_mode_counts(
        words.text_of, words.codes, n_texts
    )
    n_distinct_bigrams, _ = _distinct_and_mode_counts(
        bigram_text_indices, first.astype(np.int64) * vocab_size + second, n_texts
    )
    n_distinct_lines, _ = _distinct_and_mode_counts(lines.text_of, lines.codes, n_texts)

    def ratio(
        numerator: np.ndarray, denominator: np.ndarray = words.counts
    ) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    return to_struct_array(
        n_words=words.counts.astype(float),
        mean_word_length=ratio(n_chars),
        words_per_line=ratio(words.counts, lines.counts),
        letter_share=ratio(lower + upper, n_chars),
        upper_share=ratio(upper, lower + upper),
        digit_share=ratio(digits, n_chars),
        symbol_share=ratio(symbols, n_chars),
        punctuation_share=ratio(punctuation, n_chars),
        short_word_share=ratio(words.total(class_counts.sum(axis=0) <= 3)),
        letterless_word_share=ratio(
            words.total(class_counts[_LOWER] + class_counts[_UPPER] == 0)
        ),
        sentence_end_share=ratio(words.total(ends_sentence)),
        distinct_word_share=ratio(n_distinct_words),
        top_word_share=ratio(top_word_count),
        stutter_share=ratio(
            np.bincount(bigram_text_indices[first == second], minlength=n_texts),
            n_bigrams,
        ),
        repeated_pair_share=ratio(n_bigrams - n_distinct_bigrams, n_bigrams),
        repeated_line_share=ratio(lines.counts - n_distinct_lines, lines.counts),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _distinct_and_mode_counts(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct codes and the count of its most frequent code."""
    n_codes = int(codes.max(initial=0)) + 1
    keys, counts = np.unique(text_indices * n_codes + codes, return_counts=True)
    key_text_indices = keys // n_codes
    mode_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(mode_counts, key_text_indices, counts)
    return np.bincount(key_text_indices, minlength=n_texts), mode_counts
