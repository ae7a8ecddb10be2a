"""Tests for span-level language identification. All sentences are synthetic."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from airlens.llm.language import viterbi_decode, fit_language_model, identify_languages
from airlens.llm.text import counts_to_offsets, split_words
from tests.compare import to_records, values
from tests.llm.samples import documents, with_clashing_columns

SENTENCES = {
    "en": "the children walked through the town with their mother and watched the weather change",
    "de": "die Kinder gingen mit ihrer Mutter durch die Stadt und sahen wie sich das Wetter ändert",
    "ru": "дети шли по городу с матерью и смотрели как меняется погода",
    "zh": "孩子们和母亲一起走过小镇看着天气变化",
}


@pytest.fixture(scope="module")
def model():
    rows = [
        (doc_id, text, None, lang)
        for doc_id, (lang, text) in enumerate(SENTENCES.items())
    ]
    edge_case_rows = [
        (7, None, None, "xx"),
        (8, "123", None, "yy"),
        (None, "unlabelled"),
        rows[0],
    ]
    return fit_language_model(with_clashing_columns(documents(rows + edge_case_rows)))


def run_language_identification(texts, model):
    docs = with_clashing_columns(documents((None, text, None, "xx") for text in texts))
    return to_records(
        identify_languages(docs.withColumn("score", lit("old")).coalesce(1), model)
    )


def test_viterbi_decode_finds_highest_scoring_path():
    rng = np.random.default_rng(5)
    words = split_words(
        pa.array([" ".join(rng.choice(list("abcdef"), n % 7)) for n in range(40)])
    )
    scores = rng.normal(0, 2, (len(words.distinct), 3))
    paths = viterbi_decode(words, scores, 1.5)
    for start, stop in pairwise(counts_to_offsets(words.counts)):
        emission_scores = scores[words.codes[start:stop]]
        path_scores = {
            path: sum(map(np.take, emission_scores, path))
            - 1.5 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert path_scores[tuple(paths[start:stop])] == pytest.approx(
            max(path_scores.values())
        )


def test_splits_multilingual_text_at_language_boundaries(model):
    segments = [
        ("en", f"😀 {SENTENCES['en']} die {SENTENCES['en']}.\n"),
        ("de", SENTENCES["de"] + " "),
    ]
    segments += [("ru", "юг "), ("zh", "雨")]
    text = "".join(segment for _, segment in segments)
    (row,) = run_language_identification([text], model)
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]
    ] == segments
    assert row["lang_pred"] == "en" and 0.6 < row["score"] < 0.7


def test_handles_edge_case_texts(model):
    long_text = f"{SENTENCES['en']} " * 2000 + f"{SENTENCES['de']} " * 3000
    rows = run_language_identification(
        [None, "", "12 + 3 😀", "Ελληνικά", long_text, "ПОГОДА", "ПОГОДА"], model
    )
    assert model.languages == ("de", "en", "ru", "zh")
    assert [
        (row["lang_pred"], round(row["score"], 2), len(row["spans"])) for row in rows
    ] == [
        *[("und", 0, 0)] * 3,
        ("de", 0.25, 1),
        ("de", 0.6, 2),
        *[("ru", 1, 1)] * 2,
    ]
    assert [row["lang_pred"] for row in run_language_identification([None], model)] == [
        "und"
    ]


def test_handles_empty_training_data_and_empty_input(model):
    untrained_model = fit_language_model(documents([]))
    assert values(
        identify_languages(documents([(1, "text")]), untrained_model), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents([]), model).collect() == []
