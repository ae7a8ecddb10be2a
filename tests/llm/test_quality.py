"""Tests for text statistics, the rule ensemble and the quality classifier built on them."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from airlens.llm.quality import fit_quality_model, score_quality
from airlens.llm.rule_ensemble import fit_rule_ensemble
from airlens.llm.text_statistics import STATISTICS, text_statistics
from tests.compare import to_records, values
from tests.llm.samples import documents, generate_text, table, with_clashing_columns


def labels(rows):
    return table("doc_id long, quality int", rows)


def test_statistics_match_hand_computed_values():
    docs = documents(
        [(1, "Éa Éa 12 #.\nÉa Éa 12 #.\n"), (2, None), (3, " \n ")]
    ).coalesce(1)
    stats, *empty_stats = (
        row["s"] for row in to_records(docs.select(text_statistics("text").alias("s")))
    )
    assert empty_stats == [dict.fromkeys(STATISTICS, 0)] * 2
    assert stats == {
        "n_words": 8,
        "mean_word_length": 2,
        "words_per_line": 4,
        "letter_share": 1 / 2,
        "upper_share": 1 / 2,
        "digit_share": 1 / 4,
        "symbol_share": 1 / 8,
        "punctuation_share": 1 / 8,
        "short_word_share": 1,
        "letterless_word_share": 1 / 2,
        "sentence_end_share": 1 / 4,
        "distinct_word_share": 3 / 8,
        "top_word_share": 1 / 2,
        "stutter_share": 2 / 7,
        "repeated_pair_share": 3 / 7,
        "repeated_line_share": 1 / 2,
    }


def test_sparse_ensemble_recovers_noisy_conjunction_and_compiles_to_spark():
    rng = np.random.default_rng(1)
    features = {name: rng.random(3000) for name in ("a", "b", "c", "d")}
    true_labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    model = fit_rule_ensemble(
        features, true_labels ^ (rng.random(3000) < 0.1), penalty=0.005
    )
    assert 0 < len(model.weights) <= 25
    top_rule = max(model.weights, key=model.weights.get)
    assert {condition.feature for condition in top_rule} >= {"a", "b"}

    test_points = [(0.8, 0.2, 0.5, 0.5), (0.1, 0.2, 0.5, 0.5), (0.8, 0.9, 0.5, 0.5)]
    df = table("a double, b double, c double, d double", test_points)
    probabilities = to_records(df.select(model.probability(struct("*")).alias("p")))
    assert [row["p"] for row in probabilities] == pytest.approx(
        [0.9, 0.1, 0.1], abs=0.06
    )


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels():
    rows = [(n, generate_text(n, 40) if n % 2 else f"buy{n} " * 40) for n in range(40)]
    edge_cases = [
        (50, None),
        (51, ""),
        (None, generate_text(1, 40)),
        (52, "spam " * 400_000),
        rows[1],
    ]
    docs = with_clashing_columns(documents(rows + edge_cases)).withColumn(
        "score", lit("old")
    )
    label_rows = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (99, 0),
        (3, 7),
    ]
    model = fit_quality_model(docs, labels(label_rows), max_rows=30)
    assert model == fit_quality_model(
        docs.repartition(3), labels(label_rows[::-1]), max_rows=30
    )

    scored = to_records(score_quality(docs, model))
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == 45 and all(
        row["predicted"] == (row["score"] >= 0.3) for row in scored
    )
    assert all((scores[n] > 0.9) if n % 2 else (scores[n] < 0.1) for n in range(40))
    assert (
        0 <= scores[50] == scores[51] <= 1
        and scores[None] == scores[1]
        and scores[52] < 0.3
    )


def test_empty_or_single_class_labels_give_constant_scores():
    docs = documents([(1, "some text"), (2, None)])
    for label_rows, expected in [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)]:
        model = fit_quality_model(docs, labels(label_rows))
        assert values(score_quality(docs, model), "score") == pytest.approx(
            [expected] * 2
        )
    assert score_quality(
        documents([]), fit_quality_model(documents([]), labels(label_rows))
    ).isEmpty()
