"""End-to-end tests for the built-in corpus queries and the pipeline on full tables."""

import html
import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from statistics import fmean

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airlens.llm import queries, recipe
from airlens.scratch import materialize
from tests.background import started
from tests.compare import read_table, to_records, values
from tests.llm import brute_force
from tests.llm.samples import table, with_clashing_columns

QUERIES = (
    queries.jaccard_groups,
    queries.source_mix,
    queries.shard_assignment,
    queries.quality_scores,
    queries.exact_neighbours,
    queries.secret_spans,
    queries.token_round_trip,
    queries.document_languages,
    queries.page_texts,
    queries.approximate_neighbours,
)


@pytest.fixture(scope="module")
def result(corpus):
    with started(QUERIES, corpus) as wait_for:
        yield wait_for


@pytest.fixture(scope="module")
def docs(corpus):
    return {row["doc_id"]: row for row in read_table(corpus, "documents")}


@pytest.fixture(scope="module")
def per_document(result, docs):
    """Return a function that joins a query's rows one-to-one with the documents on doc_id."""

    def join_with_documents(query):
        assert values(result(query), "doc_id") == sorted(docs)
        return [docs[row["doc_id"]] | row for row in to_records(result(query))]

    return join_with_documents


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    return brute_force.load_tiktoken_encoding(
        tokenizer_dir / recipe.VOCABULARY_FILE
    ).encode_ordinary


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def held_out(rows):
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    return [row for row in rows if row["held_out"]]


def test_source_mix(per_document):
    rows = per_document(queries.source_mix)
    sampled_tokens = Counter()
    for row in rows:
        assert (
            row["taken"] <= 2 * row["size"] == 2 * len(brute_force.words(row["text"]))
        )
        sampled_tokens[row["source"], row["source_size"], row["target"]] += row["taken"]
    assert all(abs(n - target) <= 0.5 for (_, _, target), n in sampled_tokens.items())
    assert sum(target for *_, target in sampled_tokens) == pytest.approx(
        1.5 * sum(r["size"] for r in rows)
    )
    normalized_targets = [
        target / (3, 1, 2)[i % 3]
        for i, (_, size, target) in enumerate(sorted(sampled_tokens))
        if target < 2 * size
    ]
    assert min(normalized_targets) == pytest.approx(max(normalized_targets))


def test_jaccard_groups(per_document, docs):
    texts = {doc_id: row["text"] for doc_id, row in docs.items()}
    components = brute_force.find_connected_components(
        texts, brute_force.find_similar_pairs(texts, 4, "0.85")
    )
    for row in per_document(queries.jaccard_groups):
        assert row["n_shingles"] == len(brute_force.shingles(row["text"], 4))
        assert row["component_id"] == components[row["doc_id"]]


def test_shard_assignment(per_document):
    rows = per_document(queries.shard_assignment)
    for row in rows:
        content = row["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        assert row["grown_shard"] in (row["shard"], 8)
    shard_sizes = Counter(row["shard"] for row in rows)
    assert sorted((row["shard"], row["slot"]) for row in rows) == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]


def test_quality_accuracy_on_held_out_labels(per_document, corpus):
    labels = {row["doc_id"]: row["quality"] for row in read_table(corpus, "labels")}
    rows = [
        row
        for row in held_out(per_document(queries.quality_scores))
        if row["doc_id"] in labels
    ]
    assert fmean(row["predicted"] == labels[row["doc_id"]] for row in rows) >= 0.97


def test_language_accuracy_on_held_out_documents(per_document):
    rows = held_out(per_document(queries.document_languages))
    assert fmean(row["lang_pred"] == row["lang"] for row in rows) >= 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_secret_spans(per_document):
    for row in per_document(queries.secret_spans):
        spans = brute_force.find_secret_spans(row["text"], whole_match=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized_spans,
            sha256_hex(serialized_spans),
        )
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert all(
            row[f"n_{kind}"] == kind_counts[kind]
            for kind in ("assign", "access", "hex")
        )


def test_token_round_trip(per_document, encode):
    for row in per_document(queries.token_round_trip):
        ids = encode(row["text"])
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
        )
        assert row["decoded_sha256"] == sha256_hex(row["text"])


def test_page_texts(result, corpus):
    expected = []
    for page in read_table(corpus, "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    extracted = result(queries.page_texts)
    assert values(extracted, "page_id", "url", "text", "n_chars") == sorted(expected)


def test_exact_and_approximate_neighbors(result, corpus):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(corpus, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    exact = result(queries.exact_neighbours)
    assert values(exact, *exact.column_names) == brute_force.find_top_k_neighbors(
        quantized, query_ids, 20
    )
    expected = {
        hit[::2] for hit in brute_force.find_top_k_neighbors(vectors, query_ids, 20)
    }
    actual = values(result(queries.approximate_neighbours), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, corpus, docs, encode
):
    labels = {row["doc_id"]: row["quality"] for row in read_table(corpus, "labels")}
    longest_good_doc = max(
        (docs[n] for n in labels if labels[n]), key=lambda row: row["n_chars"]
    )
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, longest_good_doc["text"]),
        (longest_good_doc["doc_id"], longest_good_doc["text"]),
    ]
    df = recipe.read_table(spark, corpus, "documents")
    df = df.unionByName(
        table("doc_id long, text string", edge_cases), allowMissingColumns=True
    )
    stage_dfs = [with_clashing_columns(df)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    assert all(stage_df.dtypes == stage_dfs[0].dtypes for stage_df in stage_dfs[:-1])
    filtered, deduplicated, redacted = (
        dict(values(stage_df.dropna(subset="doc_id"), "doc_id", "text"))
        for stage_df in stage_dfs[1:4]
    )

    assert (
        fmean((doc_id in filtered) == label for doc_id, label in labels.items()) >= 0.99
    )
    components = brute_force.find_connected_components(
        filtered, brute_force.find_similar_pairs(filtered, 5, "0.8")
    )
    assert set(deduplicated) == set(redacted) == set(components.values())
    for doc_id, text in deduplicated.items():
        assert (redacted[doc_id] == text) == (not brute_force.find_secret_spans(text))
        assert not brute_force.find_secret_spans(redacted[doc_id])
    mixed = values(stage_dfs[4], "doc_id", "text", "n_chars")
    n_words = sum(len(brute_force.words(text)) for text in redacted.values())
    n_sampled = sum(len(brute_force.words(text)) for _, text, _ in mixed)
    assert n_sampled == pytest.approx(1.5 * n_words, abs=11)
    assert all(len(text) == n_chars for _, text, n_chars in mixed)
    assert values(stage_dfs[5], "doc_id", "token_ids") == sorted(
        (n, encode(t)) for n, t, _ in mixed
    )


def test_empty_tables_return_empty_results(corpus, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        empty_table = pq.read_schema(f"{corpus}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    all_queries = (corpus_pipeline.run, *QUERIES)
    with started(all_queries, str(tmp_path)) as wait_for:
        assert [len(wait_for(query)) for query in all_queries] == [0] * len(all_queries)
