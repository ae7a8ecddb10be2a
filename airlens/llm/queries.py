"""Predefined queries that run each corpus operator on a full table in a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from airlens.llm import recipe
from airlens.llm.approximate_search import build_index
from airlens.llm.bpe import encode_documents
from airlens.llm.exact_search import exact_top_k, quantize
from airlens.llm.jaccard import jaccard_join
from airlens.llm.language import fit_language_model, identify_languages
from airlens.llm.main_text import extract_main_text, fit_content_model
from airlens.llm.quality import score_quality
from airlens.llm.recipe import is_held_out, read_table
from airlens.llm.secret_scan import BASE_DETECTORS, OPAQUE_TOKEN_DETECTOR, scan_secrets
from airlens.llm.sharding import assign_shards, compute_placement, build_uniform_layout
from airlens.operators.relational import repartition_for_parallelism

N_SHARDS = 8
N_NEIGHBORS = 20
# Vectors whose id is a multiple of this value are also used as queries.
QUERY_STRIDE = 20


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the default mixture."""
    return recipe.build_default_mixture(
        repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    ).usage()


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 0.85 Jaccard similarity over four-word shingles."""
    docs = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    return jaccard_join(docs, width=4, threshold=0.85).groups()


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard.

    ``size`` is the text's byte length plus one for a separator. Null text has 0 bytes and checksum 0.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = compute_placement(
        col("doc_id"), build_uniform_layout(N_SHARDS + 1)
    )["shard"]
    return assign_shards(manifest_df, build_uniform_layout(N_SHARDS)).select(
        *manifest_df.columns,
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
        "region",
        "rack",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    scored_df = score_quality(docs, recipe.train_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's exact top-k by inner product, with components quantized to 1/64 steps."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize("embedding", 64))
    return exact_top_k(vectors, _select_query_vectors(vectors), N_NEIGHBORS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, treating documents as repositories and sources as owners.

    ``spans`` lists them as ``kind:start:end``, and ``verdicts`` follows the same order.
    ``base_sha256`` is the checksum of that list, excluding spans detected by ownership alone. Each
    span covers the full match, so an assignment's span starts at its keyword.
    """
    kinds = lit(
        [detector.kind for detector in (*BASE_DETECTORS, OPAQUE_TOKEN_DETECTOR)]
    )

    def to_full_match(span: Column) -> Column:
        detector_order = array_position(kinds, span["kind"]).alias("order")
        other_fields = (span[name].alias(name) for name in ("kind", "end", "verdict"))
        return struct(span["match_start"].alias("start"), detector_order, *other_fields)

    def filter_by_kind(predicate) -> Column:
        return F.filter("secrets", lambda span: predicate(span["kind"]))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(filter_by_kind(lambda span_kind: span_kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scan = scan_secrets(
        repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    )
    sorted_matches = sort_array(transform("secrets", to_full_match)).alias("secrets")
    matches_df = scan.annotated().select("doc_id", sorted_matches)
    return matches_df.select(
        "doc_id",
        *(count_spans(detector.kind) for detector in BASE_DETECTORS),
        sha2(
            format_spans(
                filter_by_kind(lambda kind: kind != OPAQUE_TOKEN_DETECTOR.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_join("secrets.verdict", ",").alias("verdicts"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    docs = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    encoded_df = encode_documents(docs, recipe.vocabulary(), round_trip=True)
    return encoded_df.select("doc_id", *recipe.token_checksum_columns())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, from a model fit on ``lang``."""
    docs = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    n_spans = size("spans").alias("n_spans")
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        repartition_for_parallelism(pages), fit_content_model(pages)
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's approximate top-k by inner product, probing posting lists for 95% recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = _select_query_vectors(vectors)
    index = build_index(vectors)
    return index.search(
        queries, N_NEIGHBORS, index.ratio_for_recall(queries, N_NEIGHBORS)
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
