"""Corpus pipeline that filters, deduplicates, redacts, mixes and tokenizes raw documents.

Each stage takes the Spark session, the output of the previous stage and the directory of the
input tables. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from airlens.llm import recipe
from airlens.llm.bpe import encode_documents
from airlens.llm.jaccard import drop_near_duplicates
from airlens.llm.quality import score_quality
from airlens.llm.secret_scan import scan_secrets
from airlens.operators.relational import repartition_for_parallelism
from airlens.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep them all."""
    input_df = repartition_for_parallelism(docs).select(
        "text", struct("*").alias("row")
    )
    scored_df = score_quality(input_df, recipe.train_quality_model(docs, sf_dir))
    return scored_df.filter(col("predicted") == 1).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    return _recompute_char_count(scan_secrets(docs).redacted())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate or repeat documents so that each source meets its target word count."""
    return _recompute_char_count(recipe.build_default_mixture(docs).documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs (empty for null text) with round-trip checksums."""
    encoded_df = encode_documents(
        repartition_for_parallelism(docs), recipe.vocabulary(), round_trip=True
    )
    return encoded_df.select(
        "doc_id", *recipe.token_checksum_columns(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each one."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
