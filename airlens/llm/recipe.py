"""Table readers and default settings shared by the predefined corpus queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from airlens.llm.bpe import Vocabulary
from airlens.llm.mixing import Mixture, mix_sources
from airlens.llm.quality import fit_quality_model
from airlens.llm.rule_ensemble import RuleEnsemble

# Weights are cycled over the sorted sources. The budget is a multiple of the corpus token count.
SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_BUDGET = 1.5
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from all model training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the ``labels`` table, excluding held-out documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build the default word-level mixture, sampling each document at most twice."""
    return mix_sources(docs, SOURCE_WEIGHTS, budget=TOKEN_BUDGET, max_epochs=2)


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the default vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def token_checksum_columns() -> list[Column]:
    """Return ``n_tokens`` and checksums of the ids and decoded bytes from ``encode_documents``."""
    ids_as_text = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
