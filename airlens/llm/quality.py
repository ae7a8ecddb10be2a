"""Document quality scoring with a sparse rule ensemble over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from airlens.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from airlens.llm.text_statistics import STATISTICS, text_statistics


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Fit a classifier on at most ``max_rows`` labelled documents, sampled by id hash.

    Labels are 1 for good and 0 for bad. Other values, including null, and labels with no matching
    document are ignored. Rows are deduplicated. Only text statistics are collected to the driver
    and used as features. With no valid labels, the model scores every document 0.5.
    """
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    sampled_labels_df = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .join(texts_df, "id", "left_semi")
        .distinct()
        .orderBy(xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    training_data = (
        texts_df.join(broadcast(sampled_labels_df), "id")
        .select("id", "label", text_statistics("text").alias("statistics"))
        .select("id", "label", "statistics.*")
        .distinct()
        .orderBy("id", "label", *STATISTICS)
        .limit(max_rows)
        .toArrow()
    )
    features = {name: training_data[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, training_data["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on each row's full text, so duplicates score the same. Null text is treated
    as empty, with all statistics 0. Existing columns with these names are replaced; all others are
    preserved. Empty input produces empty output. Does not shuffle.
    """
    return (
        docs.withColumn("score", text_statistics(text_col))
        .withColumn("score", model.probability(col("score")))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )
