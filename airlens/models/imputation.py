"""Imputation of PM2.5 from a reading's other pollutants."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expm1, lit, log1p, when

from airlens.functions.numbers import clamp_to_plausible_range, plausible_or_null
from airlens.functions.times import as_utc
from airlens.models.regression import fit_ridge_regression
from airlens.operators.relational import lookup_join, alias_columns
from airlens.standards import PLAUSIBLE_MAXIMA

_GASES = ("no2", "so2", "o3", "co")
# Shrinkage strength: a station's offset gets half weight at this many training readings.
_READINGS_FOR_HALF_WEIGHT = 5


def estimate_missing_pm25(live: DataFrame, train_until: datetime) -> DataFrame:
    """Estimate PM2.5 for readings outside the training set that have a plausible PM10.

    ``role`` is ``missing`` where PM2.5 is null or implausible. Readings from ``train_until`` onward
    that have a valid PM2.5 are marked ``holdout`` and can be used to evaluate the estimates.

    The model is linear in the logarithms of the other pollutants, with a per-station offset for
    the local share of fine particles.
    """
    feature_exprs = {"log_pm10": log1p("pm10")}
    for gas in _GASES:
        valid_value = plausible_or_null(col(gas), gas)
        feature_exprs[f"log_{gas}"] = log1p(coalesce(valid_value, lit(0.0)))
        feature_exprs[f"lacks_{gas}"] = valid_value.isNull().cast("double")
    features_df = live.filter(col("pm10").between(0, PLAUSIBLE_MAXIMA["pm10"])).select(
        "station_id",
        "ts",
        plausible_or_null(col("pm25"), "pm25").alias("actual"),
        *alias_columns(feature_exprs),
    )
    is_training = col("actual").isNotNull() & (col("ts") < as_utc(train_until))
    features = list(map(col, feature_exprs))
    target = log1p("actual")

    train_df = features_df.filter(is_training)
    global_prediction = fit_ridge_regression(train_df, features, target)
    offsets_df = train_df.groupBy("station_id").agg(
        (
            F.sum(target - global_prediction) / (count("*") + _READINGS_FOR_HALF_WEIGHT)
        ).alias("offset")
    )

    log_estimate = global_prediction + coalesce("offset", lit(0.0))
    return lookup_join(
        features_df.filter(~is_training), offsets_df, ["station_id"], "left"
    ).select(
        "station_id",
        "ts",
        when(col("actual").isNull(), "missing").otherwise("holdout").alias("role"),
        "actual",
        clamp_to_plausible_range(expm1(log_estimate), "pm25").alias("estimate"),
    )
