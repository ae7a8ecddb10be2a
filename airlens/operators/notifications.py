"""Find pending alerts, build their messages and convert deliveries to ledger rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from airlens import schemas
from airlens.functions.labels import map_values
from airlens.functions.numbers import any_of, format_fixed_point
from airlens.functions.times import as_utc, time_bucket_index, seconds_between, utc_day
from airlens.operators.quantiles import exact_quantiles
from airlens.operators.relational import (
    first_per_key,
    join_null_safe,
    alias_columns,
    explode_pollutants,
    broadcast_if_small,
    split_by_day,
    union_by_name,
    with_running_total,
)
from airlens.operators.rollups import STATION_KEY
from airlens.scratch import materialize
from airlens.standards import DISPLAY_NAMES, POLLUTANTS, UNITS

# Maps ledger and delivery receipt column names to message column names.
_LEDGER_TO_MESSAGE_COLUMNS = {
    "id_estacion": "station_id",
    "nombre_estacion": "station_name",
    "fecha_hora_alerta": "alert_ts",
    "parametro": "pollutant",
    "valor": "value",
    "limite": "limit_value",
    "ciudad": "city",
    "fecha_envio": "sent_at",
}
_READING_KEY = ["station_id", "alert_ts"]
_MINUTE = 60


def get_sent_messages(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows with their columns renamed to the message column names."""
    return ledger.select(
        *(
            col(ledger_col).alias(message_col)
            for ledger_col, message_col in _LEDGER_TO_MESSAGE_COLUMNS.items()
        )
    )


def get_pending_alerts(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return alerts for readings that have no sent message for any pollutant."""
    sent_keys = split_by_day(
        get_sent_messages(ledger).select(*_READING_KEY).distinct(), "alert_ts"
    )
    return sent_keys.join_to(alerts, _READING_KEY, "left_anti").select(*alerts.columns)


def get_flagged_pollutants(
    alerts: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Return one row per station, timestamp and flagged pollutant, with the lowest limit exceeded.

    If ``ledger`` is given, ``announced`` lists the pollutants already sent for the reading, or is
    null if the reading is not in the ledger. Deduplication and the ledger lookup share one shuffle,
    which range-partitions the output by time. It moves one row per alert with only the flagged
    values; pollutants are exploded afterwards.
    """
    flagged_cols = {
        f"{prefix}_{name}": when(col(f"alert_{name}"), col(f"{prefix}_{name}"))
        for name in POLLUTANTS
        for prefix in ("value", "limit")
    }

    def pick_lowest_limit(name: str) -> Column:
        limit = col(f"limit_{name}")
        negated_value = -col(f"value_{name}")
        candidate = struct(
            limit.alias("limit"), negated_value.alias("negated"), "station_name"
        )
        return F.min(when(limit.isNotNull(), candidate)).alias(name)

    df = alerts.select(*STATION_KEY, "alert_ts", *alias_columns(flagged_cols))
    reading_key = ["alert_ts", "station_id"]
    ledger_aggs = {}
    if ledger is not None:
        sent = (
            get_sent_messages(ledger)
            .dropna(subset=reading_key)
            .select(*schemas.MESSAGE_KEY)
        )
        df = union_by_name([df, sent.withColumn("is_sent", lit(True))])
        sent_pollutants = (
            when(bool_or(col("pollutant") == name), name) for name in POLLUTANTS
        )
        ledger_aggs["announced"] = when(
            bool_or("is_sent"), array_compact(array(*sent_pollutants))
        )
    by_reading = df.repartitionByRange(*reading_key).groupBy(*reading_key)
    lowest_limits = by_reading.agg(
        *map(pick_lowest_limit, POLLUTANTS), *alias_columns(ledger_aggs)
    )
    return (
        explode_pollutants(
            lowest_limits,
            [*reading_key, *ledger_aggs],
            lambda name: {"choice": col(name)},
        )
        .filter(col("choice").isNotNull())
        .select("*", "choice.*")
        .withColumns({"value": -col("negated"), "limit_value": col("limit")})
        .select(*schemas.FLAGGED_POLLUTANT.names, *ledger_aggs)
    )


def get_undelivered_pollutant_alerts(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the flagged pollutants that are not in the ledger.

    ``hidden`` is true if a message was sent for another pollutant of the same reading. That reading
    is no longer pending, so its remaining messages will never be sent.
    """
    was_sent = coalesce(array_contains("announced", col("pollutant")), lit(False))
    return (
        get_flagged_pollutants(alerts, ledger)
        .filter(~was_sent)
        .withColumn("hidden", col("announced").isNotNull())
        .drop("announced")
    )


def build_alert_messages(flagged: DataFrame) -> DataFrame:
    """Build an outbox row, including the public message text, for each flagged pollutant."""
    labelled = flagged.withColumns(
        {
            "display_name": map_values("pollutant", DISPLAY_NAMES),
            "unit": map_values("pollutant", UNITS),
        }
    )
    message = concat_ws(
        " ",
        "display_name",
        lit("at"),
        coalesce(
            "station_name", concat(lit("station "), col("station_id").cast("string"))
        ),
        lit("has reached"),
        format_fixed_point(col("value"), 2),
        "unit",
        lit("while its usual limit for this hour is"),
        format_fixed_point(col("limit_value"), 2),
        "unit",
    )
    return labelled.withColumn("message", message).selectExpr(*schemas.OUTBOX.names)


def get_unsent_messages(
    alerts: DataFrame, ledger: DataFrame, by_pollutant: bool = False
) -> DataFrame:
    """Return the messages that still need to be sent.

    By default, one ledger row suppresses all messages for its reading. With ``by_pollutant`` it
    suppresses only its own pollutant, so the reading's other messages are still sent.
    """
    if by_pollutant:
        return build_alert_messages(get_undelivered_pollutant_alerts(alerts, ledger))
    return build_alert_messages(
        get_flagged_pollutants(get_pending_alerts(alerts, ledger))
    )


def messages_to_ledger_rows(
    messages: DataFrame, sent_at: datetime, city: str | None
) -> DataFrame:
    """Convert outbox messages to ledger rows."""
    sent = messages.withColumns(
        {"sent_at": lit(as_utc(sent_at)), "city": lit(city).cast("string")}
    )
    return _to_ledger_rows(
        sent.select(
            *(
                col(message_col).alias(ledger_col)
                for ledger_col, message_col in _LEDGER_TO_MESSAGE_COLUMNS.items()
            )
        )
    )


def receipts_to_ledger_rows(receipts: DataFrame) -> DataFrame:
    """Convert the first complete receipt of each message to a ledger row."""
    complete = receipts.dropna(subset=list(schemas.LEDGER_KEY))
    deduplicated = first_per_key(complete, schemas.LEDGER_KEY, ["receipt_id"])
    return _to_ledger_rows(deduplicated.withColumnRenamed("received_at", "fecha_envio"))


def filter_ledger_by_messages(ledger_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ledger rows whose key matches one of the messages."""
    keys = messages.select(*schemas.MESSAGE_KEY).toDF(*schemas.LEDGER_KEY)
    return ledger_rows.join(keys, list(schemas.LEDGER_KEY), "left_semi")


def get_outbox_backlog(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the messages that have no receipt, in send order, with a 1-based ``position``.

    Rows are ordered by alert time descending, then station ID, then ``POLLUTANTS`` order.
    Positions are a per-minute offset plus a row number within the minute, so messages are sorted
    only once. ``outbox`` is scanned more than once, so pass materialized rows.
    """
    join_key = list(schemas.MESSAGE_KEY)
    confirmed = split_by_day(
        receipts.select(*schemas.LEDGER_KEY).toDF(*join_key).distinct(), "alert_ts"
    )
    backlog = confirmed.join_to(outbox, join_key, "left_anti")
    backlog = backlog.withColumn("_minute", time_bucket_index("alert_ts", _MINUTE))

    newest_first = desc("_minute")
    n_messages = col("count")
    minute_counts = materialize(backlog.groupBy("_minute").count())
    minute_counts = with_running_total(
        minute_counts, "last", n_messages, [newest_first]
    )
    offsets = materialize(
        minute_counts.select("_minute", (col("last") - n_messages).alias("_ahead"))
    )

    pollutant_order = array_position(lit(list(POLLUTANTS)), col("pollutant"))
    minute_window = Window.partitionBy("_minute").orderBy(
        desc("alert_ts"), "station_id", pollutant_order
    )
    return (
        join_null_safe(backlog, broadcast_if_small(offsets), ["_minute"], "inner")
        .repartitionByRange(newest_first)
        .withColumn("position", col("_ahead") + row_number().over(minute_window))
        .orderBy(newest_first, "position")
        .select("position", *outbox.columns)
    )


def compute_delivery_latency(
    ledger: DataFrame, receipts: DataFrame, live: DataFrame
) -> DataFrame:
    """Compute the latency in seconds from reading to ingestion to first delivery.

    Results are grouped by station and UTC day of the reading. Messages with no matching reading in
    ``live`` are excluded from the latency metrics and counted in ``n_unmatched``.
    """
    delivery_records = ledger.unionByName(
        receipts.withColumnRenamed("received_at", "fecha_envio"),
        allowMissingColumns=True,
    )
    delivered = (
        get_sent_messages(delivery_records)
        .dropna(subset=list(schemas.MESSAGE_KEY))
        .groupBy(*schemas.MESSAGE_KEY)
        .agg(F.min("sent_at").alias("sent_at"))
    )
    ingested = live.groupBy("station_id", col("ts").alias("alert_ts")).agg(
        F.min("ingested_at").alias("ingested_at")
    )
    is_matched = col("ingested_at").isNotNull()
    latencies = {
        "ingest": seconds_between("alert_ts", "ingested_at"),
        "notify": seconds_between("ingested_at", "sent_at"),
        "total": when(is_matched, seconds_between("alert_ts", "sent_at")),
    }
    group_key = ["station_id", "day"]
    messages = materialize(
        delivered.join(ingested, _READING_KEY, "left")
        .withColumns({"day": utc_day("alert_ts"), **latencies})
        .select(*group_key, *latencies)
    )
    daily_stats = messages.groupBy(*group_key).agg(
        count("*").alias("n_messages"),
        count_if(col("ingest").isNull()).alias("n_unmatched"),
        *(
            expr(f"{agg}({stage}) AS {agg}_{stage}_seconds")
            for stage in latencies
            for agg in ("avg", "max")
        ),
    )
    medians = exact_quantiles(messages, group_key, ["total"], 0.5)
    return daily_stats.join(
        medians.select(*group_key, col("total").alias("median_total_seconds")),
        group_key,
    )


def find_incomplete_receipts(receipts: DataFrame) -> DataFrame:
    """Return the distinct receipts that have a null in any ledger key column."""
    has_null_key = any_of(col(name).isNull() for name in schemas.LEDGER_KEY)
    return receipts.filter(has_null_key).distinct()


def mark_recorded(messages: DataFrame, ledger: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column named ``flag_col`` that is true for messages present in the ledger."""
    recorded = get_sent_messages(ledger).select(*schemas.MESSAGE_KEY).distinct()
    flagged_keys = split_by_day(recorded.withColumn(flag_col, lit(True)), "alert_ts")
    joined = flagged_keys.join_to(messages, recorded.columns, "left")
    return joined.select(*messages.columns, col(flag_col).isNotNull().alias(flag_col))


def _to_ledger_rows(deliveries: DataFrame) -> DataFrame:
    with_id = deliveries.withColumn("id", xxhash64(*schemas.LEDGER_KEY))
    return with_id.selectExpr(*schemas.LEDGER.names)
