"""Read landed responses from the live feeds, then explode and validate their records.

A valid response is ``{"results": [record, ...]}``. The record schema allows no unknown fields, and
one invalid record makes the whole response suspect.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    element_at,
    from_json,
    length,
    lit,
    map_keys,
    min_by,
    posexplode_outer,
    regexp_extract,
    schema_of_variant,
    size,
    split,
    try_element_at,
    try_variant_get,
    variant_get,
    when,
)

from airlens import schemas
from airlens.functions import parsing
from airlens.functions.labels import first_match
from airlens.functions.numbers import any_of
from airlens.operators.relational import join_null_safe, repartition_for_parallelism
from airlens.sources.csv_folder import is_packed
from airlens.sources.listing import list_files, with_content
from airlens.standards import POLLUTANTS

FIELDS = tuple(schemas.FEED_RECORD.names)
OPTIONAL_FIELDS = ("parametros", "mediciones", *POLLUTANTS)
# Maximum field lengths, in characters.
MAX_LENGTHS = {
    "nombre": 255,
    "fiwareid": 255,
    "tipozona": 100,
    "tipoemisio": 100,
    "calidad_am": 100,
}

_NUMERIC_FIELDS = ("objectid", *POLLUTANTS)
_RESPONSE_COLUMNS = (*schemas.RESPONSE_KEY, "fetched_at")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read files landed as ``<feed>/<response id>.json``, or a ``.parquet`` table of responses.

    Each ``.json`` file is one response, with its ``path`` and its modification time as
    ``fetched_at``. A non-numeric file name gives a null id, and an empty file an empty body.
    """
    if is_packed(folder):
        return spark.read.schema(schemas.FEED_RESPONSES).parquet(folder)
    files = list_files(spark, folder, recursive=True).filter(
        col("file_name").endswith(".json")
    )
    full_path = concat(lit(f"{folder.rstrip('/')}/"), "path")
    return with_content(files, folder).select(
        regexp_extract("file_name", r"^(\d+)\.json\z", 1)
        .try_cast("long")
        .alias("response_id"),
        col("modified").alias("fetched_at"),
        element_at(split(full_path, "/"), -2).alias("feed"),
        col("content").cast("string").alias("body"),
        "path",
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per record with its response, ``position``, typed fields and ``error``.

    ``error`` is null for a valid record. A response without records yields one row with a null
    position; ``readable`` indicates whether its body was a JSON object. The functions below take
    this output as their input.
    """
    parsing.allow_duplicate_json_keys(responses.sparkSession)
    if "path" not in responses.columns:
        responses = responses.withColumn("path", lit(None).cast("string"))
    # Variants have a size limit, so parse one per record rather than one for the whole body.
    document = from_json(when(col("readable"), col("body")), "results array<variant>")
    records = (
        repartition_for_parallelism(responses)
        .withColumn(
            "readable", parsing.is_json(col("body")) & col("body").rlike(r"^\s*\{")
        )
        .select(*_RESPONSE_COLUMNS, "readable", posexplode_outer(document["results"]))
        .withColumnsRenamed({"pos": "position", "col": "record"})
    )
    return (
        records.withColumn("members", col("record").try_cast("map<string, string>"))
        .withColumns(
            {f"text_{name}": try_element_at("members", lit(name)) for name in FIELDS}
        )
        .withColumns({name: _parse_field(name) for name in FIELDS})
        .select(
            *_RESPONSE_COLUMNS,
            "readable",
            "position",
            *FIELDS,
            _first_error().alias("error"),
        )
    )


def get_record_results(validated: DataFrame) -> DataFrame:
    """Return each record's error and whether its response is ``accepted``."""
    records = validated.filter(col("position").isNotNull())
    accepted = count("error").over(Window.partitionBy(*schemas.RESPONSE_KEY)) == 0
    return records.select(
        "response_id", "position", "error", accepted.alias("accepted")
    )


def get_response_outcomes(validated: DataFrame) -> DataFrame:
    """Classify each response as unreadable, empty, rejected or accepted, with record counts."""
    outcomes = validated.groupBy(*_RESPONSE_COLUMNS).agg(
        _response_outcome().alias("outcome"),
        count("position").alias("n_records"),
        count("error").alias("n_bad"),
    )
    return outcomes.drop("path")


def rejected_responses(validated: DataFrame) -> DataFrame:
    """Return unaccepted responses, with the reason and the first invalid record's position."""
    error_position = when(col("error").isNotNull(), col("position"))
    reason = coalesce(min_by("error", error_position), _response_outcome())
    responses = validated.groupBy(*_RESPONSE_COLUMNS).agg(
        F.min(error_position).alias("position"), reason.alias("reason")
    )
    return responses.filter(col("reason") != "accepted")


def get_accepted_records(validated: DataFrame, atomic: bool = True) -> DataFrame:
    """Return the records of error-free responses, or all valid records if ``atomic`` is false."""
    valid_records = validated.filter(
        col("position").isNotNull() & col("error").isNull()
    )
    if not atomic:
        return valid_records
    bad_keys = (
        validated.filter(col("error").isNotNull())
        .select(*schemas.RESPONSE_KEY)
        .distinct()
    )
    return join_null_safe(valid_records, bad_keys, schemas.RESPONSE_KEY, "left_anti")


def _field_text(name: str) -> Column:
    """Return a field's raw text: strings unquoted, any other value as JSON."""
    return col(f"text_{name}")


def _parse_field(name: str) -> Column:
    text = _field_text(name)
    if name == "objectid":
        return parsing.parse_whole_number(text)
    if name == "fecha_carg":
        return parsing.parse_instant(text)
    return parsing.parse_number(text) if name in POLLUTANTS else text


def _has_wrong_type(name: str) -> Column:
    if name in _NUMERIC_FIELDS:
        mismatch = col(name).isNull()
    elif name in schemas.GEO_FIELDS:
        mismatch = try_variant_get("record", f"$.{name}", "struct<>").isNull()
    else:
        mismatch = (
            schema_of_variant(variant_get("record", f"$.{name}", "variant")) != "STRING"
        )
    return _field_text(name).isNotNull() & mismatch


def _first_error() -> Column:
    required = [name for name in FIELDS if name not in OPTIONAL_FIELDS]
    unknown_keys = array_except(map_keys("members"), lit(list(FIELDS)))
    return first_match(
        [
            (col("position").isNull(), None),
            (col("members").isNull(), "not_object"),
            (size(unknown_keys) > 0, "unknown_field"),
            (any_of(_field_text(name).isNull() for name in required), "missing_field"),
            (any_of(map(_has_wrong_type, FIELDS)), "bad_type"),
            (
                any_of(length(name) > max_len for name, max_len in MAX_LENGTHS.items()),
                "too_long",
            ),
            (col("fecha_carg").isNull(), "bad_time"),
        ]
    )


def _response_outcome() -> Column:
    return first_match(
        [
            (~bool_and("readable"), "unreadable"),
            (count("position") == 0, "empty"),
            (count("error") > 0, "rejected"),
        ],
        "accepted",
    )
