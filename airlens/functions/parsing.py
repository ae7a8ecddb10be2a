"""Strict parsers for untrusted strings. Each parser returns null for invalid input.

Spark's built-in conversions are too lenient for validation: they accept "1f" as a number, "2026"
as a timestamp and "{} trailing" as JSON.
"""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rpad,
    rtrim,
    translate,
    when,
)

_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_DECIMAL_COMMA_NUMBER = r"^-?\d+(,\d+)?\z"
_DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
# ISO 8601 date and time with hour, minute or second precision, in extended or basic format.
_ISO_EXTENDED = r"\d{4}-\d\d-\d\dT\d\d(:\d\d(:\d\d([.,]\d+)?)?)?"
_ISO_BASIC = r"\d{8}T\d\d(\d\d(\d\d([.,]\d+)?)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER), when(F.abs(number) < math.inf, number))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer in any notation: 12, 12.0 and 1.2e1 are valid, but 1.5 is not."""
    digits = regexp_replace(text, r"[eE].*|\D", "")
    n_decimals = length(regexp_extract(text, r"\.(\d*)", 1))
    n_significant = length(rtrim(digits, lit("0")))
    exponent = coalesce(
        regexp_extract(text, r"[eE](\S+)", 1).try_cast("double"), lit(0)
    )
    is_integer = (n_significant == 0) | (
        n_decimals - (length(digits) - n_significant) <= exponent
    )
    in_range = F.abs(parse_number(text)) < 1e19
    return when(text.rlike(r"^\d+\z"), text.try_cast("long")).when(
        in_range & is_integer, text.try_cast("decimal(38,0)").try_cast("long")
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with an optional minus sign and decimal comma."""
    return when(
        text.rlike(_DECIMAL_COMMA_NUMBER), translate(text, ",", ".").try_cast("double")
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid day/month/year date with a four-digit year."""
    year_first = regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST_DATE), year_first.try_cast("date"))


def parse_instant(text: Column, separators: str = "T") -> Column:
    """Parse a valid ISO 8601 timestamp, assuming UTC when it has no offset."""
    datetime_pattern = f"({_ISO_EXTENDED}|{_ISO_BASIC})".replace("T", f"[{separators}]")
    is_well_formed = text.rlike(rf"^(?!0000){datetime_pattern}{_ISO_OFFSET}?\z")
    digits = translate(
        regexp_extract(text, r"^[\d-]+.[\d:]+", 0), f"-:{separators}", ""
    )
    iso_datetime = regexp_replace(
        rpad(digits, 14, "0"), r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    fraction = translate(regexp_extract(text, r"[.,]\d+", 0), ",", ".")
    offset = coalesce(regexp_substr(text, lit(rf"{_ISO_OFFSET}\z")), lit("Z"))
    return when(
        is_well_formed, concat(iso_datetime, fraction, offset).try_cast("timestamp")
    )


def is_json(text: Column) -> Column:
    """Check whether the string is exactly one complete JSON value, of any size.

    Spark stops parsing after the first value. To detect trailing content, the string is wrapped in
    both an array and an object, since no trailing content is valid in both.
    """
    array_length = json_array_length(concat(lit("["), text, lit("]")))
    wrapped_object = concat(lit('{"value":'), text, lit(',"ended":true}'))
    has_sentinel = from_json(wrapped_object, "ended boolean", _STRICT_JSON_OPTIONS)[
        "ended"
    ]
    return coalesce((array_length == 1) & has_sentinel, lit(False))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make variant parsing keep the last value of a duplicate key instead of failing.

    The setting is session-wide and is not restored, because plans are evaluated lazily.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
