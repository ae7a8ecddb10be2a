"""Coordinate extraction from JSON points, and spherical Earth geometry."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    degrees,
    get_json_object,
    lit,
    nullif,
    radians,
    regexp_extract,
    regexp_replace,
    sin,
    when,
)

from airlens.functions.parsing import is_json, parse_number

EARTH_RADIUS_M = 6378137.0

_PLAIN_NUMBER = r"-?(?:0|[1-9]\d{0,2})(?:\.\d++)?"
_NEXT_JSON_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def extract_coordinate(point: Column, axis: str) -> Column:
    """Extract "lat" or "lon" from a JSON point as a double, accepting numeric strings too.

    Nearly every point contains only the two numbers, so a regex fast path handles that case. It is
    several times cheaper than starting a JSON parser per row, which is the fallback for the rest.
    """
    other_field = rf'"{"lon" if axis == "lat" else "lat"}": ?{_PLAIN_NUMBER}'
    point_pattern = rf'^\{{(?:{other_field}, ?)?"{axis}": ?({_PLAIN_NUMBER})(?:, ?{other_field})?\}}\z'
    return coalesce(
        nullif(regexp_extract(point, point_pattern, 1), lit("")).cast("double"),
        parse_number(get_json_object(point, f"$.{axis}")),
    )


def extract_coordinate_text(point: Column, axis: str) -> Column:
    """Extract "lat" or "lon" from a JSON point as a string, preserving its original formatting.

    Numbers are quoted first because the JSON parser would otherwise normalize 12.50 to 12.5.
    """
    quoted = regexp_replace(point, _NEXT_JSON_NUMBER, '$1"$2"')
    return when(is_json(point), get_json_object(quoted, f"$.{axis}"))


def offset_position(
    lat: Column, lon: Column, distance_m: Column, bearing: Column
) -> tuple[Column, Column]:
    """Return (lat, lon) offset by a short distance along a bearing, given in radians from north."""
    angular_distance = distance_m / EARTH_RADIUS_M
    return (
        lat + degrees(angular_distance * cos(bearing)),
        lon + degrees(angular_distance / cos(radians(lat)) * sin(bearing)),
    )


def to_cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, continuous at the poles and antimeridian."""
    axial_distance = cos(radians(lat)) * EARTH_RADIUS_M
    return (
        axial_distance * cos(radians(lon)),
        axial_distance * sin(radians(lon)),
        sin(radians(lat)) * EARTH_RADIUS_M,
    )


def chord_length(great_circle_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))
