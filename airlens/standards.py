"""Pollutants, health guidelines, legal limits and the labels that reports use for them."""

from typing import NamedTuple

POLLUTANTS = ("no2", "pm10", "pm25", "so2", "o3", "co")
# The pollutants covered by daily tables and long-term reports.
CORE_POLLUTANTS = ("no2", "pm10", "pm25")

# Labels for dashboards, and display names and units for public notifications.
LABELS = {
    "no2": "NO2",
    "pm10": "PM10",
    "pm25": "PM2.5",
    "so2": "SO2",
    "o3": "O3",
    "co": "CO",
}
DISPLAY_NAMES = {
    "no2": "NO₂",
    "pm10": "PM10",
    "pm25": "PM2.5",
    "so2": "SO₂",
    "o3": "O₃",
    "co": "CO",
}
UNITS = {
    pollutant: "mg/m³" if pollutant == "co" else "µg/m³" for pollutant in POLLUTANTS
}

# Short-term health guidelines (WHO 2021).
GUIDELINES = {
    "no2": 25.0,
    "pm10": 45.0,
    "pm25": 15.0,
    "so2": 40.0,
    "o3": 100.0,
    "co": 10.0,
}
# Health guidelines for annual means (WHO 2021).
ANNUAL_GUIDELINES = {"no2": 10.0, "pm10": 15.0, "pm25": 5.0}

# Legal limits and alert thresholds (Directive 2008/50/EC).
ANNUAL_LIMITS = {"no2": 40.0, "pm10": 40.0, "pm25": 25.0}
DAILY_LIMITS = {"pm10": 50.0}
DAYS_ALLOWED_OVER_LIMIT = 35
EIGHT_HOUR_LIMITS = {"o3": 120.0, "co": 10.0}
ALERT_THRESHOLDS = {"no2": 400.0, "so2": 500.0, "o3": 240.0}
ALERT_THRESHOLD_HOURS = {"no2": 3, "so2": 3, "o3": 1}

# Valid sensor readings range from zero to these values.
PLAUSIBLE_MAXIMA = {
    "no2": 500.0,
    "pm10": 600.0,
    "pm25": 500.0,
    "so2": 1000.0,
    "o3": 600.0,
    "co": 50.0,
}

NO_DATA = "Sin Datos"


class Scale(NamedTuple):
    """Labels keyed by ascending inclusive upper bound, plus the label for any higher value."""

    bands: dict[float, str]
    highest: str


# The category labels stored in the marts.
PM25_SCALE = Scale(
    {5: "Excelente", 10: "Buena", 15: "Moderada", 25: "Pobre", 35: "Muy Pobre"},
    "Peligrosa",
)
NO2_SCALE = Scale(
    {10: "Excelente", 25: "Buena", 40: "Moderada", 50: "Pobre"}, "Peligrosa"
)
WEEKLY_AIR_QUALITY_SCALE = Scale(
    {10: "Semana Buena", 15: "Semana Moderada", 25: "Semana Pobre"},
    "Semana Muy Contaminada",
)
ZONE_POLLUTION_SCALE = Scale(
    {3: "Zona Muy Contaminada", 7: "Zona Contaminada", 12: "Zona Moderada"},
    "Zona Limpia",
)

# The air quality labels that a feed may report.
REPORTED_AIR_QUALITY_LABELS = (
    "Limpio",
    "Aceptable",
    "Cargado",
    "Muy cargado",
    "Sin lectura",
)
