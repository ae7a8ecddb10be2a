"""DuckDB reference SQL for the loading queries."""

from airlens.queries.sql import to_utc

APPEND_NEW_READINGS = f"""
SELECT arrival_id, {to_utc("received_at")} AS ingested_at,
    * EXCLUDE (arrival_id, received_at) REPLACE ({to_utc("fecha_carg")} AS fecha_carg)
FROM incoming_readings ANTI JOIN live_readings USING (objectid, fecha_carg)
QUALIFY row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY arrival_id) = 1
"""

NEW_LIVE_ROWS = f"SELECT * RENAME (arrival_id AS id) FROM ({APPEND_NEW_READINGS})"
