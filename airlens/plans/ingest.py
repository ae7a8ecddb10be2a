"""Live reading ingestion. The first write per station and timestamp wins, even if it is late."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from airlens import schemas
from airlens.concurrency import run_concurrently
from airlens.operators.relational import first_per_key
from airlens.operators.staging import to_live_rows, deduplicate_arrivals
from airlens.scratch import materialize
from airlens.sources import feed
from airlens.sources.table import Table


def ingest_feed(
    responses: DataFrame, live: Table, rejections: Table, atomic: bool = True
) -> DataFrame:
    """Validate landed responses, insert their new readings and return the inserted rows.

    Invalid responses are recorded in ``rejections`` and contribute no readings. With
    ``atomic=False`` they are still recorded, but their valid records are kept.
    """
    validated = materialize(feed.validate_responses(responses))

    def write_rejections() -> None:
        rejected = feed.rejected_responses(validated)
        rejections.append(rejections.unseen(rejected, rejections.days_of(validated)))

    def insert_readings() -> DataFrame:
        accepted = feed.get_accepted_records(validated, atomic)
        order_by = [*map(asc_nulls_last, schemas.RESPONSE_KEY), "position"]
        deduplicated = first_per_key(accepted, schemas.FEED_KEY, order_by)
        live_rows = to_live_rows(
            deduplicated, source_id="response_id", ingested_at="fetched_at"
        )
        return live.insert(live.unseen_in_batch(live_rows, validated))

    inserted, _ = run_concurrently(insert_readings, write_rejections)
    return inserted


def append_new_readings(incoming: DataFrame, live: Table) -> DataFrame:
    """Deduplicate validated readings by first arrival, then insert and return the new ones."""
    return live.insert(live.unseen_in_batch(deduplicate_arrivals(incoming), incoming))
