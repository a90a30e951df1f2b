"""Process session documents as they are uploaded, with no cutoff for late data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtrace.operators.keys import without_keys
from playtrace.plans.build import unpacked
from playtrace.plans.refresh import refresh_staging
from playtrace.session import materialized
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming.sinks import start_foreach_batch


def stream_heartbeats(
    warehouse: Warehouse, documents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each document's heartbeats to ``live_heartbeats`` and quarantine malformed documents.

    Documents are self-contained, so the stream is stateless and reads no stored rows.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with unpacked(batch_df) as (heartbeats, malformed):
            warehouse["malformed_documents"].append(malformed, batch_name)
            warehouse["live_heartbeats"].append(heartbeats, batch_name)

    return start_foreach_batch(warehouse, "heartbeats", documents, write_batch, every)


def stream_staging(
    warehouse: Warehouse, documents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest documents and incrementally refresh all three staging tables to match a full build.

    Documents whose row keys are already stored are skipped, so the stream can take over from a batch load.
    """
    document_table = warehouse["event_session"]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with materialized(document_table.taken_keys(batch_df)) as existing_keys:
            document_table.append(
                without_keys(batch_df, existing_keys, nulls_match=False),
                batch_name,
                taken=existing_keys,
            )
        refresh_staging(warehouse)

    return start_foreach_batch(warehouse, "staging", documents, write_batch, every)
