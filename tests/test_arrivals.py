"""Tests for validating files that arrive after a stream starts. Invalid files are corrupted deliberately."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtrace import schemas
from playtrace.queries import streams_sql
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming import positions
from playtrace.streaming.sinks import start_foreach_batch
from tests.rows import START, create_arrow_table, append_log_file, make_fact, purchase
from tests.streams import assert_matches, generate_three_team_feed


def read_new_values(warehouse, stream, column):
    """Consume the stream's unprocessed rows and return their sorted values for ``column``."""
    rows = []
    start_foreach_batch(
        warehouse, "test", stream, lambda batch, _: rows.extend(batch.collect()), None
    ).awaitTermination()
    return sorted(row[column] for row in rows)


def test_file_with_missing_column_fails_whole_batch_until_replaced(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    logs_dir = tmp_path / "logs"
    facts = {
        player: create_arrow_table(
            schemas.FACT_LOG, [make_fact(player, START.isoformat())]
        )
        for player in "bc"
    }
    append_log_file(logs_dir, "fact_session", [make_fact("a", START.isoformat())])
    stream = Logs(session, str(logs_dir)).stream("fact_session")
    assert read_new_values(warehouse, stream, "player_id") == ["a"]

    # Files from earlier batches are not reopened, even though the compacted file source log lists them again.
    (logs_dir / "fact_session.parquet/0000.parquet").write_bytes(b"spoilt")
    invalid_file = logs_dir / "fact_session.parquet/late 100%+é"
    pq.write_table(facts["b"], logs_dir / "fact_session.parquet/sound")
    pq.write_table(facts["c"].drop("kills"), invalid_file)
    with pytest.raises(StreamingQueryException, match=r"late 100%\+é lacks kills"):
        read_new_values(warehouse, stream, "player_id")
    pq.write_table(facts["c"], invalid_file)
    assert read_new_values(warehouse, stream, "player_id") == ["b", "c"]


def test_validates_schema_per_source_and_recovers_after_invalid_file_is_deleted(
    spark, warehouse, tmp_path
):
    append_log_file(tmp_path, "event_transaction", [purchase("a", "p", None)])
    append_log_file(
        tmp_path,
        "transaction_inbox",
        [purchase("b", "p", None, batch_date=START.date())],
    )
    stream = Logs(spark, str(tmp_path)).purchase_stream()
    invalid_file = tmp_path / "transaction_inbox.parquet/undated"
    pq.write_table(
        create_arrow_table(schemas.TRANSACTION_LOG, [purchase("c", "p", None)]),
        invalid_file,
    )
    with pytest.raises(StreamingQueryException, match="undated lacks batch_date"):
        read_new_values(warehouse, stream, "transaction_id")
    invalid_file.unlink()
    assert read_new_values(warehouse, stream, "transaction_id") == ["a", "b"]


def test_stateful_stream_retries_zero_byte_upload_without_data_loss(
    spark, warehouse, tmp_path
):
    feed = generate_three_team_feed()
    append_log_file(tmp_path, "player_heartbeats", feed[:300])
    stream = Logs(spark, str(tmp_path)).stream("player_heartbeats", files_per_batch=1)
    upload_path = tmp_path / "player_heartbeats.parquet/upload.parquet"
    upload_path.write_bytes(b"")
    with pytest.raises(StreamingQueryException, match="upload.parquet.*0 bytes"):
        positions.stream_encounters(warehouse, stream).awaitTermination()
    assert len(warehouse["settled_centroids"].changes()) == 1

    pq.write_table(create_arrow_table(schemas.HEARTBEAT_FEED, feed[300:]), upload_path)
    positions.stream_encounters(warehouse, stream).awaitTermination()
    assert_matches(
        positions.current_encounters(warehouse), tmp_path, streams_sql.STREAM_ENCOUNTERS
    )
