"""Tests for the physical plan properties that the library relies on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playtrace.operators.keys import aggregate_by_key, without_keys
from playtrace.operators.players import enrich_country
from playtrace.plans.build import build_warehouse
from playtrace.queries import engagement, marts, positions, purchases, quality
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse
from tests.rows import get_physical_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans as if every table were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize(
    "query",
    [
        positions.team_pair_proximity,
        positions.encounter_definition_gap,
        positions.player_encounter_exposure,
        positions.peak_concurrency_daily,
        positions.map_hotspots,
        positions.player_movement_profiles,
        marts.best_streak_month,
        purchases.active_subscriptions_daily,
        purchases.normalize_billing,
        engagement.player_lifecycle,
        engagement.rolling_active_players,
        quality.check_heartbeat_cadence,
        quality.check_category_shares,
        quality.check_match_rules,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    large, sample_logs, query
):
    plan = get_physical_plan(query(large, str(sample_logs / "sf0.001")))
    assert not re.search("Python|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "query", [positions.encounter_windows, positions.strict_encounter_windows]
)
def test_encounters_scan_once_and_never_shuffle_by_session_alone(
    large, sample_logs, query
):
    df = query(large, str(sample_logs / "sf0.001"))
    df.collect()
    plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert not re.search("received_at|player_id", plan)
    assert not re.search(
        r"SinglePartition|hashpartitioning\(session_id#\d+, \d+\)", plan
    )


@pytest.fixture
def files_read(spark, monkeypatch):
    """Record the input files of every Parquet write in the test."""
    input_files = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        input_files.extend(writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return input_files


def test_build_reads_each_log_once(spark, sample_logs, files_read):
    build_warehouse(
        Warehouse.scratch(spark), sources=Logs(spark, str(sample_logs / "sf0.001"))
    )
    for log in ("event_session", "fact_session", "event_transaction"):
        assert sum(file.endswith(f"/{log}.parquet") for file in files_read) == 1


def test_report_reads_fact_table_once(spark, sample_logs, files_read):
    report = marts.analysis_report(spark, str(sample_logs / "sf0.001"))
    assert (
        sum(
            file.endswith("/fact_session.parquet")
            for file in [*files_read, *report.inputFiles()]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("join", "rows_left"),
    [
        (enrich_country, 60_000),
        (
            lambda df, players: without_keys(
                df, players.select("player_id"), nulls_match=False
            ),
            60_000 - 666,
        ),
        (
            lambda df, _: df.join(
                aggregate_by_key(df, ["player_id"], visits=F.count("*")), "player_id"
            ),
            60_000,
        ),
    ],
    ids=["dimension", "keys", "own summary"],
)
def test_hot_key_triggers_skew_join_optimization(large, join, rows_left):
    id_str = F.col("id").cast("string")
    skewed_player_id = (
        F.when(F.col("id") % 3 == 0, "guest").otherwise(id_str).alias("player_id")
    )
    skewed_df = large.range(60_000, numPartitions=8).select(
        skewed_player_id, F.sha1(id_str).alias("payload")
    )
    joined = join(
        skewed_df,
        large.range(1000).select(
            id_str.alias("player_id"), F.lit("US").alias("country")
        ),
    )
    assert joined.toArrow().num_rows == rows_left
    assert "skew=true" in get_physical_plan(joined)
