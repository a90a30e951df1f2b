"""Data quality reports and checks. Checks that return violations pass when the result is empty."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.plans import build
from playtrace.plans.audit import AUDITED_LOGS, audit_warehouse
from playtrace.plans.ingest import load_with_schema_check
from playtrace.quality import reconciliation, rules, suites, telemetry
from playtrace.queries import marts, positions, purchases
from playtrace.schemas import INT, TEXT, TIME
from playtrace.session import union_all
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse

CHECK_TIME = datetime(2025, 8, 2, 6)

# Date or timestamp column used to measure each log's freshness.
FRESHNESS_COLUMNS = {
    "event_transaction": "event_datetime",
    "fact_session": "event_datetime",
    "event_session": "created_at",
    "event_signons": "signon_date",
    "player_heartbeats": "event_datetime",
}

# Schema contracts that consumers of the staging layer depend on.
CONTRACT_SCHEMAS = {
    "player_heartbeats": schemas.columns(schemas.HEARTBEATS, created_at=TIME),
    "fact_session": schemas.columns(
        player_id=TEXT,
        session_id=TEXT,
        event_datetime=TIME,
        country=TEXT,
        event_length_seconds=INT,
        kills=INT,
        deaths=INT,
    ),
    "dim_players": schemas.PLAYERS,
}


def _find_purchase_violations(
    spark: SparkSession, folder: str, row_rules: Sequence[rules.RowRule]
) -> DataFrame:
    raw_df = Logs(spark, folder).as_delivered("event_transaction")
    return rules.find_rule_violations(raw_df, row_rules, "transaction_id")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, run all declared rules and count failed rules per table."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    build.build_warehouse(warehouse, sources=logs)
    audit_warehouse(warehouse, logs)
    return rules.summarize_by_table(warehouse.read("rule_results"))


def quality_report_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule results for the raw source logs."""
    logs = Logs(spark, folder)
    return suites.suite_results(
        {name: logs.as_delivered(name) for name in AUDITED_LOGS}
    )


def quality_report_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Build the heartbeat, centroid and encounter staging tables and return their rule results."""
    warehouse = Warehouse.scratch(spark)
    build.build_staging(warehouse, Logs(spark, folder).documents())
    return suites.suite_results(
        {name: warehouse.read(name) for name in build.STAGE_TABLES}
    )


def quality_report_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven marts and return their rule results."""
    warehouse = Warehouse.scratch(spark)
    build.build_warehouse(warehouse, sources=Logs(spark, folder))
    return suites.suite_results({name: warehouse.read(name) for name in build.MARTS})


def check_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule results for the product catalog."""
    return suites.suite_results({"dim_products": Logs(spark, folder).products()}).drop(
        "table_name"
    )


def check_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations in the raw transactions, one row per transaction, column and rule."""
    return _find_purchase_violations(spark, folder, suites.raw_transaction_rules())


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions with an unknown currency, billing cycle or type."""
    return _find_purchase_violations(
        spark, folder, suites.transaction_accepted_value_rules()
    )


def check_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose item does not match the SKU pattern."""
    transactions_df = (
        Logs(spark, folder).transactions().select("transaction_id", "purchase_item")
    )
    return rules.pattern("purchase_item", suites.SKU_PATTERN).violations(
        transactions_df
    )


def check_billing_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose billing cycle is inconsistent with ``is_recurring``."""
    transactions_df = Logs(spark, folder).transactions()
    return rules.billing().violations(
        transactions_df.select("transaction_id", "is_recurring", "billing_cycle")
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing values in the raw session facts."""
    facts_df = Logs(spark, folder).as_delivered("fact_session")
    return rules.find_rule_violations(
        facts_df, suites.filled(schemas.FACT_LOG), "session_id", "player_id"
    )


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Find negative durations, kill counts and death counts in the session facts."""
    facts_df = Logs(spark, folder).facts()
    return rules.find_rule_violations(
        facts_df, suites.fact_range_rules(), "session_id", "player_id"
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transaction IDs in the union of stored transactions and the inbox."""
    logs = Logs(spark, folder)
    return rules.unique("transaction_id").violations(
        logs.transactions().unionByName(logs.inbox().drop("batch_date"))
    )


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each log has at least one row."""
    logs = Logs(spark, folder)
    return union_all(
        rules.rule_results(
            logs.as_delivered(name), [rules.SizeRule(column, low=1)]
        ).select(F.lit(name).alias("table_name"), "rule", "failures", "passed")
        for name, column in FRESHNESS_COLUMNS.items()
    )


def check_encounter_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Find encounter windows shorter than one second."""
    return suites.positive_duration().violations(
        positions.encounter_windows(spark, folder)
    )


def check_playtime(spark: SparkSession, folder: str) -> DataFrame:
    """Find country-months with negative play time."""
    playtime_df = marts.country_monthly_playtime(spark, folder)
    return rules.in_range("total_play_time_seconds", 0).violations(playtime_df)


def check_streak_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks that exceed the number of days in their month."""
    streaks_df = marts.player_consecutive_days_monthly(spark, folder)
    return suites.streak_within_month().violations(streaks_df)


def check_heartbeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find heartbeats with a null value, an invalid timestamp or an out-of-bounds position."""
    return telemetry.check_heartbeat_rows(Logs(spark, folder).heartbeats())


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate heartbeats by session, player and timestamp."""
    return telemetry.check_repeated_heartbeats(Logs(spark, folder).heartbeats())


def check_spawn_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Find players who start a session less than one unit apart."""
    return telemetry.check_spawn_separation(Logs(spark, folder).heartbeats())


def check_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Find players who never move or whose path duplicates another player's."""
    return telemetry.check_movement(Logs(spark, folder).heartbeats())


def check_match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that violate the game's score, team or duration rules."""
    logs = Logs(spark, folder)
    return telemetry.check_match_rules(logs.all_heartbeats(), logs.facts())


def check_freshness(
    spark: SparkSession, folder: str, now: datetime = CHECK_TIME
) -> DataFrame:
    """Report the age of each log's latest row and whether it meets the freshness threshold."""
    logs = Logs(spark, folder)
    return union_all(
        reconciliation.check_freshness(logs.read(name), column, now).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, column in FRESHNESS_COLUMNS.items()
    )


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-column schema contract results for three logs, loading only the logs that pass."""
    return load_with_schema_check(
        Warehouse.scratch(spark), Logs(spark, folder), CONTRACT_SCHEMAS
    ).drop("file_path")


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find weekly revenue mart rows whose country is missing from the country reference table."""
    revenue_df = marts.country_weekly_revenue(spark, folder)
    countries_df = Logs(spark, folder).countries()
    return reconciliation.check_references(
        revenue_df, "country", countries_df, "country_code"
    )


def check_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored revenue mart against all transactions, including the inbox."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    stored_df = logs.transactions()
    players_df = logs.players()
    build.rebuild_mart(
        warehouse,
        "country_weekly_revenue",
        event_transaction=stored_df,
        dim_players=players_df,
    )
    raw_df = stored_df.unionByName(logs.inbox().drop("batch_date"))
    return reconciliation.check_revenue(
        warehouse.read("country_weekly_revenue"), raw_df, players_df
    )


def check_activity_has_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Find player-days that have session facts but no heartbeats."""
    heartbeats_df = Logs(spark, folder).all_heartbeats()
    activity_df = marts.player_activity_daily(spark, folder)
    return reconciliation.check_activity_has_heartbeats(activity_df, heartbeats_df)


def check_heartbeat_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Find player-sessions whose heartbeats are inconsistent with their duration."""
    logs = Logs(spark, folder)
    return reconciliation.check_heartbeat_cadence(logs.facts(), logs.all_heartbeats())


def check_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Report each spend tier's share of player-days and whether it is within the expected range."""
    tiers_df = purchases.spend_tiers(spark, folder)
    shares_df = reconciliation.check_category_shares(
        tiers_df, "tier", reconciliation.SPEND_TIER_BANDS
    )
    return shares_df.withColumnRenamed("row_count", "player_days")
