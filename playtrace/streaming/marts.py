"""Incrementally update marts from the session-end and purchase streams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrace.functions.numbers import to_cents
from playtrace.functions.times import week_of
from playtrace.operators.keys import with_keys
from playtrace.operators.marts import player_activity_daily
from playtrace.session import materialized
from playtrace.sources.tables import BatchLog
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming.sinks import start_foreach_batch


def stream_player_activity(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``live_player_activity`` to match the daily activity mart over all facts processed so far."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        warehouse["live_player_activity"].add(
            player_activity_daily(batch_df).drop("kill_death_ratio"), batch_name
        )

    return start_foreach_batch(warehouse, "player_activity", facts, write_batch, every)


def stream_weekly_revenue(
    warehouse: Warehouse,
    purchases: DataFrame,
    read_players: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Update ``live_weekly_revenue``, deduplicating purchases by keeping the first delivery of each.

    The first delivery has the earliest ``batch_date``, where null marks historical data. Ties are
    broken by lowest price, then earliest event time, then lowest player ID. The state store retains
    every transaction ID indefinitely because a purchase can be redelivered at any time. Counted
    deliveries are recorded in ``purchase_ledger``. Purchases with no event time or registered buyer
    are tracked but excluded from the totals. The player dimension is reloaded for each micro-batch.
    """
    ledger = warehouse["purchase_ledger"]
    weight = F.col("weight")

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Evaluating the batch updates the state store, so evaluate it exactly once, even on replay.
        with materialized(batch_df, warehouse.spark) as first_deliveries:
            ledger.append(
                _build_ledger_entries(first_deliveries, read_players(), ledger),
                batch_name,
            )
        increments = (
            ledger.read_batch(batch_name)
            .filter(F.col("is_registered") & F.col("event_datetime").isNotNull())
            .groupBy("country", week_of("event_datetime").alias("year_week"))
            .agg(
                F.sum(weight).alias("purchase_count"),
                F.sum(weight * F.zeroifnull(to_cents("purchase_price"))).alias(
                    "revenue_cents"
                ),
            )
        )
        warehouse["live_weekly_revenue"].add(increments, batch_name)

    return start_foreach_batch(
        warehouse,
        "weekly_revenue",
        _get_first_deliveries(purchases),
        write_batch,
        every,
    )


def _get_first_deliveries(purchases: DataFrame) -> DataFrame:
    """Return each micro-batch's new first delivery per transaction; ``displaces`` flags those that supersede another."""
    # Structs sort nulls first, so precede a field with an is-null flag to sort its nulls last.
    sort_columns: list[Column | str] = ["batch_date"]
    for name in ("purchase_price", "event_datetime", "player_id"):
        sort_columns += [F.isnull(name).alias(f"no_{name}"), name]
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_timestamp = F.current_timestamp()
    return (
        purchases.filter(F.col("transaction_id").isNotNull())
        .withColumn("seen_in", batch_timestamp)
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct(*sort_columns, "seen_in")).alias("first"),
            (F.min("seen_in") != F.max("seen_in")).alias("displaces"),
        )
        .filter(F.col("first.seen_in") == batch_timestamp)
        .select("transaction_id", "first.*", "displaces")
    )


def _build_ledger_entries(
    first_deliveries: DataFrame, players: DataFrame, ledger: BatchLog
) -> DataFrame:
    """Build an entry with ``weight`` 1 for each new first delivery, and a reversal (-1) for each one superseded.

    Deliveries are superseded only when files are processed out of order, and only then is the ledger read.
    """
    delivery_columns = [name for name in ledger.spec.schema.names if name != "weight"]
    buyers = players.withColumn("is_registered", F.lit(True))
    new_entries = first_deliveries.join(buyers, "player_id", "left").select(
        *delivery_columns, F.lit(1).cast("long").alias("weight")
    )
    superseded_ids = first_deliveries.filter("displaces").select("transaction_id")
    if superseded_ids.isEmpty():
        return new_entries
    previous_entries = with_keys(ledger.read(), superseded_ids, nulls_match=False)
    reversals = previous_entries.groupBy(*delivery_columns).agg(
        (-F.sum("weight")).alias("weight")
    )
    return new_entries.unionByName(reversals.filter("weight != 0"))
