"""Per-player partial aggregates (shares) of the country marts, which can be added and retracted exactly.

A share covers one player and period. It holds the ``row_count``, the number of non-null amounts
(``amount_count``), and the total ``amount`` in integer seconds or cents.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.functions.numbers import from_cents, to_cents
from playtrace.functions.times import month_of, week_of

SHARE_KEY = ("player_id", "period_start")

_SUM_COLUMNS = ("row_count", "amount_count", "amount")


def sum_shares(shares: DataFrame, group_col: str) -> DataFrame:
    """Sum shares by ``group_col`` and period, dropping groups whose rows were all retracted."""
    totals = shares.groupBy(group_col, "period_start").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return totals.filter("row_count != 0")


def apply_weight(shares: DataFrame, weight: Column) -> DataFrame:
    return shares.withColumns({name: F.col(name) * weight for name in _SUM_COLUMNS})


def playtime_shares(facts: DataFrame) -> DataFrame:
    return _build_shares(
        facts, month_of("event_datetime"), F.col("event_length_seconds")
    )


def revenue_shares(transactions: DataFrame) -> DataFrame:
    return _build_shares(
        transactions, week_of("event_datetime"), to_cents("purchase_price")
    )


def _build_shares(df: DataFrame, period_start: Column, amount: Column) -> DataFrame:
    row_shares = df.dropna(subset="player_id").select(
        "player_id",
        period_start,
        F.lit(1),
        amount.isNotNull().cast("int"),
        F.zeroifnull(amount),
    )
    return sum_shares(row_shares.toDF(*SHARE_KEY, *_SUM_COLUMNS), "player_id")


def _total_amount() -> Column:
    return F.when(F.col("amount_count") > 0, F.col("amount"))


def _playtime_mart(totals: DataFrame) -> DataFrame:
    return totals.select("country", "period_start", _total_amount()).toDF(
        "country", "year_month", "total_play_time_seconds"
    )


def _revenue_mart(totals: DataFrame) -> DataFrame:
    return totals.select("country", "period_start", from_cents(_total_amount())).toDF(
        "country", "year_week", "total_revenue"
    )


class CountryMart(NamedTuple):
    """A country mart's upstream tables and its log-to-shares and totals-to-mart transformations."""

    log: str
    shares: str
    totals: str
    shares_of: Callable[[DataFrame], DataFrame]
    publish: Callable[[DataFrame], DataFrame]


COUNTRY_MARTS = {
    "country_monthly_playtime": CountryMart(
        "fact_session",
        "playtime_shares",
        "playtime_totals",
        playtime_shares,
        _playtime_mart,
    ),
    "country_weekly_revenue": CountryMart(
        "event_transaction",
        "revenue_shares",
        "revenue_totals",
        revenue_shares,
        _revenue_mart,
    ),
}
