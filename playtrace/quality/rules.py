"""Declarative data quality rules for a single table.

Every rule exposes its ``violations`` and passes when there are none. A null violates only
``not_null``, so a missing value is reported once rather than by every rule on its column.
"""

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.operators.purchases import CYCLE_MONTHS
from playtrace.session import union_all


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint, violated by rows where the predicate ``holds`` is false."""

    column: str
    name: str
    holds: Column

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.holds)

    def failures(self) -> Column:
        return F.count_if(~self.holds)


@dataclass(frozen=True)
class SizeRule:
    """Inclusive bounds on the row count, reported under ``column``."""

    column: str
    low: int
    high: int = sys.maxsize
    name: str = "row_count"

    def violations(self, df: DataFrame) -> DataFrame:
        count_df = df.agg(F.count("*").alias("row_count"))
        return count_df.filter(~F.col("row_count").between(self.low, self.high))

    def failures(self) -> Column:
        return (~F.count("*").between(self.low, self.high)).cast("long")


@dataclass(frozen=True)
class KeyRule:
    """A uniqueness constraint on the key columns; each duplicated key counts as one violation."""

    key: tuple[str, ...]
    name: str
    nulls_repeat: bool

    @property
    def column(self) -> str:
        return self.key[0]

    def violations(self, df: DataFrame) -> DataFrame:
        filtered_df = df if self.nulls_repeat else df.dropna(subset=list(self.key))
        key_counts = filtered_df.groupBy(*self.key).agg(F.count("*").alias("row_count"))
        return key_counts.filter(F.col("row_count") > 1)


Rule = RowRule | SizeRule | KeyRule


def not_null(*columns: str) -> list[RowRule]:
    """Return a not-null rule for each column."""
    return [
        RowRule(column, "not_null", F.col(column).isNotNull()) for column in columns
    ]


def unique(column: str) -> KeyRule:
    """Require the column's non-null values to be unique."""
    return KeyRule((column,), "unique", nulls_repeat=False)


def unique_combination(*columns: str) -> KeyRule:
    """Require the combination of columns to be unique. Nulls compare equal, as in ``GROUP BY``."""
    return KeyRule(columns, "unique_combination", nulls_repeat=True)


def accepted_values(column: str, values: Iterable) -> RowRule:
    """Require each value to exactly match one of ``values``."""
    # A null in the IN list would make non-matches evaluate to null, so the rule could never fail.
    non_null_values = [value for value in values if value is not None]
    return RowRule(column, "accepted_values", F.col(column).isin(non_null_values))


def in_range(column: str, low, high=None) -> RowRule:
    """Require each value to be at least ``low`` and, if given, at most ``high``."""
    value = F.col(column)
    return RowRule(
        column, "in_range", value >= low if high is None else value.between(low, high)
    )


def pattern(column: str, regex: str) -> RowRule:
    """Require each string to fully match a regular expression."""
    return RowRule(column, "pattern", F.col(column).rlike(rf"\A(?:{regex})\z"))


def billing() -> RowRule:
    """Require a valid billing cycle on recurring rows and none on one-off rows."""
    cycle = F.coalesce("billing_cycle", F.lit(""))
    is_recurring = F.col("is_recurring")
    is_valid = F.when(is_recurring, cycle.isin(*CYCLE_MONTHS)).when(
        ~is_recurring, cycle == ""
    )
    return RowRule("billing_cycle", "billing", is_valid)


def _rule_label_columns(rule: Rule) -> list[Column]:
    return [F.lit(rule.column).alias("column_name"), F.lit(rule.name).alias("rule")]


def find_rule_violations(
    df: DataFrame, rules: Sequence[RowRule], *passthrough_columns: str
) -> DataFrame:
    """Return one row per input row and violated rule, with ``passthrough_columns``, ``column_name`` and ``rule``."""
    violation_labels = [
        F.when(~rule.holds, F.struct(*_rule_label_columns(rule))) for rule in rules
    ]
    invalid_df = df.filter(F.coalesce(*violation_labels).isNotNull())
    return invalid_df.select(
        *passthrough_columns, F.inline(F.array_compact(F.array(*violation_labels)))
    )


def rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its number of ``failures`` and whether it ``passed``.

    All row and size rules are evaluated in a single pass. Each key rule shuffles only its own columns.
    """
    failure_counts = [
        F.struct(*_rule_label_columns(rule), rule.failures().alias("failures"))
        for rule in rules
        if not isinstance(rule, KeyRule)
    ]
    results = [
        rule.violations(df)
        .agg(F.count("*").alias("failures"))
        .select(*_rule_label_columns(rule), "failures")
        for rule in rules
        if isinstance(rule, KeyRule)
    ]
    if failure_counts:
        results.insert(
            0,
            df.agg(F.array(*failure_counts).alias("results")).select(
                F.inline("results")
            ),
        )
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def summarize_by_table(results: DataFrame) -> DataFrame:
    """Aggregate rule results by ``table_name``."""
    return results.groupBy("table_name").agg(
        F.count("*").alias("rule_count"),
        F.count_if(~F.col("passed")).alias("failed_rules"),
        F.sum("failures").alias("failures"),
        F.bool_and("passed").alias("passed"),
    )
