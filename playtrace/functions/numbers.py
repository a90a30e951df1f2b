"""Column expressions for monetary amounts, ratios and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_float(text: Column) -> Column:
    """Parse a string as a finite 32-bit float, returning null for invalid input."""
    number = text.try_cast("float")
    # Spark's cast also accepts "NaN" and "1f". Checking the last character is much cheaper than a regex.
    has_numeric_ending = F.substring(text, -1, 1) <= "9"
    return F.when((F.abs(number) < float("inf")) & has_numeric_ending, number)


def to_cents(column: str) -> Column:
    """Convert a price to integer cents, which, unlike doubles, sum exactly in any row order."""
    return F.rint(F.col(column) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an amount with two decimal places."""
    return cents / 100


def sum_money(column: str) -> Column:
    """Sum prices exactly, returning null if there are none."""
    return from_cents(F.sum(to_cents(column)))


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null when the denominator is zero."""
    return F.try_divide(numerator, denominator)


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integer columns and round to two decimal places, with ties away from zero.

    Uses decimal division because doubles cannot represent all ties exactly: 23 / 40 must round to 0.58.
    """
    quotient = F.try_divide(
        *(F.col(name).cast("decimal(19,0)") for name in (numerator, denominator))
    )
    return F.round(quotient, 2).cast("double")
