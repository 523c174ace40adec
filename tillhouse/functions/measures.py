"""Aggregate and ratio helpers. Empty sums return 0, and division by zero returns null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillhouse.schema import PERCENT, TOTAL

CENT = Decimal("0.01")


def total(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def sum_if(value: str, condition: Column) -> Column:
    return total(when(condition, col(value)))


def sum_money(money: Column | str) -> Column:
    """Sum amounts exactly as integer cents, which Spark aggregates much faster than decimals."""
    cents = ((col(money) if isinstance(money, str) else money) * 100).cast("bigint")
    return (total(cents) * CENT).cast(TOTAL)


def amount_if(money: str, condition: Column) -> Column:
    return sum_money(when(condition, col(money)))


def net_revenue() -> Column:
    return sum_money("line_total").alias("net_revenue")


def sum_units() -> Column:
    return total("qty").alias("units")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimal places, half away from zero.

    Casting the numerator to a lower precision leaves the quotient with over twenty decimal
    places, which avoids double rounding.
    """
    return F.round(try_divide(numerator.cast(TOTAL), denominator), 2).cast(TOTAL)


def percent(part: Column, whole: Column) -> Column:
    return ratio(part * 100, whole).cast(PERCENT)


def round_to_whole_units(money: Column) -> Column:
    return F.round(money).cast("decimal(18,0)")
