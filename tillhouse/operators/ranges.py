"""Convert a set of keys into range predicates that let scans skip files and row groups."""

from __future__ import annotations

from functools import lru_cache
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2, signum, unix_date
from pyspark.sql.types import DateType, IntegralType

MAX_RANGES = 32
# Keys are first bucketed on a logarithmic scale, capping collected rows at 128 times this value.
BUCKETS_PER_DOUBLING = 256


@lru_cache(16)
def key_ranges(keys: DataFrame) -> Column:
    """Build a range predicate covering every value in the first column of ``keys``.

    Apply it before a join to avoid a full table scan. It allows false positives, so it never
    replaces the join.
    """
    field = keys.schema[0]
    if isinstance(field.dataType, DateType):
        return build_date_filter(keys, field.name)
    if not isinstance(field.dataType, IntegralType):
        return lit(True)
    ranges = _compute_covering_ranges(keys, col(field.name))
    return _any_of(
        [
            f"`{field.name}` >= {low} AND `{field.name}` <= {high}"
            for low, high in ranges
        ]
    )


def build_date_filter(dates: DataFrame, time_col: str) -> Column:
    """Like ``key_ranges``, for a date or local timestamp ``time_col`` on one of the ``dates``."""
    date_expr = f"CAST(`{time_col}` AS DATE)"
    return _any_of(
        [
            f"{date_expr} >= date_from_unix_date({low}) AND {date_expr} <= date_from_unix_date({high})"
            for low, high in _compute_covering_ranges(
                dates, unix_date(dates.columns[0])
            )
        ]
    )


def log_bucket(key: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``key`` and with bounded cardinality."""
    return floor(
        signum(key) * log2(F.abs(key.cast("double")) + 1) * BUCKETS_PER_DOUBLING
    )


def _compute_covering_ranges(keys: DataFrame, key: Column) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` ranges that cover the keys and exclude the widest gaps."""
    buckets = (
        keys.where(key.isNotNull()).groupBy(log_bucket(key)).agg(F.min(key), F.max(key))
    )
    bounds = sorted((low, high) for _, low, high in buckets.collect())
    if not bounds:
        return []
    gap_indices = range(1, len(bounds))
    widest_gaps = nlargest(
        MAX_RANGES - 1, gap_indices, key=lambda i: bounds[i][0] - bounds[i - 1][1]
    )
    slices = pairwise([0, *sorted(widest_gaps), len(bounds)])
    return [(bounds[start][0], bounds[end - 1][1]) for start, end in slices]


def _any_of(conditions: list[str]) -> Column:
    return expr(" OR ".join(conditions) or "false")
