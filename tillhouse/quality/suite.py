"""Registry of the quality checks that run against a stored warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.parallel import run_concurrently
from tillhouse.quality import assumptions, domains, keys, reconciliation
from tillhouse.quality.verdict import enforce_check
from tillhouse.rollups.revenue import RevenueSummary
from tillhouse.silver.star import StoredStar

CHECKS: dict[str, Callable[[StoredStar], DataFrame]] = {
    "primary_keys": lambda star: keys.check_warehouse_primary_keys(star.warehouse),
    "foreign_keys": lambda star: keys.check_shop_foreign_keys(star.source),
    "calendar_coverage": lambda star: keys.calendar_coverage(star.warehouse),
    "unexpected_values": lambda star: domains.find_unexpected_values(star.source),
    "row_counts": reconciliation.row_counts,
    "net_revenue": reconciliation.net_revenue,
    "cart_and_payment_totals": reconciliation.cart_and_payment_totals,
    "revenue_summary": lambda star: RevenueSummary(star.warehouse).differences_from(
        star
    ),
    "order_payments": assumptions.order_payments,
    "unlinked_carts": assumptions.unlinked_carts,
}


def get_applicable_checks(star: StoredStar) -> list[str]:
    """Return all check names, omitting the revenue summary check if that table does not exist."""
    has_summary = RevenueSummary(star.warehouse).table.current()
    return [name for name in CHECKS if name != "revenue_summary" or has_summary]


def enforce_checks(star: StoredStar, run_id: str, check_names: Sequence[str]) -> None:
    """Run the named checks in strict mode. All of them write their mismatches before the run fails."""

    def run_check(name: str) -> None:
        enforce_check(star.warehouse, name, CHECKS[name](star), run_id)

    run_concurrently(
        star.warehouse.spark, {name: partial(run_check, name) for name in check_names}
    )
