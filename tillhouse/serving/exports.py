"""CSV exports of warehouse data."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillhouse.operators.compare import fingerprints
from tillhouse.reports import sales
from tillhouse.rollups.revenue import daily_channel_revenue
from tillhouse.silver.star import StarSchema
from tillhouse.storage.csv import CsvExport

FINGERPRINTED_RESULTS: Mapping[str, Callable[[StarSchema], DataFrame]] = {
    "revenue_by_channel": sales.revenue_by_channel,
    "monthly_revenue_trend": sales.monthly_revenue_trend,
    "daily_revenue": sales.daily_revenue,
    "rollup_daily_channel_revenue": daily_channel_revenue,
}


def export_customers(star: StarSchema, export: CsvExport) -> str:
    """Export customer names and default addresses, excluding tax IDs, emails and phone numbers."""
    return export.write(
        star.table("dim_customer").select(
            "customer_id",
            "full_name",
            "created_at",
            "default_line1",
            "default_line2",
            "default_pincode",
        )
    )


def export_fingerprints(star: StarSchema, export: CsvExport) -> str:
    """Export a fingerprint of each main revenue report for comparison across runs or data stores."""
    results = {
        name: build_report(star) for name, build_report in FINGERPRINTED_RESULTS.items()
    }
    return export.write(fingerprints(results))


EXPORTS = {"customers": export_customers, "fingerprints": export_fingerprints}
