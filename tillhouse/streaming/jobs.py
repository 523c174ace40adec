"""Self-contained streaming jobs. Each streams the extract files into a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.rollups.audience import AudienceSummary
from tillhouse.rollups.revenue import RevenueSummary
from tillhouse.silver.jobs import build_temp_star_schema
from tillhouse.silver.star import DerivedStarSchema
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import BRONZE, IDENTITY, ROLLUPS, Warehouse
from tillhouse.streaming.accounts import DECISIONS_TABLE
from tillhouse.streaming.blocks import await_streams
from tillhouse.streaming.changes import compute_payment_positions
from tillhouse.streaming.feeds import (
    AUDIENCE_TABLE,
    REVENUE_BY_LINES,
    REVENUE_BY_ORDERS,
    Feeds,
)
from tillhouse.streaming.windows import WINDOWED_REVENUE_TABLE


def insert_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per channel from a backfill and a stream of later order lines."""
    feeds = _create_temp_feeds(spark, folder)
    await_streams(feeds.new_lines())
    return _get_verified_revenue(feeds, REVENUE_BY_LINES)


def continuous_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per channel incrementally from a stream of order updates."""
    feeds = _create_temp_feeds(spark, folder)
    await_streams(feeds.order_versions())
    return _get_verified_revenue(feeds, REVENUE_BY_ORDERS)


def daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed order lines per day and estimate distinct orders and customers."""
    feeds = _create_temp_feeds(spark, folder)
    await_streams(feeds.audience())
    return AudienceSummary(feeds.warehouse, AUDIENCE_TABLE).daily()


def order_payment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order and payment changes into bronze, then return each order's payment position."""
    feeds = _create_temp_feeds(spark, folder)
    await_streams(feeds.raw_orders(), feeds.raw_payments())
    read = feeds.warehouse.read
    return compute_payment_positions(
        read(BRONZE, "shop_orders"), read(BRONZE, "payments")
    )


def account_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best-matching known account for each account added after the initial extract."""
    feeds = _create_temp_feeds(spark, folder)
    await_streams(feeds.accounts())
    return feeds.warehouse.read(IDENTITY, DECISIONS_TABLE)


def windowed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per channel in one-day tumbling windows over the streamed order-line fact."""
    warehouse = build_temp_star_schema(spark, folder, "fact_order_items").warehouse
    await_streams(Feeds(warehouse, Extracts(spark, folder)).windowed_revenue())
    return warehouse.read(ROLLUPS, WINDOWED_REVENUE_TABLE)


def _create_temp_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(Warehouse.temporary(spark), Extracts(spark, folder))


def _get_verified_revenue(feeds: Feeds, table_name: str) -> DataFrame:
    summary = RevenueSummary(feeds.warehouse, table_name)
    summary.verify(DerivedStarSchema(feeds.extracts))
    return summary.daily()
