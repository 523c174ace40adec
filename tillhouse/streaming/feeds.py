"""Streaming queries that load a folder of extracts into a warehouse.

Each polls for new files every ``interval`` or, without one, stops once it has caught up. Tables
that are not streamed are read in their current state for each micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.rollups.audience import AudienceSummary
from tillhouse.rollups.revenue import RevenueSummary
from tillhouse.sources.extracts import INITIAL_EXTRACT, Extracts
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import accounts, changes, summaries, windows

REVENUE_BY_LINES = "revenue_from_line_stream"
REVENUE_BY_ORDERS = "revenue_from_order_stream"
AUDIENCE_TABLE = "audience_from_line_stream"
FEED_NAMES = (
    "new_lines",
    "order_versions",
    "audience",
    "windowed_revenue",
    "raw_orders",
    "raw_payments",
    "accounts",
)


@dataclass(frozen=True)
class Feeds:
    warehouse: Warehouse
    extracts: Extracts
    interval: str | None = None

    def new_lines(self) -> StreamingQuery:
        """Backfill daily revenue from the initial extract, then stream in later order lines."""
        return summaries.start_new_lines_stream(
            RevenueSummary(self.warehouse, REVENUE_BY_LINES),
            history=self.extracts.through(INITIAL_EXTRACT).read("order_items"),
            arriving=self._with_news(
                self.extracts.after(INITIAL_EXTRACT), "order_items", "shop_orders"
            ),
            source=self.extracts,
            interval=self.interval,
        )

    def order_versions(self) -> StreamingQuery:
        """Update daily revenue for every new version of an order."""
        return summaries.start_order_updates_stream(
            RevenueSummary(self.warehouse, REVENUE_BY_ORDERS),
            versions=self._with_news(self.extracts, "shop_orders", "order_items"),
            source=self.extracts,
            interval=self.interval,
        )

    def audience(self) -> StreamingQuery:
        """Update daily sketches of distinct orders and customers from incoming order lines."""
        return summaries.start_audience_stream(
            AudienceSummary(self.warehouse, AUDIENCE_TABLE),
            lines=self._with_news(self.extracts, "order_items", "shop_orders"),
            source=self.extracts,
            interval=self.interval,
        )

    def windowed_revenue(self) -> StreamingQuery:
        """Publish the fact table's changes, then aggregate daily revenue in event-time windows."""
        change_feed = windows.LineChangeFeed(self.warehouse)
        change_feed.publish()
        return windows.start_windowed_revenue_stream(
            self.warehouse, change_feed.stream(), None, self.interval
        )

    def raw_orders(self) -> StreamingQuery:
        return self._raw_table("shop_orders")

    def raw_payments(self) -> StreamingQuery:
        return self._raw_table("payments")

    def accounts(self) -> StreamingQuery:
        """Record a match decision for every account registered after the initial extract."""
        return accounts.start_account_matching_stream(
            self.warehouse,
            known=self.extracts.through(INITIAL_EXTRACT).read("customers"),
            arriving=self.extracts.after(INITIAL_EXTRACT).stream("customers"),
            source=self.extracts,
            interval=self.interval,
        )

    def _with_news(
        self, extracts: Extracts, table_name: str, related_table: str
    ) -> DataFrame:
        """Union an order table's stream with ``order_id``-only rows from ``related_table``."""
        changed_order_ids = self.extracts.stream(related_table).select("order_id")
        return extracts.stream(table_name).unionByName(
            changed_order_ids, allowMissingColumns=True
        )

    def _raw_table(self, table_name: str) -> StreamingQuery:
        change_stream = self.extracts.stream(table_name)
        return changes.start_change_stream(
            self.warehouse, table_name, change_stream, self.interval
        )
