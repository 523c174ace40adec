"""Accepted-value checks for the statuses, channels and payment methods used by the KPI tables.

Values are compared exactly, so an order with a lowercase 'cancelled' status still counts as revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, lit

from tillhouse.functions import rules
from tillhouse.operators.compare import union_all
from tillhouse.sources.tables import Source

ACCEPTED_VALUES = {
    "shop_orders": {
        "order_status": rules.ORDER_STATUSES,
        "channel": rules.CHANNELS,
        "payment_method": rules.PAYMENT_METHODS,
    },
    "payments": {
        "payment_status": rules.PAYMENT_STATUSES,
        "payment_method": rules.PAYMENT_METHODS,
    },
    "carts": {"cart_status": rules.CART_STATUSES, "channel": rules.CHANNELS},
}


def find_unexpected_values(source: Source) -> DataFrame:
    """Return each value outside its column's accepted values, with its count of current rows."""

    def check_table(name: str) -> DataFrame:
        unpivoted_df = source.read(name).unpivot(
            [], list(ACCEPTED_VALUES[name]), "column_name", "value"
        )
        accepted_pairs = [
            f"{column}={value}"
            for column, values in ACCEPTED_VALUES[name].items()
            for value in values
        ]
        invalid_df = unpivoted_df.where(
            ~concat_ws("=", "column_name", "value").isin(accepted_pairs)
        )
        return invalid_df.select(lit(name).alias("table_name"), "*")

    unexpected_df = union_all(map(check_table, ACCEPTED_VALUES))
    return unexpected_df.groupBy(*unexpected_df.columns).agg(
        count("*").alias("row_count")
    )
