"""Outlier detection for payment amounts, based on each payment method's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, percentile_approx

from tillhouse.functions.measures import sum_money
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import QUALITY, Warehouse

FLAGGED_PAYMENTS_TABLE = "flagged_payments"
# The relative rank error of a threshold is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def flag_large_payments(
    warehouse: Warehouse, payments_df: DataFrame, run_id: str, percentile: float = 0.99
) -> DataFrame:
    """Write payments above their method's percentile threshold and return a summary per method."""
    threshold = percentile_approx("amount", percentile, PERCENTILE_ACCURACY).alias(
        "threshold"
    )
    # The approximation is non-deterministic; materialize it so the flags and the summary agree.
    thresholds_df = materialize(
        payments_df.groupBy("payment_method").agg(
            count("*").alias("payments"), threshold
        )
    )

    def build_flagged_payments() -> DataFrame:
        lookup_df = thresholds_df.drop("payments")
        joined_df = lookup_join(
            payments_df, lookup_df, ["payment_method"], spread_by="payment_id"
        )
        return joined_df.where("amount > threshold").select(
            *payments_df.columns, "threshold"
        )

    warehouse.rebuild(QUALITY, FLAGGED_PAYMENTS_TABLE, build_flagged_payments, run_id)
    outlier_totals_df = (
        warehouse.read(QUALITY, FLAGGED_PAYMENTS_TABLE)
        .groupBy("payment_method")
        .agg(count("*").alias("outliers"), sum_money("amount").alias("outlier_amount"))
    )
    summary_df = thresholds_df.join(outlier_totals_df, "payment_method", "left")
    return summary_df.fillna(0, ["outliers", "outlier_amount"])
