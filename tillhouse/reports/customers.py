"""Customer retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, year

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import sum_money, net_revenue, percent
from tillhouse.functions.rules import is_valid_order
from tillhouse.silver.star import StarSchema


def cohort_retention(star: StarSchema) -> DataFrame:
    """Return monthly retention for customer cohorts, defined by month of first purchase.

    Invalid and guest orders are excluded, and months with no buyers from a cohort are omitted.
    Sales are pre-aggregated by customer and month, so even the largest reseller contributes only
    a few dozen rows.
    """
    customer_months = (
        star.order_sums("customer_id", "order_datetime")
        .where(is_valid_order() & col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_datetime").alias("month"))
        .agg(net_revenue())
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    month_offset = (
        (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
    )
    cohort_metrics = customer_months.groupBy(
        "cohort", month_offset.alias("months_later")
    ).agg(count("*").alias("buyers"), sum_money("net_revenue").alias("net_revenue"))
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    retention = cohort_metrics.withColumn(
        "retained_pct", percent(col("buyers"), cohort_size)
    )
    return retention.orderBy("cohort", "months_later")
