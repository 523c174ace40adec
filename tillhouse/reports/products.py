"""Revenue by product, category and attribute.

Sales are pre-aggregated by variant before joining to a dimension, so best sellers don't skew
the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import net_revenue, sum_units
from tillhouse.functions.rules import is_valid_order
from tillhouse.silver.facts import sum_order_lines
from tillhouse.silver.star import StarSchema


def top_products_by_revenue(star: StarSchema, top: int = 10) -> DataFrame:
    """Return the top products by net revenue. Products with the same name are grouped together."""
    return (
        _aggregate_sales_by_variant(star)
        .join(star.product_names(), "variant_id")
        .groupBy("product_name")
        .agg(sum_units(), net_revenue())
        .orderBy(desc("net_revenue"), "product_name")
        .limit(top)
    )


def category_revenue_by_month(star: StarSchema) -> DataFrame:
    """Return net revenue by month and category, excluding variants not in ``dim_product``."""
    return (
        _aggregate_sales_by_variant(star, "month")
        .join(star.table("dim_product"), "variant_id")
        .groupBy("month", "category_name")
        .agg(net_revenue())
        .orderBy("month", asc_nulls_last("category_name"))
    )


def sales_by_variant_attribute(star: StarSchema) -> DataFrame:
    """Return sales by variant attribute value, such as a size or colour.

    Totals are additive within an attribute, but not across attributes.
    """
    return (
        _aggregate_sales_by_variant(star)
        .join(star.table("dim_variant_attribute"), "variant_id")
        .groupBy("attribute_id", "attribute_value_id", "attribute_name", "value_text")
        .agg(count("*").alias("variants"), sum_units(), net_revenue())
    )


def _aggregate_sales_by_variant(star: StarSchema, *period_columns: str) -> DataFrame:
    valid_lines = star.table("fact_order_items").where(is_valid_order())
    lines_with_month = valid_lines.withColumn("month", month_start("order_datetime"))
    return sum_order_lines(lines_with_month, "variant_id", *period_columns)
