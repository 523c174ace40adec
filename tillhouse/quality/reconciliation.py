"""Reconcile each warehouse layer with its upstream layer and report any mismatches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from tillhouse.bronze.loader import cast_flags_to_boolean
from tillhouse.functions.measures import sum_money
from tillhouse.functions.rules import CART_STATUSES, PAYMENT_STATUSES, is_valid_order
from tillhouse.operators.compare import check_rows_equal, union_all
from tillhouse.rollups.revenue import RevenueSummary
from tillhouse.schema import TOTAL
from tillhouse.silver.star import STAR_TABLES, StarSchema, StoredStar
from tillhouse.sources.tables import Source
from tillhouse.storage.warehouse import GOLD

REVENUE_KPIS = ("daily_sales_summary", "product_performance", "customer_summary")


def raw_layer(source: Source, raw: Source) -> DataFrame:
    """Compare each raw table with the current source rows; ``ok`` is true if the contents match.

    Watermark-based loads miss late-arriving rows and changes that don't touch the update
    timestamp. A table that fails this check needs a backfill.
    """

    def compare_table(name: str) -> DataFrame:
        return check_rows_equal(
            cast_flags_to_boolean(name, source.read(name)), raw.read(name)
        ).selectExpr(
            f"'{name}' AS table_name",
            "first_rows AS source_rows",
            "second_rows AS bronze_rows",
            "same AS ok",
        )

    return union_all(map(compare_table, raw.table_names))


def row_counts(star: StarSchema) -> DataFrame:
    """Compare each star schema table's row count with that of its driving raw table.

    The difference is the number of rows that a join dropped because their parent is missing.
    """

    def count_rows(name: str, df: DataFrame, layer: str) -> DataFrame:
        labels = (lit(name).alias("table_name"), lit(layer).alias("layer"))
        return df.select(*labels, count("*").alias("rows"))

    counts_df = union_all(
        count_rows(name, df, layer)
        for name, (_, (driving_table, *_)) in STAR_TABLES.items()
        for layer, df in (
            ("bronze", star.source.read(driving_table)),
            ("silver", star.table(name)),
        )
    )
    bronze_count, silver_count = (
        F.max(when(col("layer") == layer, col("rows")))
        for layer in ("bronze", "silver")
    )
    return counts_df.groupBy("table_name").agg(
        bronze_count.alias("bronze_rows"),
        silver_count.alias("silver_rows"),
        (bronze_count - silver_count).alias("difference"),
        (bronze_count == silver_count).alias("ok"),
    )


def net_revenue(star: StoredStar) -> DataFrame:
    """Compare total net revenue in the order-line fact with each stored table derived from it.

    The customer summary is lower by the revenue from guests and unknown customers.
    """
    fact_name = "fact_order_items"
    valid_sales_df = star.order_sums().where(is_valid_order())
    tables = {
        fact_name: valid_sales_df.withColumnRenamed("line_total", "net_revenue"),
        **{name: star.warehouse.read(GOLD, name) for name in REVENUE_KPIS},
    }
    if (summary := RevenueSummary(star.warehouse)).table.current():
        tables[summary.name] = summary.partial_rows()
    totals_df = union_all(
        df.select(
            lit(name).alias("table_name"), sum_money("net_revenue").alias("net_revenue")
        )
        for name, df in tables.items()
    )
    expected = (
        totals_df.where(col("table_name") == fact_name).select("net_revenue").scalar()
    )
    report_df = totals_df.withColumn(
        "difference", (col("net_revenue") - expected).cast(TOTAL)
    )
    return report_df.withColumn("ok", col("difference") == 0)


def cart_and_payment_totals(star: StoredStar) -> DataFrame:
    """Reconcile cart and payment KPI totals with the fact tables and their own per-status columns.

    Payments without an order, and statuses with no matching column, are reported as mismatches.
    """
    cart_count_expr = _build_status_sum_expr(CART_STATUSES, "carts")
    payment_count_expr = _build_status_sum_expr(PAYMENT_STATUSES, "payments")
    payment_amount_expr = _build_status_sum_expr(PAYMENT_STATUSES, "amount")
    totals_dfs = [
        _compute_totals(
            star.carts(),
            expected={"carts": "1", "cart_items": "qty", "cart_value": "value"},
        ),
        _compute_totals(
            star.table("fact_payments"),
            expected={"payments": "1", "payment_amount": "amount"},
        ),
        _compute_totals(
            star.warehouse.read(GOLD, "cart_funnel"),
            expected={"cart_statuses": "total_carts"},
            actual={
                "carts": "total_carts",
                "cart_items": "items_in_carts",
                "cart_value": "cart_value",
                "cart_statuses": cart_count_expr,
            },
        ),
        _compute_totals(
            star.warehouse.read(GOLD, "payment_summary"),
            expected={
                "payment_statuses": "total_payments",
                "payment_status_amounts": "total_amount",
            },
            actual={
                "payments": "total_payments",
                "payment_amount": "total_amount",
                "payment_statuses": payment_count_expr,
                "payment_status_amounts": payment_amount_expr,
            },
        ),
    ]
    expected = _total_for_side("expected")
    actual = _total_for_side("actual")
    return (
        union_all(totals_dfs)
        .groupBy("check_name")
        .agg(
            expected.alias("expected"),
            actual.alias("actual"),
            (expected == actual).alias("ok"),
        )
    )


def _build_status_sum_expr(statuses: tuple[str, ...], measure: str) -> str:
    return " + ".join(f"{status.lower()}_{measure}" for status in statuses)


def _compute_totals(df: DataFrame, **checks_by_side: Mapping[str, str]) -> DataFrame:
    """Sum expressions in a single pass, returning a row per check and side (expected or actual)."""
    total_structs = (
        struct(lit(check_name), lit(side), sum_money(expr(expression)))
        for side, checks in checks_by_side.items()
        for check_name, expression in checks.items()
    )
    totals_df = df.agg(array(*total_structs).alias("totals")).select(inline("totals"))
    return totals_df.toDF("check_name", "side", "total")


def _total_for_side(side: str) -> Column:
    return F.max(when(col("side") == side, col("total")))
