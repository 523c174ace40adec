"""Order-line validation: accept valid lines and quarantine the rest with every violated rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, expr, isnull, lit, when

from tillhouse.operators.joins import lookup_join
from tillhouse.schema import validate_schema
from tillhouse.sources.tables import ORDER_ITEMS, Source
from tillhouse.storage.warehouse import QUALITY, Warehouse, add_audit_columns

ACCEPTED = "accepted_order_items"
QUARANTINE = "quarantined_order_items"


def get_violation_conditions() -> dict[str, Column]:
    """Map each rule name to a condition that is true when an order line violates it."""
    return {
        "bad_qty": expr("qty <= 0"),
        "negative_total": expr("line_total < 0"),
        "tax_parts": expr("cgst_line + sgst_line + igst_line != gst_line_total"),
        "total_parts": expr(
            "line_taxable - discount_line + gst_line_total != line_total"
        ),
        "unknown_order": isnull("found_order_id"),
        "unknown_variant": isnull("found_variant_id"),
    }


def find_rejected_lines(
    lines_df: DataFrame, orders_df: DataFrame, variants_df: DataFrame
) -> DataFrame:
    """Return one row per order line and violated ``rule``."""
    joined_df = lines_df
    for parent_df, join_key in ((variants_df, "variant_id"), (orders_df, "order_id")):
        parent_keys_df = parent_df.select(
            join_key, lit(True).alias(f"found_{join_key}")
        )
        joined_df = lookup_join(
            joined_df, parent_keys_df, [join_key], "left", spread_by="order_item_id"
        )
    violations = array(
        *(
            when(condition, rule)
            for rule, condition in get_violation_conditions().items()
        )
    )
    return joined_df.select(
        *lines_df.columns, explode(violations).alias("rule")
    ).dropna(subset="rule")


def validate_order_lines(warehouse: Warehouse, source: Source, run_id: str) -> None:
    """Write each line to the accepted or quarantine table and log the violation count per rule."""
    with warehouse.log.run(QUALITY, QUARANTINE, run_id) as run:
        lines_df = source.read(ORDER_ITEMS.name)
        validate_schema(lines_df.schema, ORDER_ITEMS.schema, ORDER_ITEMS.name)
        quarantine_table, accepted_table = (
            warehouse.table(QUALITY, name) for name in (QUARANTINE, ACCEPTED)
        )

        orders_df = source.read("shop_orders")
        variants_df = source.read("product_variants")
        rejected_df = find_rejected_lines(lines_df, orders_df, variants_df)
        violation_counts = {
            rule: count_if(col("rule") == rule) for rule in get_violation_conditions()
        }
        staged_rejected = quarantine_table.stage(
            add_audit_columns(rejected_df, run_id), **violation_counts
        )
        accepted_df = lines_df.join(
            quarantine_table.scan(staged_rejected), "order_item_id", "left_anti"
        )
        staged_accepted = accepted_table.stage(add_audit_columns(accepted_df, run_id))

        quarantine_table.replace(staged_rejected)
        accepted_table.replace(staged_accepted)
        run.rows_written = run.table_rows = staged_rejected.rows
        run.details = {**staged_rejected.metrics, "accepted": staged_accepted.rows}
