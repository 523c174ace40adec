"""Primary and foreign key checks, since file storage does not enforce these constraints.

Both checks pre-aggregate row counts per key before the shuffle, so skewed keys add no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    lit,
)

from tillhouse.functions.measures import sum_if, total
from tillhouse.gold.calendar import CALENDAR_TABLE
from tillhouse.operators.compare import row_hash, union_all
from tillhouse.schema import TEXT, fields, create_literal_df
from tillhouse.sources.tables import TABLES, Source
from tillhouse.storage.warehouse import GOLD, SILVER, Warehouse

# Child table -> {foreign key column: parent table}.
ForeignKeys = Mapping[str, Mapping[str, str]]

SHOP_FOREIGN_KEYS: ForeignKeys = {
    "order_items": {"order_id": "shop_orders", "variant_id": "product_variants"},
    "payments": {"order_id": "shop_orders"},
    "carts": {"converted_order_id": "shop_orders", "customer_id": "customers"},
    "cart_items": {"cart_id": "carts", "variant_id": "product_variants"},
    "product_variants": {"product_id": "products"},
    "shop_orders": {
        "customer_id": "customers",
        "shipping_address_id": "customer_addresses",
    },
    "customer_addresses": {"customer_id": "customers"},
}
WAREHOUSE_KEYS = {
    (SILVER, "dim_customer"): ("customer_id",),
    (SILVER, "dim_customer_address"): ("address_id",),
    (SILVER, "dim_product"): ("variant_id",),
    (SILVER, "dim_variant_attribute"): ("variant_id", "attribute_id"),
    (SILVER, "fact_order_items"): ("order_item_id",),
    (SILVER, "fact_payments"): ("payment_id",),
    (SILVER, "fact_cart_items"): ("cart_item_id",),
    (GOLD, CALENDAR_TABLE): ("date_key",),
    (GOLD, "daily_sales_summary"): ("date_key", "channel"),
    (GOLD, "product_performance"): ("date_key", "variant_id"),
    (GOLD, "customer_summary"): ("customer_id",),
    (GOLD, "cart_funnel"): ("date_key", "channel"),
    (GOLD, "payment_summary"): ("date_key", "channel", "payment_method"),
}
DATED_KPIS = (
    "daily_sales_summary",
    "product_performance",
    "cart_funnel",
    "payment_summary",
)


def check_warehouse_primary_keys(warehouse: Warehouse) -> DataFrame:
    """Check that every star schema and KPI table has its declared grain."""
    return primary_keys(
        {
            name: (warehouse.read(layer, name), key_columns)
            for (layer, name), key_columns in WAREHOUSE_KEYS.items()
        }
    )


def primary_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Count null, duplicate and conflicting keys per table, given as name -> (df, key columns).

    A key conflicts if its rows are not all identical. Rows are compared by a 64-bit hash of all
    columns to avoid shuffling full rows.
    """
    key_counts_df = union_all(
        _count_rows_per_key(name, df, key_columns)
        for name, (df, key_columns) in tables.items()
    )
    report_df = (
        _add_placeholder_rows(key_counts_df, "table_name", tables)
        .groupBy("table_name")
        .agg(
            total("rows").alias("row_count"),
            count("rows").alias("distinct_keys"),
            sum_if("rows", col("has_null")).alias("null_keys"),
            count_if(col("rows") > 1).alias("repeated_keys"),
            count_if("conflicts").alias("conflicting_keys"),
        )
    )
    return report_df.withColumn(
        "ok", (col("null_keys") == 0) & (col("repeated_keys") == 0)
    )


def check_shop_foreign_keys(source: Source) -> DataFrame:
    """Count orphan rows for every foreign key that the star schema relies on."""
    parent_names = {
        parent for columns in SHOP_FOREIGN_KEYS.values() for parent in columns.values()
    }
    return check_foreign_keys(
        SHOP_FOREIGN_KEYS,
        children={name: source.read(name) for name in SHOP_FOREIGN_KEYS},
        parents={
            name: source.read(name).select(*TABLES[name].key)
            for name in sorted(parent_names)
        },
    )


def calendar_coverage(warehouse: Warehouse) -> DataFrame:
    """Count KPI rows whose date is not in the calendar. Reports that join to it would drop them."""
    return check_foreign_keys(
        {name: {"date_key": CALENDAR_TABLE} for name in DATED_KPIS},
        children={name: warehouse.read(GOLD, name) for name in DATED_KPIS},
        parents={
            CALENDAR_TABLE: warehouse.read(GOLD, CALENDAR_TABLE).select("date_key")
        },
    )


def check_foreign_keys(
    relations: ForeignKeys,
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Count orphans per relation ('table.column'). Each parent must be one column of unique IDs.

    Null foreign keys are skipped and count as neither checked nor orphan rows.
    """
    relation_names = [
        f"{table}.{column}"
        for table, columns in relations.items()
        for column in columns
    ]
    # Each ID is shuffled with its relation and parent; encode both as integers to cut shuffle size.
    relation_index = {name: index for index, name in enumerate(relation_names)}
    parent_index = {name: index for index, name in enumerate(parents)}

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"{relation_index[f'{table}.{column}']}, {parent_index[parent]}, {column}"
            for column, parent in relations[table].items()
        )
        stack_expr = (
            f"stack({len(relations[table])}, {stack_args}) AS (relation, parent, id)"
        )
        return children[table].selectExpr(stack_expr).where("id IS NOT NULL")

    parent_keys_df = union_all(
        parent_df.toDF("id").selectExpr(
            f"{parent_index[name]} AS parent", "id", "true AS found"
        )
        for name, parent_df in parents.items()
    )
    key_counts_df = (
        union_all(map(unpivot_foreign_keys, relations))
        .groupBy("relation", "parent", "id")
        .agg(count("*").alias("rows"))
        .join(parent_keys_df, ["id", "parent"], "left")
        .withColumns(
            {
                "relation": lit(relation_names)[col("relation")],
                "is_orphan": isnull("found"),
            }
        )
    )
    report_df = (
        _add_placeholder_rows(key_counts_df, "relation", relation_names)
        .groupBy("relation")
        .agg(
            total("rows").alias("checked_rows"),
            sum_if("rows", col("is_orphan")).alias("orphan_rows"),
            count_if("is_orphan").alias("orphan_keys"),
        )
    )
    return report_df.withColumn("ok", col("orphan_rows") == 0)


def _count_rows_per_key(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    hashed_df = df.select(*key_columns, row_hash(df.columns).alias("_hash"))
    key_counts_df = hashed_df.groupBy(*key_columns).agg(
        count("*").alias("rows"), (F.min("_hash") != F.max("_hash")).alias("conflicts")
    )
    has_null = array_contains(array(*map(isnull, key_columns)), True)
    return key_counts_df.select(
        lit(table_name).alias("table_name"),
        "rows",
        "conflicts",
        has_null.alias("has_null"),
    )


def _add_placeholder_rows(
    df: DataFrame, column: str, names: Iterable[str]
) -> DataFrame:
    """Add a placeholder row per name so that empty tables still appear in the report."""
    placeholders_df = create_literal_df(
        df.sparkSession, fields(**{column: TEXT}), ([name] for name in names)
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)
