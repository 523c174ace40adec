"""Table definitions for the shop's database. Source schemas are declared here, never inferred."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tillhouse.operators.joins import filter_by_keys
from tillhouse.schema import DATE, FLAG, ID, INT, MONEY, RATE, TEXT, TIMESTAMP, fields


class Source(Protocol):
    """Interface for reading the current rows of the source tables."""

    table_names: tuple[str, ...]
    # Whether reads are already range-partitioned by key, so sorting by key needs no shuffle.
    reads_key_ranges: ClassVar[bool] = False

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns, with one row per key if the table is mutable."""

    def read_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join the rows of ``read`` to ``keys`` on all its columns. Keys must be distinct."""
        return filter_by_keys(self.read(name), keys, spread_by=TABLES[name].key[0])

    def read_where(self, name: str, condition: Column) -> DataFrame:
        """Return the rows of ``read`` matching ``condition``, which is pushed down to the scan."""
        return self.read(name).where(condition)

    def read_in_key_ranges(self, name: str, condition: Column) -> DataFrame:
        """Return the rows of ``read`` matching ``condition``, range-partitioned by key."""
        df = self.read(name).where(condition)
        return df if self.reads_key_ranges else df.repartitionByRange(*TABLES[name].key)


@dataclass(frozen=True)
class SourceTable:
    name: str
    schema: StructType
    key: tuple[str, ...]
    changing: bool = False

    @property
    def flags(self) -> list[str]:
        """Names of the flag columns, where 0 is false and any other number is true."""
        return [column.name for column in self.schema if column.dataType == FLAG]


CART_ITEMS = SourceTable(
    "cart_items",
    fields(
        cart_item_id=ID,
        cart_id=ID,
        variant_id=ID,
        qty=INT,
        unit_price=MONEY,
        discount_amount=MONEY,
        added_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    key=("cart_item_id",),
    changing=True,
)
CARTS = SourceTable(
    "carts",
    fields(
        cart_id=ID,
        customer_id=ID,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        channel=TEXT,
        cart_status=TEXT,
        abandoned_at=TIMESTAMP,
        converted_order_id=ID,
    ),
    key=("cart_id",),
    changing=True,
)
SHOP_ORDERS = SourceTable(
    "shop_orders",
    fields(
        order_id=ID,
        order_number=TEXT,
        cart_id=ID,
        customer_id=ID,
        shipping_address_id=ID,
        billing_address_id=ID,
        order_datetime=TIMESTAMP,
        channel=TEXT,
        payment_method=TEXT,
        order_status=TEXT,
        subtotal_taxable=MONEY,
        discount_total=MONEY,
        shipping_fee_taxable=MONEY,
        cgst=MONEY,
        sgst=MONEY,
        igst=MONEY,
        gst_total=MONEY,
        grand_total=MONEY,
    ),
    key=("order_id",),
    changing=True,
)
ORDER_ITEMS = SourceTable(
    "order_items",
    fields(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        variant_id=ID,
        hsn_code=TEXT,
        gst_rate=RATE,
        qty=INT,
        unit_price_taxable=MONEY,
        line_taxable=MONEY,
        discount_line=MONEY,
        cgst_line=MONEY,
        sgst_line=MONEY,
        igst_line=MONEY,
        gst_line_total=MONEY,
        line_total=MONEY,
    ),
    key=("order_item_id",),
)
PAYMENTS = SourceTable(
    "payments",
    fields(
        payment_id=ID,
        order_id=ID,
        payment_method=TEXT,
        payment_status=TEXT,
        amount=MONEY,
        gateway_ref=TEXT,
        paid_at=TIMESTAMP,
    ),
    key=("payment_id",),
    changing=True,
)
CUSTOMERS = SourceTable(
    "customers",
    fields(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        pan=TEXT,
        gstin=TEXT,
        created_at=TIMESTAMP,
    ),
    key=("customer_id",),
)
CUSTOMER_ADDRESSES = SourceTable(
    "customer_addresses",
    fields(
        address_id=ID,
        customer_id=ID,
        address_type=TEXT,
        line1=TEXT,
        line2=TEXT,
        city_id=ID,
        pincode=TEXT,
        is_default=FLAG,
        created_at=TIMESTAMP,
    ),
    key=("address_id",),
)
PRODUCTS = SourceTable(
    "products",
    fields(
        product_id=ID,
        category_id=ID,
        brand_id=ID,
        product_name=TEXT,
        description=TEXT,
        is_active=FLAG,
        created_at=TIMESTAMP,
    ),
    key=("product_id",),
)
PRODUCT_VARIANTS = SourceTable(
    "product_variants",
    fields(
        variant_id=ID,
        product_id=ID,
        sku=TEXT,
        mrp=MONEY,
        selling_price=MONEY,
        is_active=FLAG,
        created_at=TIMESTAMP,
    ),
    key=("variant_id",),
)
PRODUCT_TAX_PROFILES = SourceTable(
    "product_tax_profiles",
    fields(
        product_id=ID,
        hsn_code=TEXT,
        gst_rate=RATE,
        effective_from=DATE,
        effective_to=DATE,
    ),
    key=("product_id", "effective_from"),
)
VARIANT_ATTRIBUTE_VALUES = SourceTable(
    "variant_attribute_values",
    fields(variant_id=ID, attribute_id=ID, attribute_value_id=ID),
    key=("variant_id", "attribute_id"),
)
INVENTORY = SourceTable(
    "inventory",
    fields(
        warehouse_id=INT, variant_id=ID, on_hand=INT, reserved=INT, updated_at=TIMESTAMP
    ),
    key=("warehouse_id", "variant_id"),
    changing=True,
)
CODE_LISTS = SourceTable(
    "code_lists",
    fields(code_id=ID, list_name=TEXT, label=TEXT, parent_id=ID, state_code=TEXT),
    key=("code_id",),
)

# Small lookup tables extracted together in code_lists. Each is loaded into its own raw table.
CODE_LIST_NAMES = (
    "states",
    "cities",
    "categories",
    "brands",
    "attributes",
    "attribute_values",
    "warehouses",
    "seller_profiles",
)

EXTRACT_TABLES = (
    CART_ITEMS,
    CARTS,
    SHOP_ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    CUSTOMERS,
    CUSTOMER_ADDRESSES,
    PRODUCTS,
    PRODUCT_VARIANTS,
    PRODUCT_TAX_PROFILES,
    VARIANT_ATTRIBUTE_VALUES,
    CODE_LISTS,
)
TABLES = {
    table.name: table
    for table in (
        *EXTRACT_TABLES,
        INVENTORY,
        *(replace(CODE_LISTS, name=name) for name in CODE_LIST_NAMES),
    )
}
# Raw tables loaded by default. The shop does not track stock yet, so inventory is opt-in.
RAW_TABLE_NAMES = tuple(
    name for name in TABLES if name not in (CODE_LISTS.name, INVENTORY.name)
)
