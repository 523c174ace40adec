"""Builder for small shop test datasets. All names, addresses and tax numbers are synthetic."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.extracts import get_extract_schema
from tillhouse.sources.tables import EXTRACT_TABLES

NOON = "2025-03-10 12:00:00"
# Defaults for columns a test omits. Amounts default to 0, and other unlisted columns to null.
DEFAULTS = {
    "extract_no": 1,
    "cart_id": 1,
    "order_id": 1,
    "product_id": 1,
    "variant_id": 1,
    "category_id": 1,
    "brand_id": 1,
    "city_id": 1,
    "shipping_address_id": 1,
    "qty": 1,
    "is_active": 1,
    "is_default": 1,
    "created_at": NOON,
    "updated_at": NOON,
    "added_at": NOON,
    "order_datetime": NOON,
    "effective_from": "2020-01-01",
    "channel": "WEB",
    "cart_status": "ACTIVE",
    "order_status": "DELIVERED",
    "order_number": "N-1",
    "payment_method": "CARD",
    "payment_status": "SUCCESS",
    "address_type": "HOME",
    "hsn_code": "0101",
    **dict.fromkeys(
        (
            "first_name",
            "last_name",
            "email",
            "phone",
            "line1",
            "pincode",
            "product_name",
            "sku",
        ),
        "",
    ),
}


class Shop:
    def __init__(self):
        self.tables = defaultdict(list)

    def add(self, table: str, row_id: int, **values) -> Shop:
        """Add a row. Timestamps, dates and amounts may be passed as strings."""
        schema = to_arrow_schema(get_extract_schema(table))
        assert values.keys() <= set(schema.names)
        row = {**DEFAULTS, schema.names[0]: row_id, **values}
        self.tables[table].append(
            {f.name: _coerce_value(row.get(f.name), f.type) for f in schema}
        )
        return self

    def order(self, order_id: int, *line_totals: int | str, **header) -> Shop:
        """Add an order with one line item per total."""
        self.add("shop_orders", order_id, **header)
        for i, total in enumerate(line_totals):
            line_item = {
                "order_id": order_id,
                "extract_no": header.get("extract_no", 1),
            }
            self.add("order_items", order_id * 100 + i, line_total=total, **line_item)
        return self

    def account(
        self, customer_id: int, name: str, line1=None, pincode="110011", **values
    ) -> Shop:
        """Add a customer named 'First/Last', with a default address if ``line1`` is given."""
        first_name, last_name = name.split("/")
        self.add(
            "customers",
            customer_id,
            first_name=first_name,
            last_name=last_name,
            **values,
        )
        if line1 is not None:
            address = {"customer_id": customer_id, "line1": line1, "pincode": pincode}
            self.add("customer_addresses", customer_id, **address)
        return self

    def write(self, folder: Path) -> str:
        """Append one Parquet file to each table that has rows to write or has no files yet."""
        for table in EXTRACT_TABLES:
            table_dir = folder / f"{table.name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            file_count = len(list(table_dir.iterdir()))
            if self.tables[table.name] or not file_count:
                schema = to_arrow_schema(get_extract_schema(table.name))
                path = table_dir / f"{file_count:03d}.parquet"
                pq.write_table(
                    pa.Table.from_pylist(self.tables[table.name], schema), path
                )
                # Streaming file sources process files in modification time order.
                os.utime(path, (file_count + 1, file_count + 1))
        return str(folder)


def _coerce_value(value, data_type: pa.DataType):
    if pa.types.is_decimal(data_type):
        return Decimal(value or 0)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value
