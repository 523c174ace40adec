"""Handle source schema drift by storing each delivery with its original schema.

Ingestion never fails on a new column, because schemas are validated on read. Once the new columns
are mapped to declared ones, the deliveries can be reread without going back to the source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.bronze.lineage import with_lineage
from tillhouse.operators.compare import union_all
from tillhouse.operators.picking import get_latest_records
from tillhouse.schema import validate_schema
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.tables import RAW_TABLE_NAMES, TABLES, Source
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import BRONZE, Warehouse


@dataclass(frozen=True)
class ColumnReplacement:
    """Maps a new source column to the ``declared`` one it replaces, with an optional conversion."""

    declared: str
    convert: Callable[[Column], Column] = lambda value: value


def store_delivery(
    warehouse: Warehouse, name: str, delivery_number: int, df: DataFrame, run_id: str
) -> None:
    """Store a table's delivery as received, overwriting any delivery with the same number."""
    with warehouse.log.run(BRONZE, name, run_id) as run:
        table = warehouse.table(BRONZE, f"{name}_deliveries/{delivery_number}")
        run.rows_extracted = run.rows_written = table.overwrite(
            with_lineage(df, run_id)
        ).rows


@dataclass(frozen=True)
class DeliverySource(Source):
    """Reads each table from its stored deliveries, falling back to the regular bronze table.

    ``new_columns`` holds each table's mappings for columns missing from its declared schema.
    """

    warehouse: Warehouse
    new_columns: Mapping[str, Mapping[str, ColumnReplacement]] = field(
        default_factory=dict
    )
    table_names: tuple[str, ...] = RAW_TABLE_NAMES

    def read(self, name: str) -> DataFrame:
        """Return the latest delivered record per key. Raise an error listing any unmapped columns."""
        folder = Folder(
            self.warehouse.spark, f"{self.warehouse.root}/{BRONZE}/{name}_deliveries"
        )
        delivery_numbers = {
            int(path.split("/")[0]) for path in folder.sizes("*/versions/*.json")
        }
        if not delivery_numbers:
            return RawLayer(self.warehouse).read(name)
        deliveries_df = union_all(
            self._as_declared(name, number) for number in sorted(delivery_numbers)
        )
        return get_latest_records(deliveries_df, TABLES[name].key, "_delivery").drop(
            "_delivery"
        )

    def _as_declared(self, name: str, delivery_number: int) -> DataFrame:
        declared_schema = TABLES[name].schema
        df = self.warehouse.read(BRONZE, f"{name}_deliveries/{delivery_number}")
        for new_column, replacement in self.new_columns.get(name, {}).items():
            if new_column in df.columns:
                value = replacement.convert(col(new_column)).cast(
                    declared_schema[replacement.declared].dataType
                )
                df = df.withColumn(replacement.declared, value).drop(
                    *{new_column} - {replacement.declared}
                )
        validate_schema(
            df.schema, declared_schema, f"delivery {delivery_number} of {name}"
        )
        return df.select(
            *declared_schema.names, lit(delivery_number).alias("_delivery")
        )
