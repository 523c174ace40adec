"""Warehouse column types, and helpers to declare and enforce table schemas."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
BIGINT = LongType()
SMALLINT = ShortType()
TEXT = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
FLAG = ByteType()
DATE = DateType()
# Source timestamps are wall-clock times. Using NTZ prevents time zone shifts between machines.
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
REVENUE = DecimalType(16, 2)
TOTAL = DecimalType(18, 2)
RATE = DecimalType(5, 4)
ROUNDED_RATE = DecimalType(5, 2)
PERCENT = DecimalType(5, 2)


class SchemaMismatchError(ValueError):
    """Raised when columns or types do not match the declared schema."""


def fields(**types: DataType) -> StructType:
    """Build a schema from keyword arguments, e.g. ``fields(order_id=ID, channel=TEXT)``."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def validate_schema(
    actual: StructType, expected: StructType, dataset_name: str
) -> None:
    """Raise ``SchemaMismatchError`` listing all mismatches if column names or types differ."""
    actual_types = {f.name: f.dataType.simpleString() for f in actual}
    expected_types = {f.name: f.dataType.simpleString() for f in expected}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_types.get(name, 'no such column')}"
        for name in {**expected_types, **actual_types}
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(mismatches)}")


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame of control or report rows that evaluates without a Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
