"""Source for Parquet extracts of the shop's database, with one ``<table>.parquet`` per table.

Rows are tagged with their extract number. Extract 1 is the initial load; later extracts are
incremental, with new rows and new versions of mutable rows, and may contain duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructField, StructType

from tillhouse.operators.joins import semi_join, filter_by_keys
from tillhouse.operators.picking import get_latest_records
from tillhouse.operators.ranges import key_ranges
from tillhouse.schema import ID, INT, validate_schema
from tillhouse.sources.tables import (
    CODE_LISTS,
    CUSTOMERS,
    CODE_LIST_NAMES,
    PRODUCT_TAX_PROFILES,
    RAW_TABLE_NAMES,
    TABLES,
    VARIANT_ATTRIBUTE_VALUES,
    Source,
)
from tillhouse.storage.scratch import materialize

EXTRACT_NO_COLUMN = "extract_no"
INITIAL_EXTRACT = 1
# The initial load and the two incremental extracts that the self-contained jobs replay.
EXTRACT_NUMBERS = (INITIAL_EXTRACT, 2, 3)
STEWARD_LABEL = "reviewed_person_id"
FULL_EXTRACT_TABLES = (
    CODE_LISTS.name,
    PRODUCT_TAX_PROFILES.name,
    VARIANT_ATTRIBUTE_VALUES.name,
)


def get_extract_schema(name: str) -> StructType:
    """Return the schema of an extract file: the table's columns plus any extract-only columns."""
    columns = list(TABLES[name].schema)
    if name not in FULL_EXTRACT_TABLES:
        columns.append(StructField(EXTRACT_NO_COLUMN, INT))
    if name == CUSTOMERS.name:
        columns.append(StructField(STEWARD_LABEL, ID))
    return StructType(columns)


@dataclass(frozen=True)
class Extracts(Source):
    """Reads source tables from the extracts numbered ``first_pull`` to ``last_pull``, inclusive."""

    spark: SparkSession
    folder: str
    first_pull: int | None = None
    last_pull: int | None = None
    table_names: tuple[str, ...] = RAW_TABLE_NAMES

    def pull(self, extract_no: int) -> Extracts:
        """Return a source limited to the given extract."""
        return replace(self, first_pull=extract_no, last_pull=extract_no)

    def through(self, extract_no: int) -> Extracts:
        """Return a source covering all extracts up to and including the given one."""
        return replace(self, first_pull=None, last_pull=extract_no)

    def after(self, extract_no: int) -> Extracts:
        """Return a source limited to the extracts after the given one."""
        return replace(self, first_pull=extract_no + 1, last_pull=None)

    def read(self, name: str) -> DataFrame:
        """Return the table's current rows."""
        if name in CODE_LIST_NAMES:
            return self.delivered(CODE_LISTS.name).where(col("list_name") == name)
        table = TABLES[name]
        df = self.delivered(name)
        if not table.changing:
            return df.select(*table.schema.names)
        if self._is_one_pull():
            # Within one extract, rows with the same key are exact duplicates. Unlike selecting
            # the latest version, distinct() allows predicate pushdown on any column.
            return df.select(*table.schema.names).distinct()
        return get_latest_records(df, table.key, EXTRACT_NO_COLUMN).drop(
            EXTRACT_NO_COLUMN
        )

    def read_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, deduplicating only the candidate ids."""
        table = TABLES[name]
        if not table.changing:
            return super().read_matching(name, keys)
        # A row can have any number of exact duplicates, and only the row index distinguishes them.
        history_df = self.delivered(name).withColumn(
            "_place", col("_metadata.row_index")
        )
        versions_df = filter_by_keys(history_df, keys, spread_by="_place").drop(
            "_place"
        )
        if tuple(keys.columns) == table.key:
            return get_latest_records(versions_df, table.key, EXTRACT_NO_COLUMN).drop(
                EXTRACT_NO_COLUMN
            )
        return semi_join(
            self._current_rows_of(name, versions_df), keys, spread_by=table.key[0]
        )

    def read_where(self, name: str, condition: Column) -> DataFrame:
        """Filter the current rows, deduplicating only ids with at least one matching version."""
        if not TABLES[name].changing:
            return super().read_where(name, condition)
        return self._current_rows_of(name, self.delivered(name).where(condition)).where(
            condition
        )

    def read_in_key_ranges(self, name: str, condition: Column) -> DataFrame:
        """Return the matching rows, range-partitioned and deduplicated in a single shuffle."""
        table = TABLES[name]
        if not table.changing:
            return super().read_in_key_ranges(name, condition)
        history_df = self.delivered(name)
        if self._is_one_pull():
            return (
                history_df.where(condition)
                .drop(EXTRACT_NO_COLUMN)
                .repartitionByRange(*table.key)
                .distinct()
            )
        key_filter = key_ranges(
            history_df.where(condition).select(*table.key)
        ) | isnull(table.key[0])
        versions_df = history_df.where(key_filter).repartitionByRange(*table.key)
        return (
            get_latest_records(versions_df, table.key, EXTRACT_NO_COLUMN)
            .drop(EXTRACT_NO_COLUMN)
            .where(condition)
        )

    def delivered(self, name: str) -> DataFrame:
        """Return the raw extract rows, including all versions and duplicates."""
        df = self.spark.read.schema(get_extract_schema(name)).parquet(self._path(name))
        return self._in_pulls(name, df)

    def stream(self, name: str, files_per_block: int = 1_000) -> DataFrame:
        """Return the raw extract rows as a streaming DataFrame that picks up new files."""
        reader = self.spark.readStream.schema(get_extract_schema(name))
        reader = reader.option("maxFilesPerTrigger", files_per_block)
        # The streaming file source rejects a plain file path; a glob can match a file or a folder.
        df = reader.parquet(f"{self.folder.rstrip('/')}/{{{name}.parquet}}")
        return self._in_pulls(name, df)

    def steward_labels(self) -> DataFrame:
        """Return steward-reviewed accounts. Those sharing a ``person_id`` are the same person."""
        return (
            self.delivered(CUSTOMERS.name)
            .select("customer_id", col(STEWARD_LABEL).alias("person_id"))
            .where(col("person_id").isNotNull())
        )

    def require_declared_schema(self, name: str) -> None:
        """Raise if the files differ from the declared schema; missing columns would read as null."""
        actual_schema = self.spark.read.parquet(self._path(name)).schema
        validate_schema(actual_schema, get_extract_schema(name), self._path(name))

    def _current_rows_of(self, name: str, versions_df: DataFrame) -> DataFrame:
        return self.read_matching(
            name, materialize(versions_df.select(*TABLES[name].key).distinct())
        )

    def _is_one_pull(self) -> bool:
        return self.first_pull is not None and self.first_pull == self.last_pull

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def _in_pulls(self, name: str, df: DataFrame) -> DataFrame:
        if name in FULL_EXTRACT_TABLES:
            return df
        if self.first_pull is not None:
            df = df.where(col(EXTRACT_NO_COLUMN) >= self.first_pull)
        if self.last_pull is not None:
            df = df.where(col(EXTRACT_NO_COLUMN) <= self.last_pull)
        return df
