"""Register stored tables in the Spark catalog for SQL users and the cost-based optimizer."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from tillhouse.storage.merge import compact
from tillhouse.storage.warehouse import Warehouse

# Properties that link a view to its backing table, and that table to the version it exposes.
TABLE_PROPERTY = "tillhouse.table"
VERSION_PROPERTY = "tillhouse.version"


def register(
    warehouse: Warehouse, layer: str, name: str, stats_columns: Sequence[str]
) -> None:
    """Expose the current version as the view ``layer.name``, with statistics on ``stats_columns``.

    The version is fully registered as its own external table before the view is switched to it,
    so readers still see the old data if any step fails. The table is compacted first because the
    catalog tracks folders rather than individual files.
    """
    spark = warehouse.spark
    table = warehouse.table(layer, name)
    snapshot = compact(table)
    locations = table.partition_folders(snapshot)
    database = _get_database_name(warehouse, layer)
    full_name = f"{database}.`{name}_v{snapshot.number}_{uuid4().hex[:8]}`"
    database_path = f"{warehouse.root}/control/catalog/{layer}"

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(database_path)}"
    )
    partition_columns = ", ".join(snapshot.layout.partition_by)
    spark.sql(
        f"CREATE TABLE {full_name} ({snapshot.schema.toDDL()}) USING parquet "
        + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
        + f"LOCATION {_quote_literal(locations.get('', f'{database_path}/{name}'))} "
        + _version_clause(snapshot.number)
    )
    if partition_columns and locations:
        partition_clauses = " ".join(
            f"PARTITION ({_format_partition_spec(partition)}) LOCATION {_quote_literal(location)}"
            for partition, location in locations.items()
        )
        spark.sql(f"ALTER TABLE {full_name} ADD {partition_clauses}")
    spark.sql(
        f"ANALYZE TABLE {full_name} COMPUTE STATISTICS FOR COLUMNS {', '.join(stats_columns)}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.`{name}` "
        f"TBLPROPERTIES ('{TABLE_PROPERTY}' = {_quote_literal(full_name)}) AS SELECT * FROM {full_name}"
    )


def get_registered_table(warehouse: Warehouse, layer: str, name: str) -> str | None:
    """Return the full name of the table backing the view ``layer.name``, or None if unregistered."""
    view = f"{_get_database_name(warehouse, layer)}.`{name}`"
    is_registered = warehouse.spark.catalog.tableExists(view)
    return (
        _get_table_property(warehouse, view, TABLE_PROPERTY) if is_registered else None
    )


def sync_partition_locations(warehouse: Warehouse, layer: str, name: str) -> None:
    """Repoint rewritten partitions if the table is registered. Statistics are not recomputed."""
    spark = warehouse.spark
    table = warehouse.table(layer, name)
    full_name = get_registered_table(warehouse, layer, name)
    if not full_name:
        return
    registered_version = _get_table_property(warehouse, full_name, VERSION_PROPERTY)
    snapshot = compact(table)
    old_locations = table.partition_folders(table.version(int(registered_version)))
    for partition, location in (
        table.partition_folders(snapshot).items() - old_locations.items()
    ):
        spark.sql(
            f"ALTER TABLE {full_name} PARTITION ({_format_partition_spec(partition)}) "
            f"SET LOCATION {_quote_literal(location)}"
        )
    spark.sql(f"ALTER TABLE {full_name} SET {_version_clause(snapshot.number)}")


def _get_table_property(warehouse: Warehouse, full_name: str, key: str) -> str:
    return (
        warehouse.spark.sql(f"SHOW TBLPROPERTIES {full_name} ('{key}')").first().value
    )


def _get_database_name(warehouse: Warehouse, layer: str) -> str:
    return f"`{warehouse.catalog_prefix}{layer}`"


def _version_clause(version: int) -> str:
    return f"TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}')"


def _format_partition_spec(partition: str) -> str:
    pairs = (segment.split("=", 1) for segment in partition.split("/"))
    return ", ".join(
        f"{column} = {_quote_literal(unquote(value))}" for column, value in pairs
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
