"""Lineage columns that record each bronze row's ingestion time, source system and run id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.dates import utc_now, timestamp_ntz_literal
from tillhouse.schema import TEXT, TIMESTAMP, fields
from tillhouse.storage.table import Snapshot, Table

SOURCE_SYSTEM = "mysql"
LINEAGE_FIELDS = fields(_ingested_at=TIMESTAMP, _source_system=TEXT, _batch_id=TEXT)
# Tables fed by a CDC stream also store a row version. Batch loads leave it null.
VERSION = "_version"


def with_lineage(df: DataFrame, run_id: str) -> DataFrame:
    return df.withColumns(
        {
            "_ingested_at": timestamp_ntz_literal(utc_now()),
            "_source_system": lit(SOURCE_SYSTEM),
            "_batch_id": lit(run_id),
        }
    )


def add_lineage_columns(table: Table) -> Snapshot:
    """Add lineage columns to a legacy table. This is idempotent and rewrites no data files.

    Existing rows default to the migration time, ``SOURCE_SYSTEM`` and a null batch id.
    """
    defaults = {
        "_ingested_at": f"TIMESTAMP_NTZ '{utc_now()}'",
        "_source_system": f"'{SOURCE_SYSTEM}'",
    }
    return table.add_columns(LINEAGE_FIELDS, defaults)
