"""Strict mode: fail the run when a quality check reports mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tillhouse.storage.warehouse import QUALITY, Warehouse, add_audit_columns

MAX_MISMATCHES_IN_MESSAGE = 50


class CheckFailedError(RuntimeError):
    """Raised when a strict check fails. ``mismatches`` holds all of the mismatched rows."""

    def __init__(self, name: str, mismatches_df: DataFrame, count: int, path: str):
        sample_rows = mismatches_df.select(to_json(struct("*"))).take(
            MAX_MISMATCHES_IN_MESSAGE
        )
        header = f"{name} found {count} mismatches, all listed in {path}"
        super().__init__(
            "\n".join([header, *(row_json for (row_json,) in sample_rows)])
        )
        self.mismatches = mismatches_df


def enforce_check(
    warehouse: Warehouse, name: str, report_df: DataFrame, run_id: str
) -> None:
    """Write a report's mismatches to a quality table, then raise if there are any.

    A report must either have an ``ok`` column or contain only mismatches.
    """
    with warehouse.log.run(QUALITY, name, run_id) as run:
        mismatches_df = (
            report_df.where("ok IS NOT TRUE")
            if "ok" in report_df.columns
            else report_df
        )
        table = warehouse.table(QUALITY, name)
        run.rows_written = run.table_rows = table.overwrite(
            add_audit_columns(mismatches_df, run_id)
        ).rows
        if run.table_rows:
            raise CheckFailedError(
                name, warehouse.read(QUALITY, name), run.table_rows, table.path
            )
