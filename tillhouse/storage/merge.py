"""Copy-on-write table operations: appends, upserts, updates and compaction.

Only files containing affected rows are rewritten; the rest carry over to the next version
unchanged. Upserted tables are sorted by key and ids increase over time, so a load usually
rewrites only a few recent files. Each function commits at most one version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from tillhouse.operators.masks import build_page_masks, page_start, split_by_masks
from tillhouse.operators.ranges import key_ranges
from tillhouse.operators.sizing import is_broadcastable, is_small_input
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import ROW_INDEX_BITS, Snapshot, Table

SMALL_FILE_BYTES = 16 * 1024 * 1024
# Sorted writes leave a few small files at range partition boundaries that are not worth compacting.
MAX_SMALL_FILES = 3
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Rewrite files in batches with about 16 MB of bitmasks each, regardless of table size.
MASKS_PER_BATCH = 32_768

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RewritePlan:
    """The ``files`` of a snapshot that need rewriting, with the count of outdated rows in each.

    ``outdated`` and ``kept`` are the rows to drop and retain from those files, split into batches
    to be read one at a time.
    """

    base: Snapshot | None
    files: Mapping[str, int] = field(default_factory=dict)
    outdated: Sequence[DataFrame] = ()
    kept: Sequence[DataFrame] = ()


def append(table: Table, staged: Snapshot, **properties: object) -> Snapshot:
    return table.amend(table.current(), [staged], **properties)


def insert_missing(
    table: Table, staged: Snapshot, key: Sequence[str], within: Column | None = None
) -> int:
    """Insert the staged rows whose key is not in the table, and return the inserted row count.

    ``within`` is a predicate that every staged key must satisfy. It lets Parquet skip files that
    cannot contain a conflicting key, and is derived from the staged keys if omitted.
    """
    base = table.current()
    if base and base.files and staged.files:
        within = (
            key_ranges(table.scan(staged).select(*key)) if within is None else within
        )
        candidate_keys = table.scan(base).where(within).select(*key)
        existing_keys = candidate_keys.join(table.scan(staged), list(key), "left_semi")
        if not (candidate_keys.isEmpty() or existing_keys.isEmpty()):
            new_df = table.scan(staged).join(existing_keys, list(key), "left_anti")
            staged = table.stage(new_df, staged.layout)
    if staged.files or not base:
        table.amend(base, [staged])
    return staged.rows


def upsert(table: Table, staged: Snapshot, key: Sequence[str]) -> Snapshot:
    """Insert the staged rows, replacing rows with the same key. Staged keys must be unique."""
    if not staged.files:
        return table.current() or append(table, staged)
    return upsert_by_keys(table, staged, table.scan(staged).select(*key))


def upsert_by_keys(table: Table, staged: Snapshot, keys: DataFrame) -> Snapshot:
    """Replace the existing rows that match ``keys`` with the staged rows."""
    return apply_rewrite(table, staged, plan_rewrite_by_keys(table, keys))


def replace_where(table: Table, staged: Snapshot, condition: Column) -> Snapshot:
    """Replace the existing rows that match ``condition`` with the staged rows."""
    plan = _plan_rewrite(
        table,
        outdated=lambda df: df.where(condition),
        kept=lambda df: df.where(~condition.eqNullSafe(True)),
    )
    return apply_rewrite(table, staged, plan)


def plan_rewrite_by_keys(table: Table, keys: DataFrame) -> RewritePlan:
    """Plan a rewrite that drops the rows matching ``keys``, without shuffling full rows.

    If ``keys`` is too large to broadcast, it is joined only to the stored keys and their row
    positions. The rows are then split using bitmasks with one bit per position.
    """
    if not (is_broadcastable(keys) and is_small_input(keys)):
        return _plan_rewrite_by_positions(table, keys)
    return _plan_rewrite(
        table,
        outdated=lambda df: df.where(key_ranges(keys)).join(
            keys, keys.columns, "left_semi"
        ),
        kept=lambda df: df.join(keys, keys.columns, "left_anti"),
    )


def apply_rewrite(table: Table, staged: Snapshot, plan: RewritePlan) -> Snapshot:
    """Rewrite the plan's files without their outdated rows, and add the staged rows."""
    base = plan.base
    dropped_rows = sum(plan.files.values())
    if not plan.files or dropped_rows == base.rows:
        return table.amend(base, [staged], plan.files, dropped_rows)
    rewritten_batches = [
        table.stage(df.select(*base.schema.names), base.layout, shuffle=False)
        for df in plan.kept
    ]
    dropped_rows += sum(batch.rows for batch in rewritten_batches)
    return table.amend(base, [*rewritten_batches, staged], plan.files, dropped_rows)


def update(table: Table, condition: Column, values: Mapping[str, Column]) -> int:
    """Set columns on the rows that match ``condition``, and return the updated row count."""
    base = table.version()
    affected_files = table.files_holding(base, lambda df: df.where(condition))
    if affected_files:
        assignments = {
            name: when(condition, value.cast(base.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in values.items()
        }
        updated_df = table.scan(base, affected_files).withColumns(assignments)
        staged = table.stage(updated_df, base.layout, shuffle=False)
        table.amend(base, [staged], affected_files, staged.rows)
    return sum(affected_files.values())


def compact(table: Table) -> Snapshot:
    """Rewrite every partition that spans multiple writes or has too many small files."""
    base = table.version()
    single_folder_partitions = table.partition_folders(base)
    files_to_compact = []
    for partition, file_names in base.partitions().items():
        small_file_count = sum(
            base.files[name] < SMALL_FILE_BYTES for name in file_names
        )
        if (
            small_file_count > MAX_SMALL_FILES
            or partition not in single_folder_partitions
        ):
            files_to_compact.extend(file_names)
    if not files_to_compact:
        return base
    df = table.scan(base, files_to_compact)
    sort_order = base.layout.order()
    num_partitions = ceil(
        sum(map(base.files.get, files_to_compact)) / TARGET_FILE_BYTES
    )
    repartitioned_df = (
        df.repartitionByRange(num_partitions, *sort_order)
        if sort_order
        else df.coalesce(num_partitions)
    )
    staged = table.stage(repartitioned_df, base.layout, shuffle=False)
    return table.amend(base, [staged], files_to_compact, staged.rows)


def _plan_rewrite(table: Table, outdated: RowFilter, kept: RowFilter) -> RewritePlan:
    base = table.current()
    affected_files = table.files_holding(base, outdated) if base else {}
    if not affected_files:
        return RewritePlan(base)
    df = table.scan(base, affected_files)
    return RewritePlan(base, affected_files, [outdated(df)], [kept(df)])


def _plan_rewrite_by_positions(table: Table, keys: DataFrame) -> RewritePlan:
    base = table.current()
    if not (base and base.files):
        return RewritePlan(base)
    file_names = list(base.files)
    file_ids = {name: file_id for file_id, name in enumerate(file_names)}
    candidates_df = table.scan_with_places(base, file_ids).where(key_ranges(keys))
    # Avoid a semi join: Spark would push it down to the scan and shuffle the file path on every row.
    masks_df = build_page_masks(
        candidates_df.join(keys.distinct().hint("merge"), keys.columns), "_place"
    )
    masks_df = materialize(
        masks_df.withColumn("file", shiftright(page_start(), ROW_INDEX_BITS))
    )
    file_stats = sorted(
        masks_df.groupBy("file").agg(F.sum("_count"), count("*")).collect()
    )

    def split_batch(batch: list[int]) -> tuple[DataFrame, DataFrame]:
        df = table.scan_with_places(
            base, {file_names[file_id]: file_id for file_id in batch}
        )
        batch_masks_df = masks_df.where(col("file").between(batch[0], batch[-1]))
        return split_by_masks(df, "_place", batch_masks_df)

    batches = map(
        split_batch,
        _batch_files({file_id: mask_count for file_id, _, mask_count in file_stats}),
    )
    return RewritePlan(
        base,
        {file_names[file_id]: row_count for file_id, row_count, _ in file_stats},
        *zip(*batches),
    )


def _batch_files(masks_per_file: Mapping[int, int]) -> Iterator[list[int]]:
    batch, masks_in_batch = [], 0
    for file_id, mask_count in masks_per_file.items():
        if batch and masks_in_batch + mask_count > MASKS_PER_BATCH:
            yield batch
            batch, masks_in_batch = [], 0
        batch.append(file_id)
        masks_in_batch += mask_count
    if batch:
        yield batch
