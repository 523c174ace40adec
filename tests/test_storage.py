from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.helpers import explain_plan, rows, find_shuffles, values
from tillhouse.schema import TEXT, SchemaMismatchError, fields
from tillhouse.storage import merge
from tillhouse.storage.csv import CsvExport
from tillhouse.storage.files import ConcurrentWriteError
from tillhouse.storage.scratch import materialize, get_shared_folder
from tillhouse.storage.table import Layout, TableNotFoundError, Table

ID_SORTED_LAYOUT = Layout(sort_by=("id",))


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "things")


@pytest.fixture
def things(spark):
    def make_df(start: int, stop: int, label: str | None = "old", num_files: int = 1):
        return spark.range(start, stop, 1, num_files).withColumn(
            "label", lit(label).cast("string")
        )

    return make_df


def with_failing_row(df):
    return df.withColumn("id", expr("if(id = 7, raise_error('broken row'), id)"))


def test_reading_missing_table_raises(table):
    with pytest.raises(TableNotFoundError):
        table.read()


def test_failed_write_preserves_existing_rows_and_leaves_no_orphan_files(table, things):
    table.overwrite(things(0, 3))
    with pytest.raises(PySparkException, match="broken row"):
        table.overwrite(with_failing_row(things(0, 10, "new")))
    assert rows(table.read()) == [(0, "old"), (1, "old"), (2, "old")]
    assert len(list(Path(table.path, "data").iterdir())) == 1


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(table, things):
    table.overwrite(things(0, 3))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.where("id > 0"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == (
        [0, 1, 2],
        [1, 2],
    )


def test_restore_republishes_earlier_version(table, things):
    table.overwrite(things(0, 3))
    table.truncate()
    assert table.read().isEmpty()
    table.restore(1)
    assert values(table.read(), "id") == [0, 1, 2]
    assert rows(table.history(), "number", "rows") == [(1, 3), (2, 0), (3, 3)]


def test_files_are_obsolete_only_if_unreferenced_by_retained_versions(table, things):
    table.overwrite(things(0, 1))
    [second_file] = table.overwrite(things(1, 2)).files
    table.restore(1)
    assert table.obsolete_files(keep=2) == []
    assert table.obsolete_files(keep=1) == [f"{table.path}/data/{second_file}"]


def test_commit_based_on_stale_version_is_rejected(table, things):
    base_version = table.overwrite(things(0, 1))
    table.amend(base_version, [table.stage(things(1, 2))])
    with pytest.raises(ConcurrentWriteError):
        table.amend(base_version, [table.stage(things(2, 3))])
    assert values(table.read(), "id") == [0, 1]


def test_append_rejects_schema_mismatch(table, things):
    table.overwrite(things(0, 1))
    with pytest.raises(SchemaMismatchError, match="label is missing"):
        merge.append(table, table.stage(things(1, 2).drop("label")))


def test_added_column_defaults_apply_only_to_existing_rows(table, things):
    initial_version = table.overwrite(things(0, 1).drop("label"))
    evolved_version = table.add_columns(fields(label=TEXT), {"label": "'default'"})
    assert evolved_version.files == initial_version.files
    assert (
        table.add_columns(fields(label=TEXT), {"label": "'other'"}).number
        == evolved_version.number
    )
    merge.append(table, table.stage(things(1, 2, label=None)))
    assert rows(table.read()) == [(0, "default"), (1, None)]
    assert values(table.read().where("label = 'default'"), "id") == [0]


def test_upsert_rewrites_only_files_with_matching_keys(table, things):
    before = table.replace(
        table.stage(things(0, 40, num_files=4), ID_SORTED_LAYOUT, shuffle=False)
    )
    after = merge.upsert(
        table, table.stage(things(38, 42, label=None), ID_SORTED_LAYOUT), ["id"]
    )
    assert rows(table.read()) == [(i, "old" if i < 38 else None) for i in range(42)]
    assert after.rows == 42
    assert len(before.files.keys() & after.files.keys()) == 3


def test_insert_missing_skips_existing_keys_and_counts_only_new_rows(table, things):
    table.overwrite(things(0, 2))
    assert merge.insert_missing(table, table.stage(things(1, 3, "new")), ["id"]) == 1
    assert rows(table.read()) == [(0, "old"), (1, "old"), (2, "new")]


def test_replace_where_keeps_rows_when_predicate_is_null(table, things):
    table.overwrite(things(0, 1).union(things(1, 2, label=None)).coalesce(1))
    merge.replace_where(table, table.stage(things(5, 6, "new")), col("label") == "old")
    assert rows(table.read()) == [(1, None), (5, "new")]


def test_compaction_merges_small_files_and_is_idempotent(table, things):
    table.overwrite(things(0, 40, num_files=8))
    compacted_version = merge.compact(table)
    assert (len(compacted_version.files), values(table.read(), "id")) == (
        1,
        list(range(40)),
    )
    assert merge.compact(table).number == compacted_version.number


def test_filter_on_partition_column_prunes_partitions(table, things):
    table.overwrite(things(0, 6).withColumn("part", col("id") % 3), Layout(("part",)))
    partition_df = table.read().where("part = 1")
    assert values(partition_df, "id") == [1, 4]
    assert "PartitionFilters: [isnotnull(part" in explain_plan(partition_df)


def test_materialize_writes_to_shared_folder(spark, things):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(things(0, 3)).inputFiles()
    )


def test_run_log_tracks_status_and_truncates_error_message(warehouse):
    with pytest.raises(ValueError), warehouse.log.run("gold", "things", "r1"):
        assert rows(warehouse.log.read(), "status", "finished_at") == [
            ("RUNNING", None)
        ]
        raise ValueError("x" * 5_000)
    [entry] = warehouse.log.read().collect()
    assert (entry.status, len(entry.error_message)) == ("FAILED", 2_000)
    assert entry.started_at <= entry.finished_at


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Generate every three-token combination of characters and values special to CSV parsers.
    tokens = (
        "",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "NULL",
        "007",
        "é😀",
        "\ufeff",
        "\0",
    )
    texts = [None, *map("".join, product(tokens, repeat=3))]
    typed_values = (
        datetime(2017, 10, 15, 0, 30, 0, 1),
        date(2020, 2, 29),
        Decimal("-0.05"),
    )
    input_rows = [(text, *typed_values, text) for text in texts]
    schema = (
        "head string, time timestamp_ntz, day date, amount decimal(12,2), tail string"
    )
    export = CsvExport(spark, str(tmp_path))
    export.write(spark.createDataFrame(input_rows, schema))
    assert set(rows(export.read())) ^ set(input_rows) == set()
    assert export.read().count() == len(input_rows)


def test_export_replaces_previous_export_only_on_success(spark, tmp_path, things):
    export = CsvExport(spark, str(tmp_path))
    export.write(things(0, 5, num_files=3))
    [file] = Path(export.write(things(5, 6, "new"))).glob("*.csv")
    with pytest.raises(PySparkException, match="broken row"):
        export.write(with_failing_row(things(0, 10)))
    assert file.read_text() == "id,label\n5,new\n"
    assert rows(export.read()) == [(5, "new")]
    raw_csv_df = spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
    assert file.parent == tmp_path / "current" and rows(raw_csv_df) == [("5", "new")]


def test_incremental_commit_records_only_changed_files(spark, table, things):
    table.replace(
        table.stage(things(0, 40, num_files=20), ID_SORTED_LAYOUT, shuffle=False)
    )
    merge.upsert(table, table.stage(things(39, 41, "new"), ID_SORTED_LAYOUT), ["id"])
    merge.append(table, table.stage(things(41, 42, "new"), ID_SORTED_LAYOUT))
    first_size, *later_sizes = (
        path.stat().st_size for path in sorted(Path(table.path).glob("*/0*.json"))
    )
    assert max(later_sizes) < first_size / 2
    reopened_table = Table(spark, table.path)
    assert rows(reopened_table.read()) == [
        (i, "old" if i < 39 else "new") for i in range(42)
    ]


def test_small_table_files_have_disjoint_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(session, str(tmp_path))
    table.overwrite(session.range(400).repartition(4), ID_SORTED_LAYOUT)
    key_ranges_df = (
        table.read()
        .groupBy("_metadata.file_name")
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert all(
        max_id - min_id + 1 == count < 400
        for _, min_id, max_id, count in key_ranges_df.collect()
    )


def test_large_upsert_shuffles_only_key_columns(
    large_scale_spark, tmp_path, written_plans
):
    table = Table(large_scale_spark, str(tmp_path))
    existing_df = large_scale_spark.range(0, 20_000, 1, 2).selectExpr(
        "nullif(id, 0) id", "id load"
    )
    table.replace(table.stage(existing_df, ID_SORTED_LAYOUT, shuffle=False))
    staged = table.stage(
        large_scale_spark.range(0, 20_000, 7).withColumn("load", -col("id"))
    )
    written_plans.clear()
    assert merge.upsert(table, staged, ["id"]).rows == 20_001
    assert rows(table.read()) == [
        (None, 0),
        *((n, n if n % 7 else -n) for n in range(20_000)),
    ]
    assert find_shuffles(written_plans, "id") and not find_shuffles(
        written_plans, "load"
    )


def test_batched_rewrite_handles_special_characters_in_paths(
    large_scale_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MASKS_PER_BATCH", 2)
    table = Table(large_scale_spark, str(tmp_path / "a table"))
    kind_expr = "if(id % 2 = 0, 'a b', 'é+%') AS kind"
    existing_df = large_scale_spark.range(0, 12, 1, 2).selectExpr("id", kind_expr)
    layout = Layout(partition_by=("kind",))
    before = table.replace(table.stage(existing_df, layout, shuffle=False))
    keys_df = large_scale_spark.sql(
        "SELECT explode(array(0L, 0L, 1L, 6L, 99L, NULL)) AS id"
    )
    rewrite_plan = merge.plan_rewrite_by_keys(table, keys_df)
    assert [values(batch_df, "id") for batch_df in rewrite_plan.outdated] == [
        [0, 6],
        [1],
    ]
    after = merge.apply_rewrite(
        table, table.stage(existing_df.where("id = 0"), layout), rewrite_plan
    )
    assert rows(table.read()) == rows(existing_df.where("id NOT IN (1, 6)"))
    assert after.rows == 10 and len(before.files.keys() & after.files.keys()) == 1


def test_line_item_facts_compress_better_than_other_tables(warehouse, table, things):
    fact_table = warehouse.table("silver", "fact_cart_items")
    fact_version, default_version = (
        target.overwrite(things(0, 50_000)) for target in (fact_table, table)
    )
    assert fact_version.size_bytes < default_version.size_bytes / 2
    assert rows(fact_table.read()) == rows(table.read())
