"""A versioned Parquet table with atomic commits.

Spark writes every change to a new folder under ``data/``. The change is committed only once a log
entry under ``versions/`` lists its files. Readers therefore see a consistent snapshot, a failed
job leaves the table unchanged, and earlier versions stay readable. Concurrent writers are not
supported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, expr, substring_index
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.dates import utc_now
from tillhouse.schema import BIGINT, TEXT, fields, create_literal_df, validate_schema
from tillhouse.storage.files import Folder, Journal

# Named like a partition, so that Spark reads the files of several writes as one table.
WRITE_PREFIX = "write_id=w"
# Incremental commits log only added and dropped files. Periodic checkpoints list every file.
VERSION_CHECKPOINT_INTERVAL = 32
# Parquet v2 delta-encodes increasing ids and timestamps.
HIGH_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# A row position packs the row index into this many low bits and the file number into the rest.
ROW_INDEX_BITS = 36


class TableNotFoundError(LookupError):
    """The table or the requested version does not exist."""


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order. A leading '-' in ``sort_by`` means descending.

    Rows are range-partitioned across tasks on the full sort order, so ending it with a unique
    column lets even a skewed month or value be written in parallel.
    """

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        return [
            desc(name[1:]) if name.startswith("-") else asc(name)
            for name in self.partition_by + self.sort_by
        ]

    def arrange(self, rows: DataFrame, shuffle: bool) -> DataFrame:
        """Sort the rows globally if ``shuffle`` is set, otherwise within each partition."""
        sort_columns = self.order()
        if not sort_columns:
            return rows
        return (
            rows.orderBy(*sort_columns)
            if shuffle
            else rows.sortWithinPartitions(*sort_columns)
        )


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class Snapshot:
    """A set of Parquet files: a committed table version, or staged data if ``number`` is 0.

    ``files`` maps each file to its size in bytes, and ``folders`` maps each folder to the number
    of files written to it.
    """

    schema: StructType
    layout: Layout
    files: Mapping[str, int]
    folders: Mapping[str, int]
    rows: int
    number: int = 0
    properties: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, object] = field(default_factory=dict)

    @property
    def size_bytes(self) -> int:
        return sum(self.files.values())

    def partitions(self) -> dict[str, list[str]]:
        """Group files by partition, such as 'month=2025-01-01', or under '' if unpartitioned."""
        partitions = defaultdict(list)
        for name in self.files:
            partitions["/".join(name.split("/")[1:-1])].append(name)
        return dict(partitions)

    def paths(self, files: Collection[str]) -> list[str]:
        """Return paths for ``files``, collapsing complete folders to speed up file listing."""
        file_counts = Counter(map(dirname, files))
        complete = {
            folder
            for folder, count in file_counts.items()
            if count == self.folders[folder]
        }
        return [
            *sorted(complete),
            *(name for name in files if dirname(name) not in complete),
        ]


class Table:
    def __init__(self, spark: SparkSession, path: str, high_compression: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self._file_options = HIGH_COMPRESSION_OPTIONS if high_compression else {}
        self._data = Folder(spark, f"{self.path}/data")
        self._versions = Journal(spark, f"{self.path}/versions")
        # Versions are immutable, so cache the last one opened to avoid parsing and listing again.
        self._snapshot = lru_cache(1)(self._load)
        self._rows = lru_cache(1)(
            lambda version_number: self.scan(self._snapshot(version_number))
        )

    def last_number(self) -> int:
        """Return the current version number, or 0 before the first commit."""
        return self._versions.last_number()

    def current(self) -> Snapshot | None:
        version_number = self.last_number()
        return self._snapshot(version_number) if version_number else None

    def version(self, version_number: int | None = None) -> Snapshot:
        """Return the snapshot of the given version, defaulting to the current one."""
        latest = self.last_number()
        version_number = latest if version_number is None else version_number
        if not 1 <= version_number <= latest:
            raise TableNotFoundError(
                f"{self.path} has no version {version_number or 'yet'}"
            )
        return self._snapshot(version_number)

    def history(self) -> DataFrame:
        self.version()
        schema = (
            "number int, committed_at timestamp_ntz, rows bigint, size_bytes bigint"
        )
        return (
            self.spark.read.schema(schema)
            .json(self._versions.folder.path)
            .orderBy("number")
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a table version. Later commits do not affect the returned DataFrame."""
        return self._rows(self.version(version_number).number)

    def scan(
        self, snapshot: Snapshot, files: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally restricted to the given ``files``."""
        relative_paths = snapshot.paths(snapshot.files if files is None else files)
        paths = [f"{self._data.path}/{name}" for name in relative_paths]
        if not paths:
            return create_literal_df(self.spark, snapshot.schema, [])
        reader = self.spark.read.schema(snapshot.schema).option(
            "basePath", self._data.path
        )
        return reader.parquet(*paths).select(*snapshot.schema.names)

    def rewritten_since(self, earlier: Snapshot) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed since ``earlier`` and of the files added since.

        Files are immutable, so these contain every difference between the two versions.
        """
        current = self.version()
        return (
            self.scan(earlier, earlier.files.keys() - current.files.keys()),
            self.scan(current, current.files.keys() - earlier.files.keys()),
        )

    def files_holding(
        self, snapshot: Snapshot, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> dict[str, int]:
        """Count the rows matching ``filter_rows`` per file, omitting files with no matches."""
        if not snapshot.files:
            return {}
        df = self.scan(snapshot).withColumn("_file", col("_metadata.file_path"))
        return {
            unquote(uri[uri.rindex(WRITE_PREFIX) :]): count
            for uri, count in filter_rows(df).groupBy("_file").count().collect()
        }

    def scan_with_places(
        self, snapshot: Snapshot, file_ids: Mapping[str, int]
    ) -> DataFrame:
        """Read the files in ``file_ids``, adding a unique row position as ``_place``."""
        df = self.scan(snapshot, file_ids)
        suffixes = (uri.rsplit(WRITE_PREFIX, 1)[1] for uri in df.inputFiles())
        offsets = [
            (suffix, file_ids[WRITE_PREFIX + unquote(suffix)] << ROW_INDEX_BITS)
            for suffix in suffixes
        ]
        offsets_df = create_literal_df(
            self.spark, fields(_file=TEXT, _start=BIGINT), offsets
        )
        file_suffix = substring_index("_metadata.file_path", WRITE_PREFIX, -1).alias(
            "_file"
        )
        return (
            df.select("*", file_suffix, col("_metadata.row_index").alias("_index"))
            .join(broadcast(offsets_df), "_file", "left")
            .select(*df.columns, expr("_start + _index AS _place"))
        )

    def stage(
        self,
        rows: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        shuffle: bool = True,
        **metrics: Column,
    ) -> Snapshot:
        """Write rows without committing, collecting the aggregate ``metrics`` during the write."""
        observation = Observation()
        observed_df = layout.arrange(rows, shuffle).observe(
            observation,
            F.count("*").alias("_rows"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        writer = observed_df.write.options(**self._file_options).partitionBy(
            *layout.partition_by
        )
        with self._data.new_subfolder(WRITE_PREFIX) as name:
            writer.parquet(f"{self._data.path}/{name}")
        metric_values = dict(observation.get)
        row_count = metric_values.pop("_rows")
        pattern = f"{name}/{'*/' * len(layout.partition_by)}part-*"
        files = self._data.sizes(pattern) if row_count else {}
        folders = Counter(map(dirname, files))
        return Snapshot(
            _normalize_schema(rows.schema),
            layout,
            files,
            folders,
            row_count,
            metrics=metric_values,
        )

    def replace(self, staged: Snapshot, **properties: object) -> Snapshot:
        """Commit the staged snapshot, replacing the table's contents."""
        version_number = self.last_number() + 1
        return self._commit(
            replace(staged, number=version_number, properties=properties)
        )

    def create(self, schema: StructType, layout: Layout = DEFAULT_LAYOUT) -> Snapshot:
        """Commit an empty first version."""
        return self._commit(
            Snapshot(_normalize_schema(schema), layout, {}, {}, rows=0, number=1)
        )

    def overwrite(
        self, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT, **metrics: Column
    ) -> Snapshot:
        return self.replace(self.stage(rows, layout, **metrics))

    def amend(
        self,
        base: Snapshot | None,
        added: Iterable[Snapshot],
        dropped_files: Collection[str] = (),
        dropped_rows: int = 0,
        **properties: object,
    ) -> Snapshot:
        """Commit added and dropped files on top of ``base``, which must still be current."""
        added, dropped = list(added), set(dropped_files)
        base = base or replace(added[0], files={}, rows=0)
        files = {name: size for name, size in base.files.items() if name not in dropped}
        folders = dict(base.folders)
        for staged in added:
            validate_schema(staged.schema, base.schema, f"rows for {self.path}")
            if staged.layout.partition_by != base.layout.partition_by:
                raise ValueError(
                    f"{self.path} is partitioned by {base.layout.partition_by}"
                )
            files.update(staged.files)
            folders.update(staged.folders)
        return self._commit(
            replace(
                base,
                number=base.number + 1,
                files=files,
                folders={folder: folders[folder] for folder in map(dirname, files)},
                rows=base.rows - dropped_rows + sum(staged.rows for staged in added),
                properties={**base.properties, **properties},
            ),
            base,
        )

    def truncate(self) -> Snapshot:
        """Commit an empty version."""
        return self.replace(replace(self.version(), files={}, rows=0))

    def restore(self, version_number: int) -> Snapshot:
        """Roll back by committing an earlier version again. No data is copied."""
        earlier = self.version(version_number)
        return self.replace(earlier, **earlier.properties)

    def add_columns(self, columns: StructType, defaults: Mapping[str, str]) -> Snapshot:
        """Add missing columns to the schema without rewriting data files.

        Existing rows take the column's SQL literal from ``defaults``, or null if there is none.
        """
        base = self.version()
        new_fields = [
            StructField(
                column.name,
                column.dataType,
                metadata=_build_default_metadata(column.name, defaults),
            )
            for column in columns
            if column.name not in base.schema.names
        ]
        if not new_fields:
            return base
        evolved_schema = StructType([*base.schema, *new_fields])
        return self._commit(
            replace(base, number=base.number + 1, schema=evolved_schema)
        )

    def obsolete_files(self, keep: int) -> list[str]:
        """List files referenced only by versions before the last ``keep``. Nothing is deleted."""
        if keep < 1:
            raise ValueError("the current version has to be kept")
        expired = set()
        retained = set()
        latest = self.last_number()
        for version_number in range(1, latest + 1):
            (retained if version_number > latest - keep else expired).update(
                self._snapshot(version_number).files
            )
        return [f"{self._data.path}/{name}" for name in sorted(expired - retained)]

    def partition_folders(self, snapshot: Snapshot) -> dict[str, str]:
        """Map each partition that consists of exactly one complete folder to that folder's path."""
        paths = {
            name: snapshot.paths(files) for name, files in snapshot.partitions().items()
        }
        return {
            partition: f"{self._data.path}/{first}"
            for partition, (first, *others) in paths.items()
            if first in snapshot.folders and not others
        }

    def _commit(self, snapshot: Snapshot, base: Snapshot | None = None) -> Snapshot:
        record = {
            "committed_at": utc_now().isoformat(),
            "rows": snapshot.rows,
            "size_bytes": snapshot.size_bytes,
            "schema": snapshot.schema.jsonValue(),
            "layout": vars(snapshot.layout),
            "properties": snapshot.properties,
            "folders": snapshot.folders,
            "files": snapshot.files,
        }
        if base and base.number % VERSION_CHECKPOINT_INTERVAL:
            record["folders"] = dict(snapshot.folders.items() - base.folders.items())
            record["files"] = dict(sorted(snapshot.files.items() - base.files.items()))
            record["dropped_files"] = sorted(base.files.keys() - snapshot.files.keys())
        self._versions.write(record, snapshot.number)
        return snapshot

    def _load(self, version_number: int) -> Snapshot:
        record = self._versions.read(version_number)
        files = record["files"]
        folders = record["folders"]
        if "dropped_files" in record:
            base = self._snapshot(version_number - 1)
            dropped = set(record["dropped_files"])
            files = {
                name: size for name, size in base.files.items() if name not in dropped
            } | files
            folders = {**base.folders, **folders}
        schema = StructType.fromJson(record["schema"])
        layout = Layout(
            **{name: tuple(columns) for name, columns in record["layout"].items()}
        )
        row_count = record["rows"]
        properties = record["properties"]
        return Snapshot(
            schema, layout, files, folders, row_count, version_number, properties
        )


def _normalize_schema(schema: StructType) -> StructType:
    return StructType([StructField(column.name, column.dataType) for column in schema])


def _build_default_metadata(name: str, defaults: Mapping[str, str]) -> dict[str, str]:
    """Build the default-value metadata that Spark uses for Parquet files missing the column."""
    return {"EXISTS_DEFAULT": defaults[name]} if name in defaults else {}
