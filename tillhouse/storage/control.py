"""Control tables: per-table load state (watermarks) and the run log.

Entries are small JSON records, so saving one needs no Spark job and concurrent table loads never
write to the same file. Both tables are queried as DataFrames.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructType

from tillhouse.functions.dates import utc_now
from tillhouse.functions.measures import total
from tillhouse.operators.picking import get_latest_records
from tillhouse.schema import BIGINT, ID, INT, TEXT, TIMESTAMP, fields, create_literal_df
from tillhouse.storage.files import Folder, Journal

logger = logging.getLogger(__name__)

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
MAX_ERROR_CHARACTERS = 2_000

WATERMARK_SCHEMA = fields(time=TIMESTAMP, ids=ArrayType(ID))
LOAD_STATE_SCHEMA = fields(
    table_name=TEXT,
    watermark_type=TEXT,
    mark=WATERMARK_SCHEMA,
    last_run_at=TIMESTAMP,
    number=INT,
)
RUN_LOG_SCHEMA = fields(
    log_id=TEXT,
    run_id=TEXT,
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    rows_extracted=BIGINT,
    rows_written=BIGINT,
    table_rows=BIGINT,
    mark=WATERMARK_SCHEMA,
    details=MapType(TEXT, DoubleType()),
    error_message=TEXT,
)


@dataclass(frozen=True)
class HighWaterMark:
    """A load watermark: the update timestamp, if the table has one, followed by the key values."""

    time: datetime | None
    ids: tuple[int, ...]


class LoadState:
    """Tracks each raw table's load strategy, watermark and last run time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def seed(
        self,
        table_name: str,
        watermark_type: str,
        initial_watermark: HighWaterMark | None,
    ) -> HighWaterMark | None:
        """Initialize the table's load state if it has none, and return its saved watermark."""
        record = self._journal(table_name).read()
        if record is None:
            self.save(table_name, watermark_type, initial_watermark, last_run_at=None)
            return initial_watermark
        watermark = record["mark"]
        return watermark and HighWaterMark(
            watermark["time"] and datetime.fromisoformat(watermark["time"]),
            tuple(watermark["ids"]),
        )

    def save(
        self,
        table_name: str,
        watermark_type: str,
        watermark: HighWaterMark | None,
        last_run_at: datetime | None,
    ) -> None:
        self._journal(table_name).write(
            {
                "table_name": table_name,
                "watermark_type": watermark_type,
                "mark": watermark and asdict(watermark),
                "last_run_at": last_run_at,
            }
        )

    def read(self) -> DataFrame:
        """Return the latest load state for each table."""
        records_df = _read_json_records(
            Folder(self.spark, self.path), "*/*.json", LOAD_STATE_SCHEMA
        )
        return get_latest_records(records_df, ["table_name"], "number").drop("number")

    def _journal(self, table_name: str) -> Journal:
        return Journal(self.spark, f"{self.path}/{table_name}")


@dataclass
class TableRun:
    """The run log entry for one table. The job populates the metrics as it runs."""

    run_id: str
    layer: str
    table_name: str
    log_id: str = field(default_factory=lambda: uuid4().hex)
    status: str = RUNNING
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    rows_extracted: int | None = None
    rows_written: int = 0
    table_rows: int | None = None
    mark: HighWaterMark | None = None
    details: dict[str, float | None] = field(default_factory=dict)
    error_message: str | None = None

    def describe(self) -> str:
        metrics = {"rows_written": self.rows_written, **self.details}
        metrics_text = ", ".join(f"{name}={value}" for name, value in metrics.items())
        return f"{self.run_id} {self.layer}.{self.table_name} {self.status}: {metrics_text}"


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @contextmanager
    def run(self, layer: str, table_name: str, run_id: str) -> Iterator[TableRun]:
        """Log RUNNING on entry, then SUCCESS or FAILED (with the error message) on exit."""
        entry = TableRun(run_id, layer, table_name)
        self._folder.write_record(f"{entry.log_id}-started.json", asdict(entry))
        try:
            yield entry
            entry.status = SUCCESS
        except BaseException as error:
            entry.status = FAILED
            entry.error_message = f"{type(error).__name__}: {error}"[
                :MAX_ERROR_CHARACTERS
            ]
            raise
        finally:
            entry.finished_at = utc_now()
            self._folder.write_record(f"{entry.log_id}-finished.json", asdict(entry))
            logger.info("%s", entry.describe())

    def read(self) -> DataFrame:
        """Return one row per run and table. A killed process leaves its entry as RUNNING."""
        records_df = _read_json_records(self._folder, "*.json", RUN_LOG_SCHEMA)
        return get_latest_records(records_df, ["log_id"], "finished_at")

    def summary(self) -> DataFrame:
        """Return the number of table runs and total rows written per run, layer and status."""
        return (
            self.read()
            .groupBy("run_id", "layer", "status")
            .agg(count("*").alias("runs"), total("rows_written").alias("rows_written"))
        )


def _read_json_records(folder: Folder, pattern: str, schema: StructType) -> DataFrame:
    if folder.last_name(pattern) is None:
        return create_literal_df(folder.spark, schema, [])
    reader = folder.spark.read.schema(schema)
    return reader.json(folder.path, recursiveFileLookup=True, mode="FAILFAST")
