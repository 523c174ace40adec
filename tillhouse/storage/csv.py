"""CSV exports for external tools: UTF-8, a header row, doubled quotes, and ISO dates and times.

Null is an empty field and the empty string is ``""``, as in most databases' bulk loaders.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage.files import Folder
from tillhouse.storage.table import TableNotFoundError

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters from values that contain quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable across tasks, so limit the file size.
MAX_ROWS_PER_FILE = 2_000_000
CURRENT, SCHEMA = "current", "_schema.json"


class CsvExport:
    """A CSV export for external tools. The ``current`` subfolder holds only the latest export.

    Each export is written to a hidden staging folder and renamed into place. The previous export
    is kept as a hidden backup. Between the two renames the folder is missing, and readers should
    retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)

    def write(self, rows: DataFrame) -> str:
        """Replace the previous export in full and return the output path."""
        root = self._root
        backup_dir = f"_earlier-{uuid4().hex}"
        writer = rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
        with root.new_subfolder("_draft-") as staging_dir:
            writer.csv(f"{root.path}/{staging_dir}")
            root.write_record(f"{staging_dir}/{SCHEMA}", rows.schema.jsonValue())
            if root.holds(CURRENT):
                root.rename(CURRENT, backup_dir)
            try:
                root.rename(staging_dir, CURRENT)
            finally:
                if root.holds(backup_dir) and not root.holds(CURRENT):
                    root.rename(backup_dir, CURRENT)
        return f"{root.path}/{CURRENT}"

    def read(self) -> DataFrame:
        """Read the current export with its saved schema, failing on malformed rows."""
        if not self._root.holds(CURRENT):
            raise TableNotFoundError(f"nothing has been exported to {self._root.path}")
        schema = StructType.fromJson(self._root.read_record(f"{CURRENT}/{SCHEMA}"))
        reader = self.spark.read.schema(schema).options(**CSV_OPTIONS)
        # Spark reads an empty field as nullValue, then converts any value equal to nullValue to
        # null. With the default, quoted empty strings would become null too.
        return reader.csv(
            f"{self._root.path}/{CURRENT}",
            nullValue=uuid4().hex,
            multiLine=True,
            mode="FAILFAST",
        )
