"""Small synthetic test corpora and helpers for reading the sample tables without Spark."""

from __future__ import annotations

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key score size shard slot fingerprint draw repeats repeat source_key target ids n_tokens"
    " n_chars length block end n_turns offset group _range _argument_0 a.b"
).split()


def generate_text(rng: Random, num_words: int) -> str:
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text(Random(0), 250_000)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "two Words"),
    (
        6,
        "ÄÖ É\u00a0no break 🙂 汉字 e\u0301 \x00 \x1f it's 12,345 <|endoftext|>  \n\n end ",
    ),
    (7, "the same row twice over"),
    (7, "the same row twice over"),
    (8, "one id with this text"),
    (8, "and with quite another one"),
    (None, "a row without any id"),
    (-9, "the same row twice over"),
    (10, LONG_TEXT),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashes(rows: DataFrame) -> DataFrame:
    """Add map columns (neither hashable nor sortable) whose names conflict with internal ones."""
    map_col = create_map(lit("extra"), lit(1))
    return rows.select(
        "*",
        *(map_col.alias(n) for n in CONFLICTING_COLUMN_NAMES if n not in rows.columns),
    )


def read_sample_rows(sf_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{sf_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def query_duckdb(sql: str, **tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return sort_rows(connection.sql(sql).fetchall())


def sort_rows(records) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.helpers.rows``."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
