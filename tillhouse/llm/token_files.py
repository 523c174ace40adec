"""Read and write a corpus's token ids as one stream of independent rANS-compressed blocks.

A dataset is a directory of three Parquet tables, so it works on any storage Spark supports:

``frequencies``
    The frequency of each token id, shared by all blocks.
``blocks``
    One row per block of whole documents: their ids and lengths, the block's offset within its
    segment, the codec's ``checkpoint`` and ``payload``, and a ``crc32`` of the token ids.
``segments``
    The stream offset of each segment (the output of one task). It is written last as a commit
    marker, so a directory without it is incomplete and can't be read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from tillhouse.llm.rans import SCALE_BITS, RansCodec, quantise_frequencies
from tillhouse.llm.tasks import SLICE_BYTES, cache_per_worker, slice_batch
from tillhouse.llm.token_ids import pack_token_ids
from tillhouse.operators.ordering import long_array
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.schema import BIGINT, INT, fields, create_literal_df
from tillhouse.storage.scratch import materialize

BLOCK_IDS = 1 << 20
FREQUENCIES_SCHEMA = fields(id=BIGINT, frequency=BIGINT)
SEGMENTS_SCHEMA = fields(segment=INT, start=BIGINT, n_tokens=BIGINT)
BLOCKS_SCHEMA = fields(
    segment=INT,
    start=BIGINT,
    n_tokens=BIGINT,
    doc_ids=ArrayType(BIGINT),
    lengths=ArrayType(BIGINT),
    checkpoint=BinaryType(),
    payload=BinaryType(),
    crc32=BIGINT,
)


def write_token_files(tokens: DataFrame, path: str, block_ids: int = BLOCK_IDS) -> None:
    """Write ``doc_id``, ``n_tokens`` and ``ids`` to a new directory in ascending ``doc_id`` order.

    Token ids must be below 2**20, given as an array or as packed fixed-width little-endian
    integers. A block is flushed once it reaches ``block_ids`` tokens. Documents are never split,
    so a long document produces an oversized block.

    A row with null ``ids`` is written as an empty document. A null ``doc_id`` sorts first, ties
    are broken by a hash of ``ids``, and duplicate rows are preserved. Other columns are ignored,
    and empty input produces a readable, empty dataset. Existing data is never overwritten.
    """
    spark = tokens.sparkSession
    tie_breakers = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    tokens = tokens.select("doc_id", "n_tokens", "ids").withColumns(tie_breakers)
    tokens = materialize(tokens, compression="zstd")

    frequencies = quantise_frequencies(_count_token_ids(tokens))
    table = pa.table(
        [np.flatnonzero(frequencies), frequencies[frequencies > 0]],
        FREQUENCIES_SCHEMA.names,
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")
    get_codec = cache_per_worker(spark, RansCodec, frequencies)
    schema = to_arrow_schema(BLOCKS_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for documents in _iter_blocks(
            _iter_documents(batches, "segment", "doc_id"), block_ids
        ):
            segments, doc_ids, sequences = zip(*documents)
            ids = np.concatenate(sequences, dtype="<u4")
            block = (segments[0], offset, len(ids), doc_ids, list(map(len, sequences)))
            block += (*get_codec().encode(ids), zlib.crc32(ids))
            yield pa.record_batch([[value] for value in block], schema=schema)
            offset += len(ids)

    sort_keys = ["doc_id", *tie_breakers]
    num_segments = get_shuffle_partitions(tokens)
    sorted_tokens = tokens.repartitionByRange(
        num_segments, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = sorted_tokens.withColumn("segment", spark_partition_id()).mapInArrow(
        encode, BLOCKS_SCHEMA
    )
    blocks.write.parquet(f"{path}/blocks", compression="none")

    sizes = _read_segment_sizes(spark, path, num_segments)
    segments = zip(range(num_segments), accumulate(sizes, initial=0), sizes)
    create_literal_df(spark, SEGMENTS_SCHEMA, segments).write.parquet(
        f"{path}/segments"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are packed as little-endian unsigned 32-bit integers. Blocks are decoded independently.
    A missing block or a checksum mismatch raises an error.
    """
    segments = sorted(
        spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments").collect()
    )
    if _read_segment_sizes(spark, path, len(segments)) != [
        row.n_tokens for row in segments
    ]:
        raise ValueError(f"{path} doesn't hold the blocks that were written")
    frequencies = spark.read.schema(FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies")
    get_codec = cache_per_worker(spark, RansCodec, _collect_by_id(frequencies))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, SLICE_BYTES):
                yield from (
                    _decode_block(block, get_codec()) for block in chunk.to_pylist()
                )

    offset = long_array(row.start for row in segments)[col("segment")] + col("start")
    blocks = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .withColumn("start", offset)
    )
    return blocks.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _decode_block(block: dict, codec: RansCodec) -> pa.RecordBatch:
    ids = codec.decode(block["checkpoint"], block["payload"], block["n_tokens"])
    lengths = np.array(block["lengths"], np.int64)
    if zlib.crc32(ids) != block["crc32"] or lengths.sum() != len(ids):
        raise ValueError(f"the block at token {block['start']} fails its checksum")
    offsets = block["start"] + np.cumsum(lengths) - lengths
    columns = [
        pa.array(block["doc_ids"], pa.int64()),
        offsets,
        lengths,
        pack_token_ids(ids, lengths),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _count_token_ids(tokens: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SCALE_BITS, np.int64)
        for documents in _iter_blocks(_iter_documents(batches), BLOCK_IDS):
            ids = np.concatenate([sequence for (sequence,) in documents])
            if ids.max(initial=0) >= len(counts):
                raise ValueError(f"token ids must lie below {len(counts)}")
            block_counts = np.bincount(ids)
            counts[: len(block_counts)] += block_counts
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["id", "count"]
        )

    partial_counts = tokens.select("n_tokens", "ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    return _collect_by_id(partial_counts.groupBy("id").agg(F.sum("count")))


def _collect_by_id(df: DataFrame) -> np.ndarray:
    """Collect (id, value) rows into a dense array indexed by id. There are at most 2**20 ids."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _read_segment_sizes(spark: SparkSession, path: str, num_segments: int) -> list[int]:
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    sizes = dict(blocks.groupBy("segment").agg(F.sum("n_tokens")).collect())
    return [sizes.get(segment, 0) for segment in range(num_segments)]


def _iter_documents(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    """Yield each row's ``columns`` followed by its token ids as a NumPy array."""
    for batch in batches:
        for chunk in slice_batch(batch, SLICE_BYTES):
            values = (chunk[name].to_pylist() for name in (*columns, "ids", "n_tokens"))
            for *metadata, ids, n_tokens in zip(*values):
                if ids and isinstance(ids, bytes):
                    yield *metadata, np.frombuffer(
                        ids, f"<u{len(ids) // n_tokens if n_tokens else 4}"
                    )
                else:
                    yield *metadata, np.array(
                        [x for x in ids or () if x is not None], "<u4"
                    )


def _iter_blocks(documents: Iterable[tuple], block_ids: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for document in documents:
        block.append(document)
        size += len(document[-1]) or 1
        if size >= block_ids:
            yield block
            block, size = [], 0
    if block:
        yield block
