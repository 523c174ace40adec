"""Byte-level BPE encoding and decoding using tiktoken and a local rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillhouse.llm.tasks import map_rows, cache_per_worker, sanitise_text

# GPT-2 pre-tokenization pattern. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a SPLIT_PATTERN match ends regardless of context: the start of whitespace, or
# the end of a run of letters or digits.
SAFE_BOUNDARY = (
    r"(?<=\S)(?=[ \t\n\r])|(?<=\p{L})(?=[\p{N}\p{P}])|(?<=\p{N})(?=[\p{L}\p{P}])"
)
SEGMENT_CHARS = 32_768


def encode_documents(
    docs: DataFrame, rank_file: str, *, packed: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and token ``ids`` for each document, without a shuffle.

    ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. ``rank_file`` is a
    local ``.tiktoken`` file that only needs to exist on the submitting machine. Special tokens
    are encoded as ordinary text.

    Null and empty texts produce no tokens. Long texts are encoded in segments, with the same
    result as encoding them whole. Null and duplicate document ids pass through, other columns are
    ignored, and empty input produces empty output.
    """
    get_codec = _get_codec_factory(docs.sparkSession, rank_file)

    def encode(text: str) -> tuple:
        ids = get_codec().encode(text)
        return len(ids), ids.tobytes() if packed else ids.view("<i4")

    output_schema = f"n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_rows(
        docs,
        encode,
        carry=["doc_id"],
        arguments=[sanitise_text()],
        returns=output_schema,
    )


def decode_documents(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode packed or unpacked ``ids`` to raw bytes, adding or replacing the ``decoded`` column.

    The result is binary because a token sequence may start or end mid-character. It is null if
    ``ids`` is null or contains an id missing from the rank file. All other columns are preserved.
    """
    get_codec = _get_codec_factory(encoded_df.sparkSession, rank_file)
    decoded_df = map_rows(
        encoded_df.drop("decoded"),
        lambda ids: (get_codec().decode(ids),),
        carry=[struct("*").alias("row")],
        arguments=["ids"],
        returns="decoded binary",
    )
    return decoded_df.select("row.*", "decoded")


def _get_codec_factory(spark: SparkSession, rank_file: str) -> Callable[[], ByteCodec]:
    return cache_per_worker(spark, ByteCodec, Path(rank_file).read_bytes())


class ByteCodec:
    """Byte-level BPE encoder and decoder built from a rank file."""

    def __init__(self, rank_file_bytes: bytes, segment_chars: int = SEGMENT_CHARS):
        fields = rank_file_bytes.split()
        self.ranks = dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2])))
        self.segment_chars = segment_chars
        self.boundary = regex.compile(SAFE_BOUNDARY)
        self.splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str) -> np.ndarray:
        id_chunks = [np.empty(0, "<u4")]
        for segment in self.segments(text):
            if len(segment) <= 4 * self.segment_chars:
                id_chunks.append(
                    self.splitting.encode_to_numpy(segment, disallowed_special=())
                )
            else:
                # Pre-tokenize here: a very long whitespace run would overflow tiktoken's regex stack.
                for match in regex.finditer(SPLIT_PATTERN, segment):
                    id_chunks.append(
                        self.merging.encode_to_numpy(match[0], disallowed_special=())
                    )
        return np.concatenate(id_chunks)

    def decode(self, ids: bytes | list[int] | None) -> bytes | None:
        try:
            ids = np.frombuffer(ids, "<u4").tolist() if isinstance(ids, bytes) else ids
            return self.splitting.decode_bytes(ids)
        except (KeyError, OverflowError, TypeError, ValueError):
            return None

    def segments(self, text: str) -> Iterator[str]:
        """Split the text at the first safe boundary after every ``segment_chars`` characters."""
        start = 0
        while start < len(text):
            boundary = self.boundary.search(text, start + self.segment_chars)
            end = boundary.start() if boundary else len(text)
            yield text[start:end]
            start = end

    @cached_property
    def merging(self) -> tiktoken.Encoding:
        """Encoding that applies BPE merges to its entire input, without pre-tokenization."""
        return self._encoding(r"[\s\S]+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
