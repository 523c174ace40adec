"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.tasks import cache_per_worker, slice_batch, sanitise_text

BATCH_BYTES = 32 * 1024 * 1024
MAX_REMEMBERED_BYTES = 64 * 1024 * 1024
TEXTS_PER_CALL = 64
# A tokenizer that discards whitespace encodes this text identically whole and word by word.
PROBE_TEXT = " New York  isn't\n\n1 , 2\tof the \u00e9 \u0301x ! ? "
PROBE_WORDS = ("a", "the", "unbelievably", ascii_lowercase)


def tokenize_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and return ``doc_id``, ``n_tokens``, ``ids``.

    The ids are packed as little-endian uint16 if the vocabulary fits, otherwise as uint32.
    ``tokenizer_path`` is a local file that only needs to exist on the driver. No other special
    tokens are added, and special-token strings in the input are treated as ordinary text.

    Null or empty text yields only ``end_id``. Null and duplicate document ids pass through, other
    columns are ignored, and empty input produces an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, tokenizer_json, end_id
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, BATCH_BYTES):
                ids = get_encoder().encode(chunk["text"])
                counts = pc.binary_length(ids).to_numpy() // np.int64(
                    get_encoder().width.itemsize
                )
                yield pa.record_batch(
                    [chunk["doc_id"], counts, ids], ["doc_id", "n_tokens", "ids"]
                )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitise_text().alias("text")
    )
    return texts.mapInArrow(tokenize, "doc_id bigint, n_tokens bigint, ids binary")


class TextEncoder:
    """Wraps a tokenizer, caching token ids per word if it encodes words independently."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        max_id = max(end_id, *self.tokenizer.get_vocab().values())
        self.width = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.width).tobytes()
        text_ids, *word_ids = self._ask_library(
            pa.array([PROBE_TEXT, *PROBE_TEXT.split()])
        ).to_pylist()
        self.by_word = text_ids == b"".join(word_ids)
        # Fast path: lowercase ASCII words skip preprocessing if it leaves them unchanged.
        probe_words = pa.array(PROBE_WORDS)
        only_special = all(
            t.special for t in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.skips_steps = only_special and self._ask_model(
            probe_words
        ) == self._ask_library(probe_words)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self._encode_by_word(texts) if self.by_word else self._ask_library(texts)
        return pc.binary_join_element_wise(ids, self.end, b"")

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        if self.words.nbytes + self.word_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        num_cached = len(self.words)
        # Dictionary indices follow first occurrence, so cached words keep their indices.
        dict_array = pa.concat_arrays(
            [self.words, word_lists.flatten()]
        ).dictionary_encode()
        new_ids = self._encode_words(dict_array.dictionary[num_cached:])
        self.words, self.word_ids = dict_array.dictionary, pa.concat_arrays(
            [self.word_ids, new_ids]
        )
        ids = self.word_ids.take(dict_array.indices[num_cached:])
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        use_fast_path = pc.and_(
            pc.match_substring_regex(words, "^[a-z]+$"), self.skips_steps
        )
        fast_indices = pc.indices_nonzero(use_fast_path)
        slow_indices = pc.indices_nonzero(pc.invert(use_fast_path))
        ids = [
            self._ask_model(words.take(fast_indices)),
            self._ask_library(words.take(slow_indices)),
        ]
        return pa.concat_arrays(ids).take(
            pc.sort_indices(pa.concat_arrays([fast_indices, slow_indices]))
        )

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        return self._packed(
            encoding.ids for batch in _batch_texts(texts) for encoding in encode(batch)
        )

    def _ask_model(self, words: pa.Array) -> pa.Array:
        tokens = map(
            self.tokenizer.model.tokenize, chain.from_iterable(_batch_texts(words))
        )
        return self._packed(
            [token.id for token in word_tokens] for word_tokens in tokens
        )

    def _packed(self, sequences: Iterable[list[int]]) -> pa.Array:
        ids, lengths = array(self.width.char), array("q")
        for sequence in sequences:
            ids.fromlist(sequence)
            lengths.append(len(sequence))
        return pack_token_ids(np.asarray(ids, self.width), np.asarray(lengths))

    def _forget(self) -> None:
        self.words, self.word_ids = pa.array([], pa.string()), pa.array([], pa.binary())


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` into sequences of the given ``lengths`` and pack each as a binary value."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * ids.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _batch_texts(texts: pa.Array) -> Iterator[tuple[str, ...]]:
    """Split texts into batches small enough for the tokenizer's output to fit in the CPU cache."""
    return batched(texts.to_numpy(zero_copy_only=False), TEXTS_PER_CALL)
