from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    read_sample_rows,
    table,
    with_clashes,
)
from tillhouse.llm import jobs, token_ids
from tillhouse.llm.rans import RansCodec, quantise_frequencies
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.token_ids import TextEncoder, tokenize_documents

TOKEN_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = load_reference_tokenizer(request.param)
    return tokenizer, TextEncoder(tokenizer.to_str(), end_id=1)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("aSt' \n\x0b\x1c\x85\xa0\u0301İΣ19.汉", max_size=20), min_size=1)
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    tokenizer, encoder = encoders
    actual = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert actual == [
        reference_token_ids(tokenizer, text).astype("<u2").tobytes() for text in texts
    ]


def test_word_cache_is_cleared_when_over_size_limit(monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_BYTES", 10)
    encoder = TextEncoder(
        load_reference_tokenizer(jobs.WORD_TOKENIZER_FILE).to_str(), end_id=1
    )
    encoder.encode(pa.array(["some first words"]))
    encoder.encode(pa.array(["two more"]))
    assert encoder.words.to_pylist() == ["two", "more"]


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 100_003])
@pytest.mark.parametrize("distinct", [1, 2, 70_000])
def test_blocks_round_trip_and_compress_near_entropy(count, distinct):
    ids = np.random.default_rng(count).zipf(1.3, count) % distinct
    counts = np.bincount(ids, minlength=1)
    codec = RansCodec(quantise_frequencies(counts))
    checkpoint, payload = codec.encode(ids)
    assert np.array_equal(codec.decode(checkpoint, payload, count), ids)
    assert 8 * len(payload) <= 1.01 * np.log2(count / counts[ids]).sum() + 32


def test_sample_round_trip_preserves_order(spark, folders):
    tokenizer = load_reference_tokenizer(jobs.WORD_TOKENIZER_FILE)
    docs = sorted(read_sample_rows(folders["sample"], "documents", "doc_id", "text"))
    sequences = [reference_token_ids(tokenizer, text) for _, text in docs]
    offsets = accumulate(map(len, sequences), initial=0)
    assert rows(jobs.token_files_round_trip(spark, folders["sample"])) == [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, sequences)
    ]


def test_edge_case_documents_form_contiguous_token_stream(spark, tmp_path):
    docs = with_clashes(table(spark, EDGE_CASE_DOCUMENTS))
    tokenizer = load_reference_tokenizer(jobs.WORD_TOKENIZER_FILE)
    tokens = tokenize_documents(
        docs, jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE), end_id=1
    )
    write_token_files(with_clashes(tokens), f"{tmp_path}/tokens", block_ids=8)
    stored_df = read_token_files(spark, f"{tmp_path}/tokens")
    assert rows(stored_df, "doc_id", "ids") == sort_rows(
        (doc_id, reference_token_ids(tokenizer, text).tobytes())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    _, offsets, lengths = zip(*rows(stored_df, "doc_id", "start", "n_tokens"))
    assert offsets == tuple(accumulate(lengths[:-1], initial=0))


@pytest.mark.parametrize("given_rows", [[], [(1, None, None), (2, 0, [])]])
def test_input_without_token_ids_round_trips(spark, tmp_path, given_rows):
    write_token_files(table(spark, given_rows, TOKEN_SCHEMA), f"{tmp_path}/tokens")
    stored_df = read_token_files(spark, f"{tmp_path}/tokens")
    assert rows(stored_df) == [(doc_id, 0, 0, b"") for doc_id, _, _ in given_rows]


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    tokens = table(
        spark, [(n, 50, list(range(n, n + 50))) for n in range(100)], TOKEN_SCHEMA
    )
    write_token_files(tokens, f"{tmp_path}/good", block_ids=200)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(tokens, f"{tmp_path}/good")

    # Deliberately corrupted copies, keyed by the expected error pattern.
    blocks = spark.read.parquet(f"{tmp_path}/good/blocks")
    corruption_cases = {
        "unwind|too early": blocks.withColumn(
            "payload", expr("overlay(payload, X'5A5A', 3)")
        ),
        "fails its checksum": blocks.withColumn("crc32", col("crc32") + 1),
        "hold the blocks": blocks.where("start != 200"),
    }
    for i, (error_pattern, corrupted_df) in enumerate(corruption_cases.items()):
        corrupted_df.write.parquet(f"{tmp_path}/{i}/blocks")
        for name in ("frequencies", "segments"):
            original_df = spark.read.parquet(f"{tmp_path}/good/{name}")
            original_df.write.parquet(f"{tmp_path}/{i}/{name}")
        with pytest.raises((PythonException, ValueError), match=error_pattern):
            read_token_files(spark, f"{tmp_path}/{i}").collect()
