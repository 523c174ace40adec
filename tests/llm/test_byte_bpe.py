from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import explain_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    read_sample_rows,
    table,
    with_clashes,
)
from tillhouse.llm import jobs
from tillhouse.llm.byte_bpe import ByteCodec, decode_documents, encode_documents


@pytest.fixture(scope="module")
def rank_file():
    return jobs.resolve_tokenizer_path(jobs.BYTE_BPE_RANK_FILE)


@pytest.fixture(scope="module")
def eager_codec(rank_file):
    """Return a codec that splits its input at every safe boundary."""
    return ByteCodec(Path(rank_file).read_bytes(), segment_chars=1)


@pytest.fixture(scope="module")
def other_library():
    """Return a Hugging Face reference encoder that uses the same vocabulary on unsplit text."""
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.text("astrel' \n\t\x1c\x85\xa019.,-é汉。🙂", max_size=30))
def test_splitting_at_safe_boundaries_preserves_token_ids(eager_codec, text):
    assert eager_codec.encode(text).tolist() == eager_codec.splitting.encode_ordinary(
        text
    )


@pytest.mark.parametrize("unit", [" ", "a", "="])
def test_long_run_without_boundaries_round_trips(rank_file, unit):
    codec = ByteCodec(Path(rank_file).read_bytes())
    text = f"so{unit * 1_200_000}long"
    assert codec.decode(codec.encode(text).tobytes()) == text.encode()


def test_sample_digests_match_reference_tokenizer(spark, folders, other_library):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = np.array(other_library(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = jobs.byte_bpe_round_trip(spark, folders["sample"])
    docs = read_sample_rows(folders["sample"], "documents", "doc_id", "text")
    assert rows(result_df) == sorted(compute_digests(*doc) for doc in docs)
    assert "Exchange" not in explain_plan(result_df)


def test_edge_case_documents_round_trip(spark, rank_file, other_library):
    encoded = encode_documents(
        with_clashes(table(spark, EDGE_CASE_DOCUMENTS)), rank_file
    )
    decoded = decode_documents(
        with_clashes(encoded).withColumnRenamed("key", "decoded"), rank_file
    )
    assert rows(decoded, "doc_id", "ids", "decoded") == sort_rows(
        (doc_id, other_library(text), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert decode_documents(
        encode_documents(table(spark, []), rank_file), rank_file
    ).isEmpty()


def test_decode_returns_raw_bytes_or_null(spark, rank_file, other_library):
    partial_char_ids = other_library("汉")[:1]
    input_rows = list(enumerate([partial_char_ids, None, [None], [-1], [99_999]]))
    decoded = decode_documents(
        table(spark, input_rows, "n int, ids array<int>"), rank_file
    )
    first, *others = (value for _, value in rows(decoded, "n", "decoded"))
    assert "汉".encode().startswith(first) and len(first) < 3 and others == [None] * 4
