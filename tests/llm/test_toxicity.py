from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from tests.helpers import explain_plan, rows, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    table,
    with_clashes,
)
from tillhouse.llm import jobs, subwords
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic test vocabulary: mild insults, harmless words with shared n-grams, and misspellings.
INSULTS = ["nincompoop", "blockhead", "dunderhead"]
HARMLESS_WORDS = ["head", "block", "under", "income"]
MISSPELT_INSULTS = ["nincompooop", "BLOCKHED", "dunderh3ad"]


def generate_text_with_words(rng: Random, words: list[str]) -> str:
    return " ".join(f"{generate_text(rng, 20)} {rng.choice(words)}" for _ in range(3))


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    docs = [
        (n, generate_text_with_words(rng, HARMLESS_WORDS if n % 5 else INSULTS))
        for n in range(300)
    ]
    return table(spark, docs), table(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*map(with_clashes, examples))


def test_subword_counts_use_ngrams_of_padded_word():
    buckets, counts = subwords.subword_counts("Abcd, ＡＢＣＤ!")
    assert len(buckets) == 4 + 3 + 2 + 1 and set(counts) == {2}


def test_subword_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(Random(2), 200)
    expected = subwords.subword_counts(text)
    for chunk_chars in (1, 7, len(text) + 1):
        monkeypatch.setattr(subwords, "CHUNK_CHARS", chunk_chars)
        assert np.array_equal(subwords.subword_counts(text), expected)


def test_flags_unseen_misspellings_but_not_clean_text(spark, model):
    rng = Random(3)
    texts = [f"{generate_text(rng, 10)} {word}" for word in MISSPELT_INSULTS] + [
        generate_text(rng, 50),
        "head",
    ]
    scored_df = score_toxicity(table(spark, list(enumerate(texts))), model)
    assert [score >= 0.3 for _, score in rows(scored_df)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert "Exchange" not in explain_plan(scored_df)


def test_preserves_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    docs = with_clashes(
        table(spark, [*EDGE_CASE_DOCUMENTS, (11, LONG_TEXT + " blockhead" * 15_000)])
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and rows(
        filtered_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs, labels = examples
    invalid_labels = table(
        spark, [(None, 1), (1, None), (999, 1), (5, 0)], LABEL_SCHEMA
    )
    retrained = train_toxicity(
        docs.union(docs).repartition(3), labels.union(labels).union(invalid_labels)
    )
    assert all(map(np.array_equal, retrained, model))


@pytest.mark.parametrize("labels", [[], [(4, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs = table(spark, EDGE_CASE_DOCUMENTS)
    baseline_model = train_toxicity(docs, table(spark, labels, LABEL_SCHEMA))
    assert max(values(score_toxicity(docs, baseline_model), "score")) < 0.05


def test_high_precision_and_recall_on_held_out_sample(spark, folders):
    scored_df = jobs.compute_toxicity_scores(spark, folders["large_sample"])
    labels = jobs.read_table(spark, folders["large_sample"], "labels")
    predictions = scored_df.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)


def test_held_out_labels_do_not_leak_into_training(spark, examples, tmp_path):
    docs, labels = examples
    flip_expr = "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic) AS toxic"
    models = []
    for name, input_labels in (
        ("true", labels),
        ("flipped", labels.selectExpr("doc_id", flip_expr)),
    ):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        input_labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        models.append(jobs.train_toxicity_model(spark, f"{tmp_path}/{name}"))
    assert all(map(np.array_equal, *models))
