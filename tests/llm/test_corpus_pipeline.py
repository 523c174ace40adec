from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, when

import corpus_pipeline
from tests.helpers import rows, values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, with_clashes
from tillhouse.llm import jobs
from tillhouse.llm.byte_bpe import decode_documents
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.storage.scratch import materialize


def collect_stage_results(spark, docs, sf_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sf_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    decoded = decode_documents(
        results[-1], jobs.resolve_tokenizer_path(jobs.BYTE_BPE_RANK_FILE)
    )
    mixed = rows(results[-2], "doc_id", expr("binary(coalesce(text, ''))"))
    assert rows(decoded, "doc_id", "decoded") == mixed
    return results[1:]


def test_each_stage_consumes_previous_stage_output(spark, folders, tmp_path):
    sf_dir = folders["sample"]
    docs = jobs.read_table(spark, sf_dir, "documents")
    non_toxic, deduplicated, mixed, encoded = collect_stage_results(spark, docs, sf_dir)

    accepted = jobs.compute_toxicity_scores(spark, sf_dir).where("predicted = 0")
    assert values(non_toxic, "doc_id") == values(accepted, "doc_id")
    groups = group_near_duplicates(non_toxic)
    assert values(deduplicated, "doc_id") == sorted(set(values(groups, "component_id")))
    repeats = dict(
        rows(jobs.build_weighted_mix(deduplicated).allocation(), "doc_id", "repeats")
    )
    assert Counter(values(mixed, "doc_id")) == Counter(repeats)
    assert (
        deduplicated.count() < non_toxic.count() < docs.count()
        and mixed.subtract(docs).isEmpty()
    )
    corpus_pipeline.main([sf_dir, f"{tmp_path}/ids"])
    assert rows(spark.read.parquet(f"{tmp_path}/ids")) == rows(encoded)


@pytest.mark.parametrize("given", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, folders, given):
    docs = table(spark, given).withColumn("source", when(col("doc_id") > 5, "web"))
    *_, encoded = collect_stage_results(spark, with_clashes(docs), folders["sample"])
    assert encoded.isEmpty() == (not given)
