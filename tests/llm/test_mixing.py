from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, query_duckdb, table, with_clashes
from tillhouse.llm import jobs
from tillhouse.llm.mixing import DatasetMixture
from tillhouse.llm.sql import MIX_TARGETS_SQL

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def assert_meets_targets(allocation, docs):
    actual = rows(allocation, "doc_id", "size", "source_size", "target")
    expected = query_duckdb(MIX_TARGETS_SQL, documents=docs)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    rows_by_source = defaultdict(list)
    for row in allocation.collect():
        rows_by_source[row.source].append(row)
    for group in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(r.size for r in group) / 2
        )
        repeats = [row.repeats for row in group]
        assert max(repeats) <= min(3, min(repeats) + 1)


def make_skewed_docs(spark):
    """Build sources that halve in size, so capping one pushes the next over its own epoch cap."""
    return spark.range(1, 4_096).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "string(floor(log2(id))) AS source",
    )


def test_sample_mix_meets_reference_sql_targets(spark, folders):
    docs = jobs.read_table(spark, folders["sample"], "documents")
    assert_meets_targets(jobs.compute_source_mix(spark, folders["sample"]), docs)


def test_redistributes_excess_until_no_source_exceeds_its_cap(large_scale_spark):
    docs = make_skewed_docs(large_scale_spark)
    assert_meets_targets(jobs.build_weighted_mix(docs).allocation(), docs)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def sample_doc_ids(docs, seed):
        return rows(
            DatasetMixture(docs, (5, 2, 1), max_epochs=3, seed=seed).documents(),
            "doc_id",
        )

    docs = make_skewed_docs(spark)
    assert (
        sample_doc_ids(docs.repartition(3, "text"), 0)
        == sample_doc_ids(docs, 0)
        != sample_doc_ids(docs, 1)
    )


def test_excludes_unlisted_sources_and_caps_oversized_budget(spark):
    docs = table(
        spark,
        [(1, "a b", "web"), (2, "c", None), (3, "d e f", "spam")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    mix = DatasetMixture(docs, {"web": 1, None: 0.5}, max_epochs=2, share=10)
    assert rows(mix.allocation(), "doc_id", "target", "taken") == [
        (1, 4, 4),
        (2, 2, 2),
        (3, 0, 0),
    ]


def test_edge_case_rows_preserve_schema_and_match_allocated_repeats(spark):
    sources = ["no words"] * 3 + [
        None,
        "",
        "\uffff",
        "🙂",
        "🙂",
        "Z",
        None,
        "a",
        "a",
        "Z",
    ]
    docs = table(
        spark,
        [(*doc, source) for doc, source in zip(EDGE_CASE_DOCUMENTS, sources)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    mix = jobs.build_weighted_mix(with_clashes(docs))
    assert_meets_targets(mix.allocation(), docs)
    assert mix.documents().dtypes == with_clashes(docs).dtypes
    repeats = dict(mix.allocation().groupBy("doc_id").agg(F.sum("repeats")).collect())
    assert Counter(row.doc_id for row in mix.documents().collect()) == Counter(repeats)


def test_empty_input_returns_empty_mix(spark):
    mix = jobs.build_weighted_mix(table(spark, [], SOURCE_DOCUMENT_SCHEMA))
    assert mix.allocation().isEmpty() and mix.documents().isEmpty()
