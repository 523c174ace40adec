"""Toxicity scoring with a subword classifier trained on the corpus's own labels.

Spark samples the training examples, counts their n-grams and selects the most informative ones.
Only the sparse features over that vocabulary are collected to the driver, where the embeddings
and softmax are fitted in NumPy. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm import subwords
from tillhouse.llm.tasks import (
    SLICE_BYTES,
    map_rows,
    cache_per_worker,
    slice_batch,
    sanitise_text,
)
from tillhouse.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
VOCABULARY_SIZE = 4_096
# Cap on an n-gram's count per example during vocabulary selection.
MAX_VOTES = 4
# Critical value of the G-test at p = 0.001.
MIN_EVIDENCE = 10.8
# A word is a small fraction of a text, so its embedding must be large to affect the mean.
VECTOR_SCALE = 1_000


class ToxicityModel(NamedTuple):
    """Trained parameters: one embedding per n-gram bucket, plus the softmax weights and bias."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    vocabulary_size: int = VOCABULARY_SIZE,
    seed: int = 0,
) -> ToxicityModel:
    """Train a ``labels.toxic`` classifier on the full text of up to ``max_examples`` documents.

    Labelled documents are sampled by a seeded hash of ``doc_id``. The data collected to the driver
    is bounded by ``max_examples`` times ``vocabulary_size``, regardless of text length.

    Labels that are null, have a null id or match no document are ignored. Duplicate labels and
    identical texts are merged into one example, which is toxic if any label is nonzero. For
    duplicate document ids, the maximum text is used. Unless both classes are present, all texts
    get the same score, which is below any useful threshold unless all examples are toxic.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_examples, seed))
    buckets, prior_scales = _select_informative_buckets(examples, vocabulary_size)
    get_vocabulary = cache_per_worker(docs.sparkSession, subwords.Vocabulary, buckets)
    features = map_rows(
        examples,
        lambda text: get_vocabulary().bag(text),
        carry=["doc_id", "toxic"],
        arguments=["text"],
        returns="entries array<int>, shares array<float>",
    )
    _, toxic, indices, frequencies = (
        x.combine_chunks() for x in features.toArrow().sort_by("doc_id")
    )
    coo_arrays = (
        pc.list_parent_indices(indices),
        indices.flatten(),
        frequencies.flatten(),
    )
    coo_arrays = [array.to_numpy() for array in coo_arrays]
    return ToxicityModel(
        buckets, *subwords.train(coo_arrays, toxic.to_numpy(), prior_scales, seed=seed)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is toxic.

    The score depends only on the text. Null and empty texts score the same as texts with no
    in-vocabulary n-grams. Long texts are chunked without affecting the result. Null and duplicate
    ids pass through, other columns are ignored, and empty input produces an empty result.
    """
    return _score_documents(docs, model, col("doc_id"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    scored = _score_documents(docs, model, struct("*").alias("row"))
    return scored.where(col("score") < threshold).select("row.*")


def _score_documents(
    docs: DataFrame, model: ToxicityModel, passthrough_column: Column
) -> DataFrame:
    get_classifier = cache_per_worker(
        docs.sparkSession, subwords.SubwordClassifier, *model
    )
    return map_rows(
        docs,
        lambda text: (get_classifier().probability(text),),
        carry=[passthrough_column],
        arguments=[sanitise_text()],
        returns="score double",
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    sampled_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    # Safe to broadcast: there are at most max_examples ids.
    return (
        docs.select("doc_id", sanitise_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _select_informative_buckets(
    examples: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets most associated with toxicity and their embeddings' prior scales.

    With an embedding for every n-gram, the model would overfit on a few hundred examples.
    """
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_votes, "bucket long, votes long, toxic_votes long, toxic_examples long"
    )
    sums = (F.sum(name).alias(name) for name in partial_counts.columns[1:])
    counts = materialize(partial_counts.groupBy("bucket").agg(*sums))
    (base_rate,) = counts.agg(try_divide(F.sum("toxic_votes"), F.sum("votes"))).first()
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64), np.empty(0)

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (col("votes") * expected_rate))
        ).otherwise(0)

    toxic_count = col("toxic_votes")
    clean_count = col("votes") - col("toxic_votes")
    selected = (
        counts.where("toxic_examples > 1")
        .select(
            "bucket",
            (
                g_test_term(toxic_count, base_rate)
                + g_test_term(clean_count, 1 - base_rate)
            ).alias("evidence"),
            (toxic_count / (col("votes") + MAX_VOTES + 1) - base_rate).alias("lift"),
        )
        .where((col("lift") > 0) & (col("evidence") > MIN_EVIDENCE))
        .orderBy(desc("evidence"), "bucket")
        .limit(vocabulary_size)
        .toArrow()
    )
    buckets, g_statistic, lift = (column.to_numpy() for column in selected.columns)
    return buckets, VECTOR_SCALE * lift**2 * np.sqrt(
        g_statistic / g_statistic.max(initial=1)
    )


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate capped n-gram counts before the shuffle, a few hundred examples at a time."""
    for batch in batches:
        for chunk in slice_batch(batch, SLICE_BYTES // 4):
            buckets, counts = zip(
                *map(subwords.subword_counts, chunk["text"].to_pylist())
            )
            toxic = np.repeat(chunk["toxic"].to_numpy(), list(map(len, buckets)))
            capped_counts = np.minimum(np.concatenate(counts), MAX_VOTES)
            unique_buckets, inverse = np.unique(
                np.concatenate(buckets), return_inverse=True
            )
            sums = [
                np.bincount(inverse, x).astype(np.int64)
                for x in (capped_counts, capped_counts * toxic, toxic)
            ]
            names = ["bucket", "votes", "toxic_votes", "toxic_examples"]
            yield pa.record_batch([unique_buckets, *sums], names=names)
