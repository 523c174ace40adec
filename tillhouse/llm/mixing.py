"""Mix data sources according to target weights, with a per-source epoch cap.

A word budget is allocated by weight. Any source whose allocation would exceed ``max_epochs``
passes over its text is capped, and the excess is redistributed by weight until none is over its
cap. Each document is then included once per full epoch of its source. The remaining fractional
epoch is filled by sampling documents in a seeded order.

This handles both high source cardinality and heavy skew: no source is collected to the driver or
sent to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_prefix_sums
from tillhouse.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class DatasetMixture:
    """A weighted sampling plan for ``docs``, which must have ``doc_id``, ``text`` and ``source``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    assigned round-robin to the sources in code point order. The budget is ``share`` times the
    total word count; if the epoch caps make that unreachable, every source is at its cap. The
    sampled word count of each source is within half a document of its target.

    Null text counts as zero words, and a null source is a separate source that sorts last. Sources
    with no words get a target of 0 and are excluded. Rows with the same id and text are sampled
    together, including null ids. Other columns are preserved, and empty input produces an empty
    mixture. The result is deterministic given the rows and the ``seed``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        *,
        max_epochs: float,
        share: float = 1.0,
        seed: int = 0,
    ):
        weight_values = weights.values() if isinstance(weights, Mapping) else weights
        if not weight_values or min(*weight_values, max_epochs, share) < 0:
            raise ValueError(
                "weights are needed, and no weight, share or epoch count is negative"
            )
        self._docs = docs
        self._keys = (
            _source_key(col("source")).alias("source_key"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        )
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "bigint"
        )
        self._sized = materialize(
            docs.select("doc_id", "source", word_count.alias("size"), *self._keys)
        )

        sources, totals = with_prefix_sums(
            self._sized.groupBy("source_key").agg(F.sum("size").alias("source_size")),
            ["source_key"],
            {"position": lit(1), "source_offset": col("source_size")},
        )
        sources = materialize(sources.withColumn("weight", _source_weight(weights)))
        targets = _allocate_budget(sources, share * totals["source_offset"], max_epochs)
        self._plan = materialize(_with_sampling_cutoff(targets, self._sized))

    def allocation(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, and its source's size and ``target``."""
        repeats_df = self._with_repeats(self._sized)
        sampled_words = (col("repeats") * col("size")).alias("taken")
        return repeats_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "repeats",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one unchanged copy of a row for each time it is sampled."""
        repeats_df = self._with_repeats(
            self._docs.select(*self._keys, struct("*").alias("row"))
        )
        copies = explode(array_repeat(lit(True), col("repeats").cast("int")))
        return repeats_df.select("row", copies).select("row.*")

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
        joined_df = lookup_join(df, self._plan, ["source_key"], spread_by="draw")
        return joined_df.withColumn(
            "repeats", col("whole_epochs") + is_sampled.cast("bigint")
        )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts a null source last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit(list(map(float, weights)))[col("position") % len(weights)]
    keys = array(*(_source_key(lit(source)) for source in weights))
    weight_map = map_from_arrays(keys, lit(list(map(float, weights.values()))))
    return coalesce(try_element_at(weight_map, "source_key"), lit(0.0))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, limited to its cap.

    Each iteration redistributes the remaining budget among uncapped sources, raising the scale.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = (budget - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _with_sampling_cutoff(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each source's ``whole_epochs`` and ``last_draw``, the cutoff for its fractional epoch."""
    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("whole_epochs", whole_epochs)
    draw_offsets, _ = with_prefix_sums(
        doc_sizes.groupBy("source_key", "draw").agg(F.sum("size").alias("size")),
        ["source_key", "draw"],
        {"offset": col("size")},
    )
    cutoffs = (
        lookup_join(draw_offsets, targets, ["source_key"], spread_by="draw")
        .where(
            "offset - source_offset + size / 2 < target - whole_epochs * source_size"
        )
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_draw"))
    )
    plan = targets.select("source_key", "source_size", "target", "whole_epochs")
    return plan.join(cutoffs, "source_key", "left")
