"""Bitmasks of row numbers, used to split wide rows during a scan without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    expr,
    getbit,
    lit,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.storage.scratch import materialize

from tillhouse.storage.scratch import materialize

from tillhouse.storage.scratch import materialize

# Each word covers 64 rows, so a page's mask takes 512 bytes.
WORDS_PER_PAGE = 64
# The Bloom filter's false positive rate is about 1/16, and rises once it hits the 32 MB cap.
SIEVE_BITS_PER_KEY, MAX_SIEVE_BITS = 16, 2**28
# The Bloom filter's false positive rate is about 1/16, and rises once it hits the 32 MB cap.
SIEVE_BITS_PER_KEY, MAX_SIEVE_BITS = 16, 2**28
# The Bloom filter's false positive rate is about 1/16, and rises once it hits the 32 MB cap.
SIEVE_BITS_PER_KEY, MAX_SIEVE_BITS = 16, 2**28


def build_page_masks(df: DataFrame, row_number_col: str) -> DataFrame:
    """Return the ``_mask`` and ``_count`` of row numbers for each non-empty ``_page``."""
    words = (
        df.select(row_number_col, _page_index(row_number_col))
        .repartition("_page")
        .groupBy("_page", _word_index(row_number_col).alias("word"))
        .agg(expr(f"bit_or(shiftleft(1L, int({row_number_col} % 64)))").alias("bits"))
    )
    pages = words.groupBy("_page").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("words"),
        F.sum(bit_count("bits")).alias("_count"),
    )
    mask = f"transform(sequence(0, {WORDS_PER_PAGE - 1}), at -> nvl(try_element_at(words, at), 0L))"
    return pages.selectExpr("_page", f"{mask} AS _mask", "_count")


def split_by_masks(
    df: DataFrame, row_number_col: str, masks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by looking up row numbers in the broadcast ``masks``."""
    pages = broadcast(masks.select("_page", "_mask"))
    masked = df.select("*", _page_index(row_number_col)).join(pages, "_page", "left")
    bit = getbit(
        col("_mask")[_word_index(row_number_col)],
        (col(row_number_col) % 64).cast("int"),
    )
    is_set = bit.eqNullSafe(1)
    return masked.where(is_set).select(*df.columns), masked.where(~is_set).select(
        *df.columns
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``keys``. Key types must match; false positives may remain."""
    num_bits = min(keys.count() * SIEVE_BITS_PER_KEY + 1, MAX_SIEVE_BITS)
    bit_index = pmod(xxhash64(*keys.columns), lit(num_bits)).alias("_slot")
    masks = materialize(build_page_masks(keys.select(bit_index), "_slot"))
    candidates, _ = split_by_masks(df.select("*", bit_index), "_slot", masks)
    return candidates.drop("_slot")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``keys``. Key types must match; false positives may remain."""
    num_bits = min(keys.count() * SIEVE_BITS_PER_KEY + 1, MAX_SIEVE_BITS)
    bit_index = pmod(xxhash64(*keys.columns), lit(num_bits)).alias("_slot")
    masks = materialize(build_page_masks(keys.select(bit_index), "_slot"))
    candidates, _ = split_by_masks(df.select("*", bit_index), "_slot", masks)
    return candidates.drop("_slot")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``keys``. Key types must match; false positives may remain."""
    num_bits = min(keys.count() * SIEVE_BITS_PER_KEY + 1, MAX_SIEVE_BITS)
    bit_index = pmod(xxhash64(*keys.columns), lit(num_bits)).alias("_slot")
    masks = materialize(build_page_masks(keys.select(bit_index), "_slot"))
    candidates, _ = split_by_masks(df.select("*", bit_index), "_slot", masks)
    return candidates.drop("_slot")


def page_start() -> Column:
    """Return the first row number of a mask's page."""
    return col("_page") * (64 * WORDS_PER_PAGE)


def _page_index(row_number_col: str) -> Column:
    return expr(f"{row_number_col} DIV {64 * WORDS_PER_PAGE} AS _page")


def _word_index(row_number_col: str) -> Column:
    return expr(f"int({row_number_col} DIV 64 % {WORDS_PER_PAGE})")
