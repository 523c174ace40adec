"""Document fingerprints from prefix polynomial hashes.

Entry ``i`` of a text's prefix array is the sum of ``(code point + 1) * base ** position`` over its
first ``i`` code points, modulo a prime. Two entries give the hash of any span in constant time, so
spans can be compared without their text, and binary search finds the longest common extension.

Three 31-bit primes keep products within 64-bit arithmetic and the collision probability near one
in 2**93. The bases are fixed so fingerprints can be persisted; they don't resist adversarial input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from tillhouse.llm.tasks import map_rows, sanitise_text
from tillhouse.operators.joins import lookup_join

PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_583_458_089, 1_181_783_497, 1_865_811_235)
CHUNK_CHARS = 1 << 14
SPANS_PER_BATCH = 10_000


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` (code points) and the ``fingerprint`` of the full ``text``.

    Identical content has the same fingerprint, whether it is a full text or a span of any document.
    Null text is treated as empty, and text is never truncated. Returns one row per input row,
    regardless of id. Other columns are ignored; empty input returns no rows. Requires no shuffle.
    """
    return compare_texts(docs, others=[])


def compare_texts(
    rows: DataFrame, others: Sequence[str], carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Fingerprint ``text`` as in ``fingerprint_documents`` and compare it with ``others``.

    Each column in ``others`` becomes a struct of its ``fingerprint``, the non-overlapping
    ``common_prefix`` and ``common_suffix`` lengths, and ``likeness``, their sum as a fraction of
    the longer text's length. Two empty texts have a ``likeness`` of 1.
    """
    hasher = PrefixHasher()

    def compare(text: str, *other_texts: str) -> tuple:
        hashes = hasher.prefixes(text)
        return (
            len(hashes),
            hashes.fingerprint(),
            *(_compute_similarity(hashes, hasher.prefixes(x)) for x in other_texts),
        )

    struct_type = "struct<fingerprint string, common_prefix long, common_suffix long, likeness double>"
    output_fields = [
        "n_chars long",
        "fingerprint string",
        *(f"`{name}` {struct_type}" for name in others),
    ]
    text_cols = [sanitise_text(name) for name in ("text", *others)]
    return map_rows(
        rows,
        compare,
        carry=carry,
        arguments=text_cols,
        returns=", ".join(output_fields),
    )


def fingerprint_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` for each span, given as ``doc_id``, 0-based ``start``, ``length``.

    Group or join on the fingerprint to find identical passages. It is null if the span has a null
    or negative field, references an unknown document, or is out of bounds. Duplicate spans are
    preserved, and documents are deduplicated by ``doc_id``, keeping the greatest text. A document
    is hashed once per batch of its spans, which spreads hot documents across many tasks.
    """
    hasher = PrefixHasher()

    def fingerprint_batch(text: str | None, batch: list[dict]) -> tuple:
        prefixes = hasher.prefixes(text or "")
        ranges = [(span["start"], span["length"]) for span in batch]
        is_valid = (text is not None and prefixes.holds(*span) for span in ranges)
        fingerprints = (
            prefixes.fingerprint(*span) if ok else None
            for span, ok in zip(ranges, is_valid)
        )
        return (
            [(*span, fingerprint) for span, fingerprint in zip(ranges, fingerprints)],
        )

    span = struct(
        *(col(name).cast("bigint").alias(name) for name in ("start", "length"))
    )
    distinct_spans_df = spans.groupBy("doc_id", span.alias("span")).agg(
        count("*").alias("repeats")
    )
    batch_counts_df = distinct_spans_df.groupBy("doc_id").agg(
        ceil(count("*") / SPANS_PER_BATCH).alias("batches")
    )
    batches_df = (
        lookup_join(
            distinct_spans_df, batch_counts_df, ["doc_id"], "left", spread_by="span"
        )
        .groupBy(
            "doc_id", expr("coalesce(pmod(hash(span), batches), hash(span)) AS batch")
        )
        .agg(collect_list(struct("span", "repeats")).alias("asked"))
    )
    texts_df = docs.groupBy("doc_id").agg(F.max(sanitise_text()).alias("text"))
    fingerprinted_df = map_rows(
        lookup_join(batches_df, texts_df, ["doc_id"], "left", spread_by="batch"),
        fingerprint_batch,
        carry=["doc_id", col("asked.repeats")],
        arguments=["text", "asked.span"],
        returns="answers array<struct<start bigint, length bigint, fingerprint string>>",
    )
    return (
        fingerprinted_df.select("doc_id", inline(arrays_zip("answers", "repeats")))
        .select(
            "doc_id", "answers.*", explode(sequence(lit(1), "repeats")).alias("repeat")
        )
        .drop("repeat")
    )


class PrefixHasher:
    """Builds prefix hash arrays in chunks, using a precomputed table of powers."""

    def __init__(self):
        self.powers = np.ones((len(PRIMES), 1), np.uint64)
        while (num_powers := self.powers.shape[1]) < CHUNK_CHARS:
            hash_params = zip(self.powers, BASES, PRIMES)
            next_powers = [
                row * pow(base, num_powers, prime) % prime
                for row, base, prime in hash_params
            ]
            self.powers = np.hstack([self.powers, next_powers])

    def prefixes(self, text: str) -> PrefixHashes:
        sums = np.zeros((len(PRIMES), len(text) + 1), np.uint32)
        for start in range(0, len(text), CHUNK_CHARS):
            chunk = text[start : start + CHUNK_CHARS].encode("utf-32-le")
            codes = np.frombuffer(chunk, "<u4") + np.uint64(1)
            for row, powers, base, prime in zip(sums, self.powers, BASES, PRIMES):
                chunk_sums = _modulo(
                    np.cumsum(_modulo(codes * powers[: len(codes)], prime)), prime
                )
                if start:
                    chunk_sums = _modulo(
                        chunk_sums * pow(base, start, prime) + row[start], prime
                    )
                row[start + 1 : start + 1 + len(codes)] = chunk_sums
        return PrefixHashes(sums)


class PrefixHashes:
    """Prefix hash arrays for a single text, with one row per prime."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    def __len__(self) -> int:
        return self.sums.shape[1] - 1

    def holds(self, start: int | None, length: int | None) -> bool:
        return None not in (start, length) and 0 <= start <= start + length <= len(self)

    def span(self, start: int, length: int) -> list[int]:
        """Return the hash of a span, normalised to offset 0 so that it is position-independent."""
        endpoint_sums = zip(
            self.sums[:, start].tolist(), self.sums[:, start + length].tolist()
        )
        return [
            (end_sum - start_sum) * pow(base, -start, prime) % prime
            for (start_sum, end_sum), base, prime in zip(endpoint_sums, BASES, PRIMES)
        ]

    def fingerprint(self, start: int = 0, length: int | None = None) -> str:
        length = len(self) - start if length is None else length
        return "".join(f"{value:08x}" for value in (length, *self.span(start, length)))

    def extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Return the length in code points of the longest match starting at these offsets."""
        max_length = min(len(self) - start, len(other) - other_start)
        return _find_longest_match(
            lambda n: self.span(start, n) == other.span(other_start, n), max_length
        )

    def extension_before(self, end: int, other: PrefixHashes, other_end: int) -> int:
        """Return the length in code points of the longest match ending just before the offsets."""
        max_length = min(end, other_end)
        return _find_longest_match(
            lambda n: self.span(end - n, n) == other.span(other_end - n, n), max_length
        )


def _compute_similarity(
    hashes: PrefixHashes, other: PrefixHashes
) -> tuple[str, int, int, float]:
    min_length, max_length = sorted((len(hashes), len(other)))
    prefix = hashes.extension(0, other, 0)
    suffix = min(
        hashes.extension_before(len(hashes), other, len(other)), min_length - prefix
    )
    return (
        other.fingerprint(),
        prefix,
        suffix,
        (prefix + suffix) / max_length if max_length else 1.0,
    )


def _find_longest_match(is_match: Callable[[int], bool], max_length: int) -> int:
    """Binary search for the longest match length. Most pairs differ at the first code point."""
    if not max_length or not is_match(1):
        return 0
    low, high = 1, max_length
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if is_match(middle) else (low, middle - 1)
    return low


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the % operator.
    return values - values // prime * prime
