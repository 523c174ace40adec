from __future__ import annotations

from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import explain_plan, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    table,
    with_clashes,
)
from tillhouse.llm import prefix_hashes
from tillhouse.llm.prefix_hashes import (
    BASES,
    PRIMES,
    PrefixHasher,
    compare_texts,
    fingerprint_documents,
    fingerprint_spans,
)

HASHER = PrefixHasher()
SPAN_SCHEMA = "doc_id bigint, start int, length int"
TEXTS = st.text("a\x00\U0010ffff", max_size=30)


def reference_fingerprint(text: str) -> str:
    """Compute the fingerprint directly from the text using Horner's rule."""
    parts = [len(text)]
    for base, prime in zip(BASES, PRIMES):
        hash_value = 0
        for char in reversed(text):
            hash_value = (hash_value * base + ord(char) + 1) % prime
        parts.append(hash_value)
    return "".join(f"{part:08x}" for part in parts)


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, st.data())
def test_span_fingerprints_and_common_extensions_match_reference(a, b, data):
    i = data.draw(st.integers(0, len(a)))
    j = data.draw(st.integers(0, len(b)))
    left = HASHER.prefixes(a)
    right = HASHER.prefixes(b)
    assert left.fingerprint(i) == reference_fingerprint(a[i:])
    assert left.extension(i, right, j) == len(commonprefix([a[i:], b[j:]]))
    assert left.extension_before(i, right, j) == len(
        commonprefix([a[:i][::-1], b[:j][::-1]])
    )


def test_thue_morse_strings_do_not_collide():
    # These strings collide under polynomial hashes with a power-of-two modulus.
    text = "".join("ab"[i.bit_count() % 2] for i in range(4_096))
    complement = text.translate(str.maketrans("ab", "ba"))
    assert (
        HASHER.prefixes(text).fingerprint() != HASHER.prefixes(complement).fingerprint()
    )


def test_edge_case_document_fingerprints_match_reference(spark):
    result_df = fingerprint_documents(with_clashes(table(spark, EDGE_CASE_DOCUMENTS)))
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert rows(result_df) == sort_rows(
        (i, len(text), reference_fingerprint(text)) for i, text in texts
    )
    assert "Exchange" not in explain_plan(result_df)
    assert fingerprint_documents(table(spark, [])).isEmpty()


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    edited = f"{LONG_TEXT[:700_000]}#{LONG_TEXT[700_001:]}"
    cases = [
        (None, "", (0, 0, 1.0)),
        ("abc", None, (0, 0, 0.0)),
        ("abcd", "abxy", (2, 0, 0.5)),
        ("abcd", "ab🙂cd", (2, 2, 0.8)),
        ("aaaa", "aaaaa", (4, 0, 0.8)),
        (
            LONG_TEXT,
            edited,
            (700_000, len(edited) - 700_001, (len(edited) - 1) / len(edited)),
        ),
    ]
    pairs = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    result_df = compare_texts(
        table(spark, pairs, "doc_id int, text string, copy string"), ["copy"]
    )
    assert [row[-1][1:] for row in rows(result_df)] == [case[2] for case in cases]


def test_identical_substrings_have_equal_span_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(prefix_hashes, "SPANS_PER_BATCH", 2)
    docs = with_clashes(
        table(spark, [(1, "abracadabra"), (2, "cabra"), (2, "cabra"), (3, None)])
    )
    valid = [(1, 0, 4), (1, 7, 4), (1, 7, 4), (2, 1, 4)]
    invalid = [(1, 8, 4), (1, -1, 4), (1, None, 4), (1, 2, -1), (9, 0, 0), (None, 0, 0)]
    spans = with_clashes(table(spark, [*valid, *invalid, (3, 0, 0)], SPAN_SCHEMA))
    expected = [(*span, reference_fingerprint("abra")) for span in valid]
    expected += [(*span, None) for span in invalid] + [
        (3, 0, 0, reference_fingerprint(""))
    ]
    assert rows(fingerprint_spans(docs, spans)) == sort_rows(expected)
    assert fingerprint_spans(docs, table(spark, [], SPAN_SCHEMA)).isEmpty()
