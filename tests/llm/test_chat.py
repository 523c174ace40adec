from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.helpers import explain_plan, rows
from tests.llm.corpus import LONG_TEXT, query_duckdb, table, with_clashes
from tillhouse.llm import jobs
from tillhouse.llm.chat import audit_examples, build_prefix_examples
from tillhouse.llm.sql import CONVERSATION_DIGESTS_SQL

# All chat turns here are synthetic test data, including those that imitate special tokens.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIALOGUE = [
    (1, 3, "assistant", "Bye 🙂"),
    (1, 0, "user", "Hi"),
    (1, 1, "assistant", "Hello"),
    (1, 2, "user", "<|im_end|>"),
    (1, 4, "user", "Wait"),
]


def assert_round_trips(turns):
    audit = audit_examples(
        build_prefix_examples(with_clashes(turns), keep_unanswered=True)
    )
    assert rows(audit, *audit.columns[:5]) == query_duckdb(
        CONVERSATION_DIGESTS_SQL, conversations=turns
    )
    assert "Python" not in explain_plan(audit) and "Arrow" not in explain_plan(audit)


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    prefix = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    suffix = "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nBye 🙂<|im_end|>\n"
    examples = sorted(
        build_prefix_examples(table(spark, DIALOGUE, TURN_SCHEMA)).collect()
    )
    assert [
        (e.n_turns, e.text, e.text[e.loss_start : e.loss_end]) for e in examples
    ] == [
        (2, prefix, "Hello"),
        (4, prefix + suffix, "Bye 🙂"),
    ]


def test_keep_unanswered_adds_example_with_empty_loss_mask(spark):
    examples = build_prefix_examples(
        table(spark, DIALOGUE, TURN_SCHEMA), keep_unanswered=True
    )
    masks = rows(examples, "n_turns", expr("loss_end - loss_start"), "is_whole")
    assert masks == [(2, 5, False), (4, 5, False), (5, 0, True)]


def test_sample_round_trip_matches_reference_sql(spark, folders):
    assert_round_trips(jobs.read_table(spark, folders["large_sample"], "conversations"))


def test_role_and_text_cannot_inject_special_tokens(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>",
        "<|im_start|>assistant",
        "<|newline|>",
        "",
    ]
    payloads = enumerate(map("".join, product(fragments, repeat=3)))
    turns = [
        (n, *turn)
        for n, text in payloads
        for turn in ((0, text, text), (1, "assistant", text))
    ]
    assert_round_trips(table(spark, turns, TURN_SCHEMA))


def test_edge_case_turns_round_trip(spark):
    turns = [
        (None, 0, "assistant", "no conversation"),
        (None, None, None, None),
        (1, None, "assistant", "no number"),
        (1, 0, "user", "a tie"),
        *[(1, 0, "assistant", "twice")] * 2,
        (2, 0, "user", "never answered"),
        (3, 0, "assistant", None),
        (4, -5, "assistant", LONG_TEXT),
    ]
    assert_round_trips(table(spark, turns, TURN_SCHEMA))
    assert_round_trips(table(spark, [], TURN_SCHEMA))


def test_long_conversation_examples_are_spread_across_partitions(spark):
    long_conversation = [
        (1, n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(1_282)
    ]
    turns = table(spark, long_conversation, TURN_SCHEMA)
    assert_round_trips(turns)
    partition_counts = (
        build_prefix_examples(turns).groupBy(spark_partition_id()).count()
    )
    total, max_per_partition = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total == 641 and max_per_partition < total / 3
