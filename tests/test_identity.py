"""Entity resolution tests. All names, addresses, phone numbers and tax IDs are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, when

from tests.helpers import reference_connected_components, explain_plan, rows, values
from tests.shop import Shop
from tillhouse.identity import (
    entities,
    jobs,
    learning,
    likeness,
    pairs,
    review,
    upkeep,
    verdicts,
)
from tillhouse.identity.evidence import (
    MatchModel,
    compare_candidate_pairs,
    build_pair_evidence,
)
from tillhouse.identity.master import (
    DOUBTFUL_ENTITIES,
    compute_entity_confidence,
    publish_master_records,
)
from tillhouse.identity.products import build_canonical_products
from tillhouse.identity.profiles import load_profiles, materialise_profiles
from tillhouse.identity.variants import find_name_variant_matches
from tillhouse.incremental.updates import Increment
from tillhouse.operators.segments import SEGMENT_COLUMNS
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import IDENTITY

PHONE = "5550001234"


@pytest.fixture(scope="module", params=["large_sample", "town"])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def evidence(spark, folder):
    extracts = Extracts(spark, folder)
    return materialize(
        build_pair_evidence(materialise_profiles(extracts), extracts.steward_labels())
    )


def fraction_matching(df, condition: str) -> float:
    return df.select(avg(expr(condition).cast("double"))).first()[0]


def test_profiles_preserve_accents_and_nullify_placeholders(shop, deliver):
    contact = {
        "email": " Z@X.Test ",
        "pan": " aaaaa0000a ",
        "phone": "+99 (555) 000-1234",
    }
    shop.account(1, " ZOE\u0308-Ann/O'Nix", "1 Elm Rd", **contact)
    shop.account(2, "?/", "--", "11001", email="n/a", pan="short", phone="10000000000")
    assert rows(load_profiles(deliver(shop)).drop("created_at", "address_norm")) == [
        (1, "zoë ann", "o nix", "z@x.test", "AAAAA0000A", PHONE, "110011"),
        (2, *[None] * 6),
    ]


def test_address_abbreviations_expand_only_as_whole_words(shop, deliver):
    shop.account(1, "A/B", "Apt.4, St St. Strd 1st\nRd").account(2, "A/B", "--")
    addresses = values(load_profiles(deliver(shop)), "address_norm")
    assert addresses == [None, "apartment 4 street street strd 1st road"]


def test_scoring_uses_code_points_and_queues_uncertain_pairs(warehouse, shop, deliver):
    shop.account(1, "Mira/Voss", "1 Elm Rd", phone=PHONE).account(
        3, "Mira/Voss", "1 elm road"
    )
    shop.account(2, "M\U0001d4f2ra/Voss", "1 Elm Rd", phone=PHONE)
    scored_df = pairs.score_for_review(
        warehouse, materialise_profiles(deliver(shop)), "a"
    )
    assert rows(scored_df) == [
        (1, 2, 26, 20, 25, 20, 91, "match"),
        (1, 3, 35, 20, 25, 0, 80, "match"),
        (2, 3, 26, 20, 25, 0, 71, "review"),
    ]
    assert rows(
        warehouse.read(IDENTITY, pairs.REVIEW_QUEUE), "left_id", "right_id"
    ) == [(2, 3)]


def test_optimised_resolution_matches_full_pairwise_scoring(shop, deliver):
    names = (
        "Mira/Voss",
        "Mira/",
        "/Voss",
        "Mina/Voss",
        "Mira/Xy",
        "Ravi/Voss",
        "Miiira/Vos",
    )
    variants = [
        (name, line1) for name in names for line1 in ("1 Elm Rd", "21 Elms", None)
    ]
    cases = [
        (a, b, phone) for a in variants for b in variants for phone in (True, False)
    ]
    for case, (*pair, same_phone) in enumerate(cases):
        for side, (name, line1) in enumerate(pair):
            phone = f"555{case:06d}{0 if same_phone else side}"
            shop.account(2 * case + side, name, line1, f"{case:06d}", phone=phone)
    profiles_df = materialise_profiles(deliver(shop))
    matches = rows(
        pairs.score_candidate_pairs(profiles_df).where("decision = 'match'"),
        "left_id",
        "right_id",
    )
    assert 0 < len(matches) < len(cases)
    assert rows(
        entities.resolve_entities(profiles_df)
    ) == reference_connected_components(range(2 * len(cases)), matches)


def test_shared_identifiers_resolve_transitively_to_one_entity(shop, deliver):
    for customer_id in range(1, 301):
        pan = f"AAAAA{(customer_id + 1) // 2:04d}A"
        shop.add("customers", customer_id, email=f"{customer_id // 2}@x.test", pan=pan)
    crosswalk_df = entities.resolve_entities(materialise_profiles(deliver(shop)))
    assert rows(crosswalk_df.drop("customer_id").distinct()) == [(1, 300)]


def test_golden_record_applies_survivorship_rules_per_attribute(
    warehouse, shop, deliver
):
    shared_fields = {"email": "m@x.test"}
    shop.account(
        1,
        "Mira/Voss",
        "1 Elm Rd",
        phone=PHONE,
        created_at="2021-01-01",
        **shared_fields,
    )
    shop.account(
        2, "M/Lund", "2 Oak Rd", "bad", created_at="2022-01-01", **shared_fields
    )
    shop.account(3, "M/", created_at="2023-01-01", **shared_fields)
    golden_df = entities.publish_golden_records(
        warehouse, materialise_profiles(deliver(shop)), "a"
    )
    assert rows(golden_df.drop("first_seen")) == [
        (1, 3, "mira", "lund", "m@x.test", PHONE, None, "2 oak road", None, 2)
    ]
    assert values(warehouse.read(IDENTITY, entities.CROSSWALK), "customer_id") == [
        1,
        2,
        3,
    ]


def test_product_deduplication_requires_same_brand_and_nonempty_tokens(shop, deliver):
    names = ("Red Tall Mug", "mug, RED tall XL", "Tall Mug XL", "Red Mug", "--", "--")
    for product_id, name in enumerate(names, 1):
        shop.add("products", product_id, product_name=name)
    shop.add("products", 7, product_name=names[0], brand_id=2)
    actual = rows(build_canonical_products(deliver(shop).read("products")))
    assert [canonical_id for _, canonical_id, _ in actual] == [1, 1, 1, 4, 5, 6, 7]


def test_learned_matcher_is_accurate_on_held_out_pairs(warehouse, evidence):
    learning.train(warehouse, evidence, "a")
    model = MatchModel.load(warehouse, learning.MODEL_TABLE_NAME)
    held_out_df = learning.score(learning.with_split(evidence), model).where(
        "split = 'test'"
    )
    recall = fraction_matching(held_out_df.where("same_person"), "is_match")
    assert (
        recall > 0.9
        and fraction_matching(held_out_df.where("NOT same_person"), "NOT is_match")
        > 0.9
    )
    metrics = (
        warehouse.log.read().where("table_name = 'matcher_training'").first().details
    )
    assert metrics["recall"] == pytest.approx(recall) and metrics["precision"] > 0.9


def test_held_out_labels_and_row_order_do_not_change_the_model(warehouse, evidence):
    flipped_label = expr("if(first_person_id % 2 = 1, NOT same_person, same_person)")
    perturbed_df = evidence.withColumn("same_person", flipped_label).repartition(5)
    assert learning.train(warehouse, perturbed_df, "a") == learning.train(
        warehouse, evidence, "b"
    )


@pytest.mark.parametrize(
    ("job", "copies", "pairs_listed"),
    [
        (jobs.learned_matcher, 0, 0),
        (jobs.learned_matcher, 20, 190),
        (jobs.probabilistic_review_loop, 0, 0),
        (jobs.probabilistic_review_loop, 20, 190),
    ],
)
def test_probabilities_are_valid_with_empty_or_single_class_training_data(
    spark, shop, deliver, job, copies, pairs_listed
):
    for customer_id in range(copies):
        shop.account(customer_id, "Mira/Voss", phone=PHONE, reviewed_person_id=2)
    probabilities = values(job(spark, deliver(shop).folder), "probability")
    assert len(probabilities) == pairs_listed and all(
        0 <= value <= 1 for value in probabilities
    )


def test_review_loop_is_accurate_on_unreviewed_pairs(spark, folder, evidence):
    result_df = materialize(jobs.probabilistic_review_loop(spark, folder))
    pair_counts_df = result_df.groupBy("right_id").agg(F.sum("pairs"))
    assert rows(pair_counts_df) == rows(evidence.groupBy("right_id").count())
    is_aggregated = "first_decision = 'non_match' AND decision = 'non_match'"
    assert (
        fraction_matching(
            result_df,
            f"if({is_aggregated}, left_id IS NULL, left_id > 0 AND pairs = 1)",
        )
        == 1
    )
    reviewed_df = result_df.where("verdict IS NOT NULL")
    assert (
        fraction_matching(
            reviewed_df, "first_decision = 'review' AND verdict = (decision = 'match')"
        )
        == 1
    )

    decisions_df = evidence.join(result_df, review.PAIR_KEY, "left").fillna(
        {"decision": "non_match"}
    )
    held_out_df = decisions_df.where("verdict IS NULL")
    assert (
        fraction_matching(held_out_df.where("decision = 'match'"), "same_person") > 0.95
    )
    assert (
        fraction_matching(
            held_out_df.where("decision = 'non_match'"), "NOT same_person"
        )
        > 0.9
    )
    assert fraction_matching(result_df, "decision = 'review'") < 0.2


def test_review_verdicts_update_model_weights(evidence):
    unit_weight_df = evidence.withColumn("pairs", lit(1))
    rejection = when(expr("first = 'different' AND email = 'equal'"), False)
    baseline_model = review.estimate(unit_weight_df).model
    updated_model = review.estimate(
        unit_weight_df.withColumn("verdict", rejection)
    ).model
    baseline_weight, updated_weight = (
        model.rivals["housemates"]["email", "equal"]
        for model in (baseline_model, updated_model)
    )
    assert updated_weight < baseline_weight


def test_all_pairs_with_an_uncertain_comparison_pattern_are_queued(
    warehouse, shop, deliver, monkeypatch
):
    for customer_id, name in enumerate(("Anna", "Boris", "Chloe", "Dmitri"), 1):
        shop.account(customer_id, f"{name}/Voss", "1 Elm Rd")
    comparisons_df = compare_candidate_pairs(materialise_profiles(deliver(shop)))
    patterns_df = comparisons_df.withColumn("pairs", lit(1))
    review_all_thresholds = review.TriageThresholds(
        review.estimate(patterns_df).model, review_from=0, match_from=1
    )
    monkeypatch.setattr(review, "estimate", lambda _: review_all_thresholds)
    review.tune(warehouse, patterns_df, comparisons_df, "a")
    queue_df = warehouse.read(IDENTITY, review.QUEUE)
    assert values(queue_df.where("right_id = 4"), "left_id") == [1, 2, 3]


def test_single_class_fallback_ignores_pairs_outside_training_split(
    warehouse, evidence
):
    single_class_df = evidence.where("same_person IS NOT FALSE")
    train_df = single_class_df.where("first_person_id % 2 = 0")
    assert learning.train(warehouse, single_class_df, "a") == learning.train(
        warehouse, train_df, "a"
    )
    log_df = warehouse.log.read().where("table_name = 'matcher_training'")
    assert values(log_df, "details.used_fallback") == [1, 1]


def test_dissimilar_profiles_sharing_a_phone_produce_few_candidates(shop, deliver):
    rng = Random(1)
    for customer_id in range(2_000):
        first, last, street = (
            "".join(rng.choices(ascii_lowercase, k=k)) for k in (6, 9, 12)
        )
        shop.account(
            customer_id, f"{first}/{last}", f"{customer_id} {street} Rd", phone=PHONE
        )
    index_df, probe_df = likeness.build_segments(
        likeness.get_distinct_spellings(load_profiles(deliver(shop)))
    )
    candidates_df = (
        index_df.alias("a")
        .join(probe_df.alias("b"), ["field", *SEGMENT_COLUMNS])
        .where("a.id != b.id")
    )
    assert candidates_df.count() < 3 * 2_000


def test_name_variants_use_first_matching_rule(shop, deliver):
    cases = {
        ("Bob/Voss", "Robert/Voss"): ("nickname", "equal", True),
        ("R/Smith", "Robert/Smyth"): ("initial", "sound", True),
        ("Rob/Müller", "Robert/Miller"): ("short", "sound", True),
        ("Rupert/Ashcraft", "Robert/Asrift"): ("sound", "sound", False),
        ("Émile/Pfister", "Emil/Pister"): ("sound", "sound", False),
        ("Mira/Tymczak", "Mira/Timsak"): ("equal", "sound", False),
        ("Mira/Voss", "Mira/Voss"): None,
        ("Mira/Vo", "Mira/Voss"): None,
        ("明/Voss", "華/Voss"): None,
        ("/Voss", "Mira/Vos"): None,
    }
    for case, names in enumerate(cases):
        for side, name in enumerate(names):
            shop.account(
                2 * case + side, name, "1 Elm Rd", f"{case:06d}", phone=f"555{case:07d}"
            )
    assert rows(find_name_variant_matches(materialise_profiles(deliver(shop)))) == [
        (2 * case, 2 * case + 1, *expected[:2], 100, expected[2])
        for case, expected in enumerate(cases.values())
        if expected
    ]


def test_confirmed_pairs_merge_entities_and_unreviewed_pairs_stay_queued(
    warehouse, shop, deliver
):
    for customer_id, name in enumerate(("Mira", "Mina", "Mila", "Mika"), 1):
        shop.account(customer_id, f"{name}/Voss", "1 Elm Rd")
    profiles_df = materialise_profiles(deliver(shop))
    entities.publish_crosswalk(warehouse, profiles_df, "a")
    pairs.queue_for_review(warehouse, pairs.score_candidate_pairs(profiles_df), "a")
    verdict_rows = [(2, 1, True), (2, 3, True), (1, 3, False)]
    for _ in range(2):
        verdicts_df = warehouse.spark.createDataFrame(
            verdict_rows, [*review.PAIR_KEY, "verdict"]
        )
        verdicts.record_verdicts(warehouse, verdicts_df, "b")
        assert rows(verdicts.apply_verdicts(warehouse, "b")) == [
            *((account_id, account_id, 1, 3, 1, True) for account_id in (1, 2, 3)),
            (4, 4, 4, 1, 3, False),
        ]
    assert values(warehouse.read(IDENTITY, pairs.REVIEW_QUEUE), "right_id") == [4, 4, 4]


def test_master_record_uses_per_attribute_trust_and_weakest_edge_confidence(
    warehouse, shop, deliver
):
    shop.account(1, "Mira/Voss", "1 Elm Rd", phone=PHONE).order(1, customer_id=1)
    shop.account(2, "Mina/Voss", "2 Elm Rd", phone=PHONE, email="m@x.test")
    shop.order(2, customer_id=2, channel="MOBILE_APP").order(3, customer_id=2)
    extracts = deliver(shop.account(3, "M/V", email="m@x.test").account(4, "All/Alone"))
    profiles_df = materialise_profiles(extracts)
    orders_df = extracts.read("shop_orders")
    assert rows(publish_master_records(warehouse, profiles_df, orders_df, "a")) == [
        (1, 88, True, "mira voss", 1, "m@x.test", 2, PHONE, 2, "2 elm road", 2),
        (4, None, False, "all alone", 4, *[None] * 6),
    ]
    assert values(warehouse.read(IDENTITY, DOUBTFUL_ENTITIES), "entity_id") == [1]


def test_incremental_update_merges_and_splits_entities_idempotently(
    warehouse, shop, deliver
):
    shop.account(11, "Mira/Voss", "1 Elm Rd", phone=PHONE).account(15, "Left/Alone")
    shop.account(12, "Mina/Voss", "1 Elm Rd", phone=PHONE)
    shop.account(13, "A/B", email="a@x.test").account(14, "C/D", pan="AAAAA0000A")
    upkeep.initialise_crosswalk(warehouse, materialise_profiles(deliver(shop)), "old")
    changes = Shop().account(
        16, "E/F", email="a@x.test", pan="AAAAA0000A", extract_no=2
    )
    changes.add("customer_addresses", 1, customer_id=12, line1="Quay 77", extract_no=2)
    increment = Increment.of_pull(
        deliver(changes.account(17, "New/Comer", extract_no=2)), 2
    )
    for _ in range(2):
        upkeep.update_crosswalk(warehouse, increment, 2, "new")
        assert rows(warehouse.read(IDENTITY, upkeep.CHANGE_LOG)) == [
            (2, 12, 11, 12, 1, "moved"),
            (2, 14, 14, 13, 3, "moved"),
            (2, 16, None, 13, 3, "joined"),
            (2, 17, None, 17, 1, "created"),
        ]
    crosswalk_df = warehouse.table(IDENTITY, upkeep.LIVE_CROSSWALK).read()
    assert values(crosswalk_df.where("_batch_id = 'old'"), "customer_id") == [15]


def test_confidence_expands_rows_only_for_observed_scores(
    shop, deliver, written_counts
):
    for customer_id in range(20):
        name = ("Mira/Voss", "Mina/Voss")[customer_id % 2]
        shop.account(
            customer_id,
            name,
            "1 Elm Rd",
            f"{customer_id:06d}",
            phone=f"555{customer_id // 2:07d}",
        )
    profiles_df = materialise_profiles(deliver(shop))
    crosswalk_exprs = (
        "customer_id",
        "customer_id DIV 2 * 2 AS entity_id",
        "2L AS entity_size",
    )
    actual = rows(
        compute_entity_confidence(profiles_df, profiles_df.selectExpr(*crosswalk_exprs))
    )
    assert actual == [(entity_id, 91) for entity_id in range(0, 20, 2)]
    assert max(written_counts) == 20


def test_confidence_handles_entity_with_many_spellings(shop, deliver):
    for customer_id, suffix in enumerate(product(ascii_lowercase[:15], repeat=2)):
        shop.account(
            customer_id, f"Mirab{''.join(suffix)}/Voss", "1 Elm Rd", phone=PHONE
        )
    profiles_df = materialise_profiles(deliver(shop))
    crosswalk_df = profiles_df.selectExpr(
        "customer_id", "0L AS entity_id", "225L AS entity_size"
    )
    assert rows(compute_entity_confidence(profiles_df, crosswalk_df)) == [(0, 95)]


def test_rows_replicated_per_block_are_not_broadcast(shop, deliver):
    profiles_df = materialise_profiles(
        deliver(shop.account(1, "Mira/Voss", "1 Elm Rd", phone=PHONE))
    )
    assert "Broadcast" not in explain_plan(pairs.candidate_pairs(profiles_df))


def test_small_phone_blocks_skip_segmentation(shop, deliver, written_counts):
    for customer_id, name in enumerate(("Mira/Voss", "Mina/Voss", "Ravi/Lund")):
        shop.account(customer_id, name, "1 Long Elm Rd", phone=PHONE)
    crosswalk_df = entities.resolve_entities(materialise_profiles(deliver(shop)))
    assert rows(crosswalk_df) == [(0, 0, 2), (1, 0, 2), (2, 2, 1)]
    assert max(written_counts) == 3
