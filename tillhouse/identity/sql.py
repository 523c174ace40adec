"""DuckDB reference queries for the entity resolution tests. These use all-pairs comparison."""

from __future__ import annotations

from tillhouse.silver.sql import DIM_CUSTOMER, FACT_ORDER_ITEMS
from tillhouse.sources.sql import VALID, current, money


def _tokenise(column: str) -> str:
    return rf"regexp_extract_all(lower(nfc_normalize({column})), '[\p{{L}}\p{{M}}\p{{Nd}}]+')"


def _join_words(words: str) -> str:
    return f"nullif(array_to_string({words}, ' '), '')"


def _similarity_points(column: str, weight: int) -> str:
    """Score similarity, mapping each character to one byte as DuckDB's Levenshtein is bytewise."""
    a, b = f"a.{column}", f"b.{column}"
    encoded = [
        f"array_to_string([chr(list_position(list_sort(list_distinct(split({a} || {b}, ''))), c))"
        f" FOR c IN split({text}, '')], '')"
        for text in (a, b)
    ]
    max_length = f"greatest(length({a}), length({b}))"
    return f"coalesce({weight} * ({max_length} - levenshtein({', '.join(encoded)})) // {max_length}, 0)::INT"


def _connected_components(nodes: str, links: str) -> str:
    return f"""
        WITH RECURSIVE links (a, b) AS MATERIALIZED ({links}),
        edges AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
        reached (node, other) AS (
            SELECT id, id FROM ({nodes}) AS nodes (id)
            UNION SELECT node, b FROM reached JOIN edges ON a = other)
        SELECT node, min(other) AS component, count(*) AS size FROM reached GROUP BY node"""


def _latest_value(column: str, required_column: str = "", preferring: str = "") -> str:
    return f"""first({column} ORDER BY {preferring} created_at DESC, customer_id DESC)
               FILTER ({required_column or column} IS NOT NULL)"""


def _count_matching_pairs(columns: str) -> str:
    return f"""(SELECT count(*) FROM labelled AS a JOIN labelled AS b USING ({columns})
                WHERE a.customer_id < b.customer_id)"""


def _most_trusted_value(
    alias: str, value: str, primary_channel: str, secondary_channel: str
) -> str:
    order = f"""ORDER BY CASE channel WHEN '{primary_channel}' THEN 1 WHEN '{secondary_channel}' THEN 2 ELSE 3 END,
                created_at DESC, customer_id DESC) FILTER ({value} IS NOT NULL)"""
    return f"first({value} {order} AS {alias}, first(customer_id {order} AS {alias}_source_id"


def _as_of_extract(extract_no: int, query: str) -> str:
    return f"""(WITH customers AS (FROM main.customers WHERE extract_no <= {extract_no}),
        customer_addresses AS (FROM main.customer_addresses WHERE extract_no <= {extract_no})
        FROM ({query}))"""


ADDRESS_WORDS = f"""[
    CASE w WHEN 'rd' THEN 'road' WHEN 'st' THEN 'street' WHEN 'apt' THEN 'apartment' ELSE w END
    FOR w IN {_tokenise("default_line1")}]"""
PROFILES = f"""
    SELECT customer_id, {_join_words(_tokenise("first_name"))} AS first_norm,
           {_join_words(_tokenise("last_name"))} AS last_norm,
           CASE WHEN email LIKE '%@%' THEN lower(trim(email, ' ')) END AS email_norm,
           CASE WHEN length(trim(pan, ' ')) = 10 THEN upper(trim(pan, ' ')) END AS pan_norm,
           CASE WHEN length(digits) = 10 AND digits <> repeat(digits[1], 10) THEN digits END
               AS phone_norm,
           {_join_words(ADDRESS_WORDS)} AS address_norm,
           CASE WHEN default_pincode SIMILAR TO '[0-9]{{6}}' THEN default_pincode END AS pincode
    FROM (SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits
          FROM ({DIM_CUSTOMER}))"""
EXACT_MATCHES = " UNION ALL ".join(
    f"""SELECT customer_id, '{rule}' AS rule,
               min(customer_id) OVER (PARTITION BY {rule}_norm) AS anchor_id,
               count(*) OVER (PARTITION BY {rule}_norm) AS group_size
        FROM ({PROFILES}) WHERE {rule}_norm IS NOT NULL QUALIFY group_size > 1"""
    for rule in ("email", "pan")
)
CANDIDATE_PAIRS = f"""
    WITH p AS MATERIALIZED (SELECT *, left(last_norm, 2) AS prefix FROM ({PROFILES}))
    SELECT left_id, right_id, bool_or(by_area) AS by_area, bool_or(NOT by_area) AS by_phone
    FROM (SELECT a.customer_id, b.customer_id, true FROM p AS a JOIN p AS b USING (pincode, prefix)
          UNION ALL
          SELECT a.customer_id, b.customer_id, false FROM p AS a JOIN p AS b USING (phone_norm)
         ) AS pairs (left_id, right_id, by_area)
    WHERE left_id < right_id GROUP BY 1, 2"""
SCORED_PAIRS = f"""
    SELECT *, first_points + last_points + address_points + phone_points AS score,
           CASE WHEN score >= 80 THEN 'match' WHEN score >= 60 THEN 'review' ELSE 'non_match' END
               AS decision
    FROM (SELECT left_id, right_id, {_similarity_points("first_norm", 35)} AS first_points,
                 {_similarity_points("last_norm", 20)} AS last_points,
                 {_similarity_points("address_norm", 25)} AS address_points,
                 if(by_phone, 20, 0) AS phone_points
          FROM ({CANDIDATE_PAIRS})
          JOIN ({PROFILES}) AS a ON a.customer_id = left_id
          JOIN ({PROFILES}) AS b ON b.customer_id = right_id)"""
ACCOUNT_LINKS = f"""
    SELECT customer_id, anchor_id FROM ({EXACT_MATCHES})
    UNION SELECT left_id, right_id FROM ({SCORED_PAIRS}) WHERE decision = 'match'"""
CROSSWALK = f"""
    SELECT node AS customer_id, component AS entity_id, size AS entity_size
    FROM ({_connected_components("SELECT customer_id FROM customers", ACCOUNT_LINKS)})"""
GOLDEN_RECORDS = f"""
    SELECT entity_id, count(*) AS accounts, min(created_at) AS first_seen,
           {_latest_value("first_norm", preferring="length(first_norm) DESC,")} AS first_name,
           {_latest_value("last_norm")} AS last_name, {_latest_value("email_norm")} AS email,
           {_latest_value("phone_norm")} AS phone, {_latest_value("pan_norm")} AS pan,
           {_latest_value("address_norm")} AS address, {_latest_value("pincode", "address_norm")} AS pincode,
           {_latest_value("customer_id", "address_norm")} AS address_source_id
    FROM ({CROSSWALK}) JOIN ({PROFILES}) USING (customer_id) JOIN customers USING (customer_id)
    GROUP BY 1"""
SINGLE_CUSTOMER_VIEW = f"""
    SELECT entity_id, count(DISTINCT customer_id) AS accounts,
           count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buying_accounts,
           count(DISTINCT order_id) AS total_orders, {money("line_total")} AS net_revenue,
           min(order_datetime)::DATE AS first_order_date,
           max(order_datetime)::DATE AS last_order_date
    FROM ({CROSSWALK}) LEFT JOIN ({FACT_ORDER_ITEMS} WHERE {VALID}) USING (customer_id)
    GROUP BY 1"""
MATCH_QUALITY = " UNION ALL ".join(
    f"""(WITH customers AS (FROM main.customers WHERE extract_no <= {extract_no}),
         customer_addresses AS (FROM main.customer_addresses WHERE extract_no <= {extract_no}),
         resolved AS MATERIALIZED (FROM ({CROSSWALK}) JOIN customers USING (customer_id)),
         labelled AS (FROM resolved WHERE reviewed_person_id IS NOT NULL)
         SELECT *, correct_pairs / nullif(predicted_pairs, 0) AS pair_precision,
                correct_pairs / nullif(true_pairs, 0) AS pair_recall
         FROM (SELECT {extract_no} AS extract_no, count(*) AS accounts,
                      count(DISTINCT entity_id) AS entities,
                      {_count_matching_pairs("reviewed_person_id")} AS true_pairs,
                      {_count_matching_pairs("entity_id")} AS predicted_pairs,
                      {_count_matching_pairs("reviewed_person_id, entity_id")} AS correct_pairs
               FROM resolved))""" for extract_no in (1, 2, 3)
)
CANDIDATE_BLOCKS = f"""
    SELECT *, count(*) OVER block AS block_size, min(customer_id) OVER block AS anchor_id
    FROM (SELECT customer_id, unnest(['area', 'phone']) AS rule,
                 unnest([pincode || '|' || left(last_norm, 2), phone_norm]) AS block_key
          FROM ({PROFILES}))
    WHERE block_key IS NOT NULL WINDOW block AS (PARTITION BY rule, block_key)"""
ENTITY_CHANGES = " UNION ALL ".join(
    f"""(SELECT {extract_no} AS extract_no, customer_id, old.entity_id AS old_entity_id, new.entity_id,
                new.entity_size,
                CASE WHEN old.entity_id IS NOT NULL THEN 'moved'
                     WHEN count(old.entity_id) OVER (PARTITION BY new.entity_id) > 0 THEN 'joined'
                     ELSE 'created' END AS change
         FROM {_as_of_extract(extract_no, CROSSWALK)} AS new
         LEFT JOIN {_as_of_extract(extract_no - 1, CROSSWALK)} AS old USING (customer_id)
         QUALIFY old.entity_id IS DISTINCT FROM new.entity_id)"""
    for extract_no in (2, 3)
)
REVIEWED_LINKS = (
    f"{ACCOUNT_LINKS} UNION SELECT left_id, right_id FROM queue WHERE verdict"
)
REVIEWED_CROSSWALK = f"""
    WITH queue AS MATERIALIZED (
        SELECT left_id, right_id, a.reviewed_person_id = b.reviewed_person_id AS verdict
        FROM ({SCORED_PAIRS})
        JOIN customers AS a ON a.customer_id = left_id
        JOIN customers AS b ON b.customer_id = right_id
        WHERE decision = 'review'),
    reviewed AS MATERIALIZED ({_connected_components("SELECT customer_id FROM customers", REVIEWED_LINKS)}),
    placed AS MATERIALIZED (
        SELECT queue.*, a.component AS home, a.component = b.component AS together
        FROM queue JOIN reviewed AS a ON a.node = left_id JOIN reviewed AS b ON b.node = right_id)
    SELECT customer_id, auto.entity_id AS auto_entity_id, component AS entity_id,
           size AS entity_size,
           (SELECT count(*) FROM placed
            WHERE node IN (left_id, right_id) AND verdict IS NULL AND NOT together) AS open_reviews,
           component IN (SELECT home FROM placed WHERE together AND NOT verdict) AS has_conflict
    FROM ({CROSSWALK}) AS auto JOIN reviewed ON node = customer_id"""
CONFIDENCES = f"""
    WITH RECURSIVE links (a, b, score) AS MATERIALIZED (
        SELECT customer_id, anchor_id, 100 FROM ({EXACT_MATCHES})
        UNION SELECT left_id, right_id, score FROM ({SCORED_PAIRS}) WHERE decision = 'match'),
    edges AS MATERIALIZED (FROM links UNION SELECT b, a, score FROM links),
    paths (entity_id, node, weakest) AS (
        SELECT entity_id, entity_id, 100 FROM crosswalk
        UNION SELECT entity_id, b, least(weakest, score) FROM paths JOIN edges ON a = node)
    SELECT entity_id, min(best) AS confidence
    FROM (SELECT entity_id, node, max(weakest) AS best FROM paths GROUP BY ALL)
    WHERE node <> entity_id GROUP BY 1"""
MASTER_RECORDS = f"""
    WITH crosswalk AS MATERIALIZED ({CROSSWALK})
    SELECT entity_id, confidence, coalesce(confidence < 90, false) AS needs_review,
           {_most_trusted_value("name", "(first_norm || ' ' || last_norm)", "WEB", "MOBILE_APP")},
           {_most_trusted_value("email", "email_norm", "WEB", "MOBILE_APP")},
           {_most_trusted_value("phone", "phone_norm", "MOBILE_APP", "WEB")},
           {_most_trusted_value("address", "address_norm", "MOBILE_APP", "WEB")}
    FROM crosswalk JOIN ({PROFILES}) USING (customer_id) JOIN customers USING (customer_id)
    LEFT JOIN (SELECT customer_id, arg_min(channel, order_id) AS channel
               FROM {current("shop_orders")} GROUP BY 1) USING (customer_id)
    LEFT JOIN ({CONFIDENCES}) USING (entity_id)
    GROUP BY 1, 2"""
PRODUCT_LINKS = f"""
    WITH p AS (SELECT *, list_distinct({_tokenise("product_name")}) AS words FROM products)
    SELECT a.product_id, b.product_id FROM p AS a JOIN p AS b USING (brand_id, category_id)
    WHERE len(a.words) > 0
        AND 4 * len(list_intersect(a.words, b.words)) >= 3 * list_unique(a.words || b.words)"""
CANONICAL_PRODUCTS = f"""
    SELECT node AS product_id, component AS canonical_product_id, size AS group_size
    FROM ({_connected_components("SELECT product_id FROM products", PRODUCT_LINKS)})"""
