"""DuckDB reference queries used to test the final output of the streaming jobs."""

from __future__ import annotations

from tillhouse.identity.sql import EXACT_MATCHES, SCORED_PAIRS
from tillhouse.rollups.sql import DAILY_CHANNEL_REVENUE
from tillhouse.silver.sql import FACT_ORDER_ITEMS
from tillhouse.sources.sql import VALID, current, money

# The final output must match a batch rebuild, regardless of micro-batch boundaries.
STREAMED_REVENUE = DAILY_CHANNEL_REVENUE
PAYMENT_POSITIONS = f"""
    SELECT order_id, order_status, grand_total, count(payment_id) AS payments,
           {money("amount", "payment_status = 'SUCCESS'")} AS success_amount,
           {money("amount", "payment_status = 'REFUNDED'")} AS refunded_amount
    FROM {current("shop_orders")} FULL JOIN {current("payments")} USING (order_id)
    GROUP BY 1, 2, 3"""
ARRIVAL_DECISIONS = f"""
    WITH scored AS MATERIALIZED ({SCORED_PAIRS}),
    known AS (SELECT customer_id AS best_id FROM customers WHERE extract_no = 1),
    exact AS ({EXACT_MATCHES}),
    offers (customer_id, best_id, score) AS (
        SELECT left_id, right_id, score FROM scored
        UNION ALL SELECT right_id, left_id, score FROM scored
        UNION ALL SELECT a.customer_id, b.customer_id, 100
                  FROM exact AS a JOIN exact AS b USING (rule, anchor_id))
    SELECT customer_id, best_id, score,
           CASE WHEN score >= 80 THEN 'match' WHEN score >= 60 THEN 'review' ELSE 'new' END
               AS decision
    FROM customers
    LEFT JOIN (FROM offers JOIN known USING (best_id)) USING (customer_id)
    WHERE extract_no > 1
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, best_id) = 1"""

# The exact counts that the sketches estimate.
EXACT_DAILY_AUDIENCE = f"""
    SELECT order_datetime::DATE AS day, count(*) AS lines, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers
    FROM ({FACT_ORDER_ITEMS}) WHERE {VALID} GROUP BY 1"""
