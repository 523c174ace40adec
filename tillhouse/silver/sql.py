"""DuckDB reference queries used to test the star schema."""

from __future__ import annotations

from tillhouse.sources.sql import code_list, current, money


def order_lines_sql(extract_filter: str = "true") -> str:
    return f"""
        SELECT order_item_id, order_id, order_number, order_datetime, order_status, channel,
               customer_id, variant_id, hsn_code, round(gst_rate, 2)::DECIMAL(5, 2) AS gst_rate,
               qty, unit_price_taxable, line_taxable, discount_line, cgst_line, sgst_line,
               igst_line, gst_line_total, line_total
        FROM {current("order_items", extract_filter)}
        JOIN {current("shop_orders", extract_filter)} USING (order_id)"""


DIM_CUSTOMER_ADDRESS = """
    SELECT * EXCLUDE (extract_no) REPLACE (is_default <> 0 AS is_default) FROM customer_addresses"""
DIM_CUSTOMER = """
    SELECT c.customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
           email, phone, pan, gstin, c.created_at, address_id AS default_address_id,
           line1 AS default_line1, line2 AS default_line2, city_id AS default_city_id,
           pincode AS default_pincode
    FROM customers AS c
    LEFT JOIN customer_addresses AS a ON a.customer_id = c.customer_id AND is_default <> 0
    QUALIFY row_number() OVER (PARTITION BY c.customer_id ORDER BY address_id) = 1"""
DIM_PRODUCT = f"""
    SELECT variant_id, p.product_id, product_name, description, category_id,
           category.label AS category_name, brand_id, brand.label AS brand_name, hsn_code,
           round(t.gst_rate, 2)::DECIMAL(5, 2) AS gst_rate, sku, mrp, selling_price,
           p.is_active <> 0 AS product_is_active, v.is_active <> 0 AS variant_is_active,
           p.created_at AS product_created_at, v.created_at AS variant_created_at
    FROM product_variants AS v
    JOIN products AS p ON p.product_id = v.product_id
    LEFT JOIN {code_list("categories")} AS category ON category.code_id = category_id
    LEFT JOIN {code_list("brands")} AS brand ON brand.code_id = brand_id
    LEFT JOIN product_tax_profiles AS t ON t.product_id = p.product_id
        AND effective_from <= '2026-01-31' AND coalesce(effective_to > '2026-01-31', true)
    QUALIFY row_number() OVER (
        PARTITION BY variant_id ORDER BY effective_from DESC, t.gst_rate DESC, hsn_code DESC) = 1"""
DIM_VARIANT_ATTRIBUTE = f"""
    SELECT variant_id, attribute_id, a.label AS attribute_name, attribute_value_id,
           v.label AS value_text
    FROM variant_attribute_values
    JOIN {code_list("attributes")} AS a ON a.code_id = attribute_id
    JOIN {code_list("attribute_values")} AS v ON v.code_id = attribute_value_id"""
FACT_ORDER_ITEMS = order_lines_sql()
FACT_PAYMENTS = f"SELECT * EXCLUDE (extract_no) FROM {current('payments')}"
FACT_CART_ITEMS = f"""
    SELECT cart_item_id, cart_id, customer_id, cart_status, channel, created_at AS cart_created_at,
           c.updated_at AS cart_updated_at, abandoned_at, converted_order_id, variant_id, qty,
           unit_price, discount_amount, added_at, i.updated_at
    FROM {current("cart_items")} AS i JOIN {current("carts")} AS c USING (cart_id)"""

STAR_TABLES = {
    "dim_customer_address": DIM_CUSTOMER_ADDRESS,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_variant_attribute": DIM_VARIANT_ATTRIBUTE,
    "fact_order_items": FACT_ORDER_ITEMS,
    "fact_payments": FACT_PAYMENTS,
    "fact_cart_items": FACT_CART_ITEMS,
}
CART_LINE_VALUE = "qty * unit_price::DECIMAL(20, 2) - discount_amount"

ORDER_VERSIONS = """(SELECT DISTINCT order_id, extract_no, order_status, channel, customer_id,
    order_datetime, grand_total FROM shop_orders)"""
PREVIOUS_VERSION_JOIN = f"""{ORDER_VERSIONS} n ASOF LEFT JOIN {ORDER_VERSIONS} o
    ON n.order_id = o.order_id AND n.extract_no > o.extract_no"""

ORDER_HISTORY = f"""
    WITH opened AS (
        SELECT n.* FROM {PREVIOUS_VERSION_JOIN}
        WHERE o.order_id IS NULL OR n.order_status <> o.order_status OR n.channel <> o.channel
           OR n.customer_id IS DISTINCT FROM o.customer_id
           OR n.order_datetime <> o.order_datetime OR n.grand_total <> o.grand_total)
    SELECT order_id, (count(*) FILTER (b.extract_no <= a.extract_no))::INT AS version,
           a.order_status, a.channel, a.customer_id, a.order_datetime, a.grand_total,
           a.extract_no AS valid_from,
           min(b.extract_no) FILTER (b.extract_no > a.extract_no) AS valid_to
    FROM opened a JOIN opened b USING (order_id) GROUP BY ALL"""

ORDER_STATUS_TRANSITIONS = f"""
    SELECT n.extract_no, o.order_status AS from_status, n.order_status AS to_status,
           count(*) AS orders, {money("n.grand_total")} AS order_value
    FROM {PREVIOUS_VERSION_JOIN} WHERE n.order_status IS DISTINCT FROM o.order_status GROUP BY ALL"""
