"""Synthetic shop data covering extract edge cases: late-arriving, duplicate and orphaned rows,
skewed keys, ties, unusual text and boundary timestamps. The text is intentionally malformed.
"""

from __future__ import annotations

from decimal import Decimal
from random import Random

from tests.shop import Shop

TIMESTAMPS = (
    "2017-10-15 00:30:00",  # Nonexistent local time in America/Sao_Paulo (DST gap).
    "2017-12-31 23:59:59.999999",
    "2018-01-01 00:00:00",
    "2018-02-17 23:30:00",  # Ambiguous local time in America/Sao_Paulo (DST overlap).
    "2019-09-02 12:00:00",
    "2019-09-03 00:00:00",
    "2020-02-22 23:59:56.999999",
    "2020-02-22 23:59:57",
    "2020-02-29 23:59:57",
)
TEXTS = (
    "",
    " ",
    "NULL",
    " padded ",
    'a "quote", a \\',
    "two\nlines\r\n",
    "Zoë",
    "😀",
    "ｚ",
    "007",
)
CHANNELS = ("WEB", "KIOSK", "web", "", "😀|", "ｚ")
ORDER_STATUSES = (
    "DELIVERED",
    "DELIVERED",
    "PLACED",
    "CANCELLED",
    "RETURNED",
    "cancelled",
    "",
)
CART_STATUSES = (
    "ACTIVE",
    "ABANDONED",
    "CONVERTED",
    "CONVERTED",
    "EXPIRED",
    "",
    "Converted",
)
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REFUNDED", "DISPUTED")
AMOUNTS = ("0", "0.01", "-0.50", "0.50", "19.99", "100", "-250.25", "99999999.99")
RATES = ("0", "0.0500", "0.1250", "0.1249", "0.1800")
DATES = ("2017-01-01", "2018-01-01", "2019-09-03", "2026-01-31", "2026-02-01")
FIRST_NAMES = (
    "Zoë",
    "Zoe\u0308",
    " ZOE ",
    "Z.",
    "Ravi",
    "Ravvi",
    "Ra-vi",
    "रवि",
    "𝓡avi",
    "?",
    "",
)
LAST_NAMES = ("Malk", "malk ", "Malek", "Ma", "M", "O'Nix", "Ónix", "-")
STREETS = (
    "1, Elm Rd.",
    "1 elm road",
    "1 Elm St st",
    "Apt 2, Strd Lane",
    "12 Elms Rd",
    "...",
)
PINCODES = ("110011", "110011", "000000", "11001", "110011\n", "१२३४५६")
WORDS = ("Red", "red", "Mug", "Café", "Cafe\u0301", "XL", "2", "set", "Tall", "--")
CROWDED_ROWS, CROWDED_BLOCK = 2_300, 260


def build_edge_case_shop(seed: int = 7) -> Shop:
    shop, random = Shop(), Random(seed)
    for add_rows in (
        _add_code_lists,
        _add_catalogue,
        _add_accounts,
        _orders,
        _add_payments,
        _add_carts,
    ):
        add_rows(shop, random)
    return shop


def _pick_extract_no(random: Random, row_id: int, num_rows: int) -> int:
    """Return an extract number that increases with the row id, with some rows arriving late."""
    return min(3, 1 + 3 * row_id // (num_rows + 1) + (random.random() < 0.1))


def _versions(
    shop: Shop, random: Random, table: str, num_rows: int, generate_row
) -> None:
    for row_id in range(1, num_rows + 1):
        first_extract_no = _pick_extract_no(random, row_id, num_rows)
        for extract_no in range(first_extract_no, 4):
            if extract_no == first_extract_no or random.random() < 0.3:
                values = generate_row(row_id)
                for _ in range(random.choice((1, 1, 1, 2))):
                    shop.add(table, row_id, extract_no=extract_no, **values)


def _add_code_lists(shop: Shop, random: Random) -> None:
    list_names = (
        "states",
        "cities",
        "categories",
        "brands",
        "attributes",
        "attribute_values",
    )
    for code_id in range(1, 37):
        entry = {
            "list_name": list_names[code_id % len(list_names)],
            "label": random.choice(TEXTS),
        }
        shop.add(
            "code_lists", code_id, parent_id=random.choice((None, 6, 12, 13)), **entry
        )


def _add_catalogue(shop: Shop, random: Random) -> None:
    for product_id in range(1, 121):
        shop.add(
            "products",
            product_id,
            category_id=random.choice((2, 2, 2, 8, 14, 20, 26, 32, 3, 99)),
            brand_id=random.choice((3, 3, 99)),
            product_name=" ".join(random.choices(WORDS, k=random.randint(0, 9))),
            description=random.choice((None, *TEXTS)),
            is_active=random.choice((0, 1, -1, 2)),
            extract_no=_pick_extract_no(random, product_id, 120),
        )
    for variant_id in range(1, 41):
        shop.add(
            "product_variants",
            variant_id,
            product_id=random.choice((999, *range(1, 25))),
            sku=random.choice(TEXTS),
            is_active=random.choice((0, 1, 7)),
            extract_no=_pick_extract_no(random, variant_id, 40),
        )
        for attribute_id in random.sample((4, 10, 16, 5), random.randint(0, 3)):
            values = {
                "attribute_id": attribute_id,
                "attribute_value_id": random.choice((5, 11, 4)),
            }
            shop.add("variant_attribute_values", variant_id + 1, **values)
    for _ in range(90):
        shop.add(
            "product_tax_profiles",
            random.randint(1, 20),
            hsn_code=random.choice(TEXTS),
            gst_rate=random.choice(RATES),
            effective_from=random.choice(DATES),
            effective_to=random.choice((None, None, *DATES)),
        )


def _add_accounts(shop: Shop, random: Random) -> None:
    for customer_id in range(1, 151):
        contact_id = random.randint(0, 250)
        email = f"u{contact_id}@x.test"
        shop.account(
            customer_id,
            f"{random.choice(FIRST_NAMES)}/{random.choice(LAST_NAMES)}",
            email=random.choice(("n/a", "", email, f" {email.upper()}", f"\t{email}")),
            phone=random.choice(
                ("", "0000000000", "123", f"+99 (55500) 000-{contact_id % 40:02d}")
            ),
            pan=random.choice(
                (None, "", "short", f" aaaaa{random.randint(0, 40):04d}a")
            ),
            created_at=random.choice(TIMESTAMPS),
            extract_no=_pick_extract_no(random, customer_id, 150),
            reviewed_person_id=random.choice((None, random.randint(1, 30))),
        )
    for address_id in range(1, 301):
        shop.add(
            "customer_addresses",
            address_id,
            customer_id=random.randint(1, 160),
            line1=random.choice(STREETS * 4 + TEXTS),
            line2=random.choice((None, *TEXTS)),
            city_id=random.choice((1, 7, 13, 2, 99)),
            pincode=random.choice(PINCODES),
            is_default=random.choice((0, 1, 1, -1)),
            extract_no=_pick_extract_no(random, address_id, 300),
        )
    for customer_id in range(1_000, 1_000 + CROWDED_BLOCK):
        random_name = "".join(random.choices("aeioulmnrst", k=6))
        names = (
            "Kim/Lee",
            "Kim/Lea",
            "Bartholomew/Lee",
            f"{random_name}/{random_name[:3]}",
        )
        contact = {"phone": "5550001234", "extract_no": random.choice((1, 1, 2, 3))}
        shop.account(
            customer_id,
            random.choice(names),
            f"{customer_id} {random_name} st",
            **contact,
        )


def _orders(shop: Shop, random: Random) -> None:
    def generate_order(_: int) -> dict:
        return {
            "order_number": random.choice(TEXTS),
            "customer_id": random.choice((None, 5, random.randint(1, 160))),
            "shipping_address_id": random.randint(1, 320),
            "order_datetime": random.choice(TIMESTAMPS),
            "channel": random.choice(CHANNELS),
            "order_status": random.choice(ORDER_STATUSES),
            "grand_total": random.choice(AMOUNTS),
        }

    _versions(shop, random, "shop_orders", 90, generate_order)
    order_ids = [44] * CROWDED_ROWS + random.choices(range(1, 96), k=200)
    random.shuffle(order_ids)
    for line_id, order_id in enumerate(order_ids, 1):
        taxable = Decimal(random.choice(AMOUNTS))
        tax = random.choice((0, 1))
        shop.add(
            "order_items",
            line_id,
            order_id=order_id,
            product_id=3 if order_id == 44 else random.randint(1, 24),
            variant_id=7 if order_id == 44 else random.randint(1, 44),
            gst_rate=random.choice(RATES),
            qty=random.choice((1, 2, 3, 0, -1, 2**31 - 1)),
            line_taxable=taxable,
            igst_line=tax,
            gst_line_total=random.choice((tax, tax, 2)),
            line_total=taxable + tax,
            extract_no=_pick_extract_no(random, line_id, len(order_ids)),
        )


def _add_payments(shop: Shop, random: Random) -> None:
    def generate_payment(_: int) -> dict:
        return {
            "order_id": random.randint(1, 99),
            "payment_method": random.choice(("UPI", "CARD", "upi", "")),
            "payment_status": random.choice(PAYMENT_STATUSES),
            "amount": random.choice(AMOUNTS),
            "gateway_ref": random.choice((None, *TEXTS)),
            "paid_at": random.choice((None, "2021-01-01", *TIMESTAMPS)),
        }

    _versions(shop, random, "payments", 110, generate_payment)


def _add_carts(shop: Shop, random: Random) -> None:
    def pick_updated_at(row_id: int, num_rows: int) -> str:
        return TIMESTAMPS[
            min(
                len(TIMESTAMPS) - 1,
                row_id * 6 // num_rows + random.choice((0, 0, 0, 1)),
            )
        ]

    def generate_cart(cart_id: int) -> dict:
        return {
            "customer_id": random.choice((None, random.randint(1, 160))),
            "created_at": random.choice(TIMESTAMPS),
            "updated_at": pick_updated_at(random.choice((cart_id, cart_id + 20)), 120),
            "channel": random.choice(CHANNELS),
            "cart_status": random.choice(CART_STATUSES),
            "abandoned_at": random.choice((None, "2016-12-31", *TIMESTAMPS)),
            "converted_order_id": random.choice((None, 44, random.randint(1, 99))),
        }

    def generate_cart_item(line_id: int) -> dict:
        return {
            "cart_id": 9 if random.random() < 0.85 else random.randint(1, 125),
            "variant_id": random.randint(1, 44),
            "qty": random.choice((0, 1, 2, 500)),
            "unit_price": random.choice(AMOUNTS),
            "discount_amount": random.choice(AMOUNTS),
            "updated_at": pick_updated_at(
                random.choice((line_id, line_id + 500)), 3_000
            ),
        }

    _versions(shop, random, "carts", 120, generate_cart)
    _versions(shop, random, "cart_items", 3_000, generate_cart_item)
