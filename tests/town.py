"""Synthetic labelled accounts: duplicates, distinct people sharing a household, and junk records."""

from __future__ import annotations

from itertools import count
from random import Random

from tests.shop import Shop

SYLLABLES = ("ka", "mi", "ro", "té", "lu", "sha", "vin", "dor", "pe", "zu", "bha", "नि")
NUM_HOUSEHOLDS = 400


def build_household_shop() -> Shop:
    shop = Shop()
    rng = Random(3)
    account_ids = count(1)
    person_ids = count(1)

    def random_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=3))

    def random_phone() -> str:
        return f"555{rng.randrange(10**7):07d}"

    for household_id in range(NUM_HOUSEHOLDS):
        last_name = random_word()
        street = f"{household_id} {random_word()} Rd"
        home_phone = random_phone()
        for _ in range(rng.choice((1, 2))):
            first_name = random_word()
            person_id = next(person_ids)
            nickname = random_word()
            name_variants = (
                nickname,
                *(
                    first_name,
                    first_name.upper(),
                    f"{first_name[0]}.",
                    f" {first_name[:-1]}",
                )
                * 4,
            )
            emails = (f"{person_id}@x.test",) * 3 + (
                f"home{household_id}@x.test",
                "n/a",
            )
            for name_variant in (
                first_name,
                *rng.choices(name_variants, k=rng.choice((0, 1))),
            ):
                shop.account(
                    next(account_ids),
                    f"{name_variant}/{last_name}",
                    rng.choice((street, street, street.lower(), None)),
                    f"{100_000 + household_id % 40}",
                    phone=rng.choice(
                        (home_phone, home_phone, random_phone(), "0000000000")
                    ),
                    email=rng.choice((*emails, f"{random_word()}@x.test")),
                    reviewed_person_id=rng.choice((None, *[person_id] * 9)),
                )
        if household_id % 50 == 0:
            shop.account(next(account_ids), "/?", "--", phone=home_phone)
    return shop
