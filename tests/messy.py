"""Generate random ledger data dominated by edge cases. All names and contacts are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

from ledgerwatch.functions.times import DEFAULT_AS_OF
from tests.builders import money

NAMES = ["Asha", "asha", "Asha ", "René", "René", "रवि", "Kim", None]
METHOD_TYPES = [
    "UPI",
    "WALLET",
    "NET_BANKING",
    "DEBIT_CARD",
    "CREDIT_CARD",
    "upi",
    "WALLET ",
]
REASONS = [
    "UPI > 1 Lakh",
    "Wallet > 10K",
    "Card > 10 Lakh",
    "Blocked account used",
    "other",
    None,
]
SMALL_AMOUNTS = [
    "-50",
    "-0.01",
    "0",
    "0.01",
    "50",
    "50",
    "50",
    "99.99",
    "100",
    "250.55",
]
LIMITS = ["10000", "50000", "100000", "1000000", "1800000"]
LARGE_AMOUNTS = [*LIMITS, *(f"{limit}.01" for limit in LIMITS)]
# A status holds 20 code points, so the emoji string fits even though each takes two UTF-16 units.
EDGE_CASE_STRINGS = [None, "", " ", "\U0001f600" * 20, "x" * 21]

USER_IDS = range(1, 16)
ACCOUNT_IDS = range(2**40, 2**40 + 60)
METHOD_IDS = range(500, 540)
HOT_ACCOUNT_ID = ACCOUNT_IDS[7]
UNKNOWN_ID = 999


def generate_messy_tables(seed: int, size: int = 600) -> dict[str, list[tuple]]:
    """Generate rows for every table. Ledger tables satisfy their constraints; feeds often do not."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_account() -> int:
        return (
            HOT_ACCOUNT_ID
            if rng.random() < 0.33
            else ACCOUNT_IDS[int(rng.random() ** 3 * 55)]
        )

    def random_amount():
        return money(choice(LARGE_AMOUNTS if rng.random() < 0.25 else SMALL_AMOUNTS))

    def random_timestamp(lookback_hours: int, null_rate: float = 0.05):
        offset = timedelta(
            hours=rng.randint(-lookback_hours, 1),
            seconds=choice([-1, 0, 0, 0, 1, 1800]),
        )
        return None if rng.random() < null_rate else DEFAULT_AS_OF + offset

    def maybe_corrupt(value, *invalid_values):
        return choice([None, *invalid_values]) if rng.random() < 0.08 else value

    def random_text(*candidates):
        return choice(EDGE_CASE_STRINGS) if rng.random() < 0.3 else choice(candidates)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)

    def random_account_pair() -> tuple:
        return maybe_corrupt(random_account(), UNKNOWN_ID), maybe_corrupt(
            random_account(), UNKNOWN_ID
        )

    def random_owner():
        return maybe_corrupt(rng.randint(1, 45))

    txn_ids = rng.sample(range(-50, size * 3), size)
    flagged_ids = rng.sample(txn_ids, size // 12)
    balances = [None, 0, 0, 60, 500, 150_000, 3_000_000, 20_000_000]
    statuses = ["ACTIVE", "ACTIVE", "ACTIVE", "BLOCKED", "blocked", "BLOCKED ", None]
    verdicts = ["Pending", "Pending", "pending", "Confirmed", "Cleared", None]
    tables = {
        "app_users": [
            (key, choice(NAMES), f"{key % 9}@example.com", None) for key in USER_IDS
        ],
        "accounts": [
            (
                key,
                maybe_corrupt(choice(USER_IDS[:-2])),
                money(choice(balances)),
                choice(statuses),
            )
            for key in ACCOUNT_IDS
        ],
        "payment_methods": [
            (
                key,
                choice(USER_IDS),
                choice(METHOD_TYPES),
                choice(["ACTIVE", "ACTIVE", "INACTIVE", None]),
            )
            for key in METHOD_IDS
        ],
        "transfers": [
            (
                key,
                random_account(),
                random_account(),
                choice(METHOD_IDS),
                random_amount(),
                maybe_corrupt("SUCCESS"),
                random_timestamp(100),
            )
            for key in txn_ids
        ],
        "fraud_log": [
            (
                key * 3,
                choice([flagged_ids[0], choice(flagged_ids), choice(flagged_ids)]),
                choice(REASONS),
            )
            + (random_timestamp(100), choice(verdicts))
            for key in range(size // 6)
        ],
        "transfer_requests": with_duplicates(
            [
                (
                    key * 2,
                    *random_account_pair(),
                    maybe_corrupt(random_amount()),
                    maybe_corrupt(choice(METHOD_IDS), UNKNOWN_ID),
                )
                + (random_timestamp(30, null_rate=0),)
                for key in range(size // 2)
            ]
        ),
        "incoming_transfers": [
            (
                key,
                maybe_corrupt(rng.randint(size * 3 - 60, size * 3 + 150)),
                *random_account_pair(),
            )
            + (
                maybe_corrupt(choice(METHOD_IDS), UNKNOWN_ID),
                maybe_corrupt(random_amount()),
                random_text("SUCCESS"),
                random_timestamp(9),
            )
            for key in range(size // 2)
        ],
        "incoming_users": [
            (
                key,
                maybe_corrupt(rng.randint(10, 35)),
                random_text("Kim", "n" * 50, "n" * 51),
            )
            + (random_text("kim@example.com"), random_text("9" * 15))
            for key in range(60)
        ],
        "incoming_accounts": [
            (
                key,
                maybe_corrupt(
                    rng.randint(ACCOUNT_IDS[-5], ACCOUNT_IDS[-1] + 25), UNKNOWN_ID
                ),
                random_owner(),
            )
            + (
                money(choice([*balances, -1])),
                random_text("ACTIVE", "BLOCKED"),
                rng.random() < 0.3,
            )
            for key in range(80)
        ],
        "incoming_methods": [
            (
                key,
                maybe_corrupt(
                    rng.randint(METHOD_IDS[-5], METHOD_IDS[-1] + 25), UNKNOWN_ID
                ),
                random_owner(),
            )
            + (random_text(*METHOD_TYPES), random_text("ACTIVE", "INACTIVE"))
            for key in range(80)
        ],
        "account_changes": with_duplicates(
            [
                (
                    key,
                    maybe_corrupt(random_account(), UNKNOWN_ID),
                    money(choice([*balances, None, -1])),
                )
                + (
                    random_text("ACTIVE", "BLOCKED", None),
                    random_timestamp(3, null_rate=0),
                )
                for key in range(120)
            ]
        ),
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    reviewed_ids = (
        maybe_corrupt(3 * int(rng.random() ** 2 * size / 6), UNKNOWN_ID)
        for _ in range(size // 3)
    )
    verdict_rows = [
        (key, fraud_id, choice(verdicts), random_timestamp(140, null_rate=0))
        for key, fraud_id in enumerate(reviewed_ids)
    ]
    return {**shuffled, "case_verdicts": with_duplicates(verdict_rows)}
