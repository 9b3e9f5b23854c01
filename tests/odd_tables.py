"""Generate small raw tables with as many edge cases as their key constraints allow.

All data is synthetic, including the malformed strings. Values are sampled from small pools so
that ties, duplicates and nulls occur in every combination.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.helpers import at

NAMES = [
    None,
    "",
    "NaN",
    "nan",
    "tea",
    "Tea",
    " tea ",
    "чай",
    "a,b",
    '"',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "old\rend",
    "dos\r\nend",
    "\n",
    "#tag",
    "\ufeffmark",
    "nul\0l",
    "\t",
    "\U0001f375" * 50,
    "x" * 51,
]
DATE_TEXTS = [
    None,
    "",
    "NaN",
    "1/2/68",
    "01/02/69",
    "29/2/00",
    "31/12/99",
    "5/3/85",
    "29/2/01",
    "31/4/90",
    "0/1/90",
    "1/13/90",
    "1/2/1990",
    " 1/2/90",
    "1/2/90\n",
    "١/2/90",
    "1/2/9",
]
TIME_TEXTS = [
    None,
    "",
    "24/8/22 0:00",
    "24/08/22 9:05",
    "25/8/22 23:59",
    "13/3/22 2:30",
    "31/12/69 07:00",
    "24/8/22 24:00",
    "24/8/22 9:5",
    "24/8/22 9:60",
    "24/8/22  9:05",
    "24/8/22",
    "30/2/22 1:00",
]
NUMBER_TEXTS = [
    None,
    "",
    "NaN",
    "0",
    "007",
    "999999999",
    "1000000000",
    "-1",
    "+1",
    "1.0",
    " 1",
    "٣",
]
LIST_TEXTS = [
    None,
    "",
    "NaN",
    "[]",
    "[ ]",
    "[1]",
    "[2, 1, 2]",
    '["3", "1"]',
    '"[ 4 ,300 ]"',
    '[1"2]',
    "[0,99]",
    "[1,]",
    "[1 2]",
    "[1, 2",
    " [1]",
    "[1]\n",
    "[-1]",
    "[1234567890]",
    '""',
    "{1}",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"[]"',
    '{"error": "busy"}',
    "<html>busy</html>",
    "[] []",
    "[]]",
    "[], 1",
    '[{"seller_id": 1, "status": "basic", "risk_score": 0.5}, {"seller',
    '{"seller_id": 1, "status": "basic", "risk_score": 0.5}',
    "[{'seller_id': 1}]",
]
EDGE_CASE_ELEMENTS = [
    "null",
    "3",
    '"text"',
    "[]",
    "{}",
    "true",
    '"{\\"seller_id\\": 1}"',
    "[1, 2, 3]",
]
EDGE_CASE_FIELDS = {
    "seller_id": [
        "null",
        "-1",
        '"2"',
        "2.0",
        "2e0",
        "true",
        "[2]",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "status": ["null", '"Basic"', '"basic "', '"\\u0062asic"', "1", '["basic"]', '""'],
    "risk_score": [
        "null",
        "0",
        "1",
        "1.0",
        "1.00001",
        "-0.00001",
        "0.99995",
        "0.12345",
        "0.123449",
        "5e-1",
        "1E-7",
        "2e0",
        '"0.5"',
        "true",
        "[0.5]",
        "12345678901234567890.5",
    ],
}

_DAYS = ["09-01", "09-10", "09-11", "09-23", "09-30", "10-01", "10-06", "10-12"]
_TIMES_OF_DAY = [
    0,
    0,
    0.25,
    1800,
    1800.000001,
    21_599.5,
    21_600,
    43_200,
    43_200.75,
    86_399.999999,
]
_OUTLIER_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    at("03-13 02:30"),
    at("03-27 02:30"),
    at("10-13"),
    datetime(2101, 1, 1),
]
_GENDERS = ["male", "male", "female", "female", None, "", "NaN", "Male", "unknown"]
_ACTIONS = [*["create_order", "cancel_order"] * 4, None, "", "Create_order", "x" * 21]
_PRICES = [None, -5, 0, 7, 7, 2**31 - 1]
_DATES = [
    None,
    date(1972, 10, 13),
    date(1992, 10, 13),
    date(1992, 10, 14),
    date(1900, 1, 1),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every raw table, keyed by table name."""
    rng = Random(seed)
    return {
        **_generate_archive_tables(rng),
        **_generate_live_tables(rng),
        **_generate_feed_and_run_log(rng),
    }


def generate_response_body(rng: Random) -> str | None:
    """Generate a rating service response: an array of mostly valid records, or a malformed body."""
    if rng.random() < 0.3:
        return rng.choice(MALFORMED_BODIES)
    elements = (_generate_json_element(rng) for _ in range(rng.randrange(12)))
    return rng.choice(["[{}]", " [\n{}\r\n]\t"]).format(",".join(elements))


def _generate_archive_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    ids = [None, -1, 0, *range(1, 20), 25, 40]

    def sample_mostly_valid(texts: list) -> str | None:
        return choice(texts[: len(texts) // 2] * 3 + texts)

    def generate_order() -> tuple:
        list_texts = sample_mostly_valid(LIST_TEXTS), sample_mostly_valid(LIST_TEXTS)
        return choice(ids), sample_mostly_valid(TIME_TEXTS), *list_texts

    def generate_action() -> tuple:
        return (
            choice([*ids, 22, 50]),
            choice([*ids, 30, 50]),
            choice(_ACTIONS),
            choice(TIME_TEXTS),
        )

    outlier_users = [(2**62, None, None)] * rng.randrange(2)
    users = [
        (choice(ids), sample_mostly_valid(DATE_TEXTS), choice(_GENDERS))
        for _ in range(40)
    ]
    products = [
        (choice(ids), choice(NAMES), sample_mostly_valid(NUMBER_TEXTS))
        for _ in range(40)
    ]
    products += [(100 + index, name, "1") for index, name in enumerate(NAMES)]
    return {
        "csv_users": _add_row_numbers(rng, users + outlier_users),
        "csv_products": _add_row_numbers(rng, products),
        "csv_orders": _add_row_numbers(rng, [generate_order() for _ in range(80)]),
        "csv_user_actions": _add_row_numbers(
            rng, _add_duplicates(rng, [generate_action() for _ in range(80)])
        ),
    }


def _generate_live_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    user_ids = [1] * 5 + list(range(9))
    product_ids = [1] * 5 + list(range(-1, 8))
    order_ids = [2**40] * 8 + list(range(16))

    def generate_change_log(ids: list[int], *value_pools: list) -> list[tuple]:
        keys = dict.fromkeys((choice(ids), _random_timestamp(rng)) for _ in range(150))
        rows = [
            (
                id_,
                *map(choice, value_pools),
                _random_nullable_timestamp(rng),
                written_at,
            )
            for id_, written_at in keys
        ]
        return _add_duplicates(rng, rows)

    def generate_order_item() -> tuple:
        order_id = choice([*order_ids, None, 99])
        creation_time = (
            order_times.get(order_id)
            if rng.random() < 0.6
            else _random_nullable_timestamp(rng)
        )
        quantity = choice([1, 1, 2, 255, 256, 0, -1, 32767, None])
        return order_id, choice([*product_ids, None, 99]), quantity, creation_time

    def generate_action() -> tuple:
        action_time = _random_nullable_timestamp(rng)
        delay = timedelta(hours=choice([-1, 0, 0, 24, 25, 48, 500]))
        ids = choice([*user_ids, None, 99]), choice([*order_ids, None, 99])
        return (
            *ids,
            choice(_ACTIONS),
            action_time,
            (action_time or _random_timestamp(rng)) + delay,
        )

    order_times = {
        order_id: _random_nullable_timestamp(rng) for order_id in [*order_ids, 77]
    }
    registration_dates = [None, date(2022, 9, 4), date(2022, 9, 5), date(2022, 10, 1)]
    id_changes = [(rng.randrange(10), rng.randrange(10)) for _ in range(40)]
    return {
        "src_users": generate_change_log(
            user_ids, _DATES, _GENDERS, registration_dates
        ),
        "src_products": generate_change_log(
            product_ids, NAMES[:2] + ["tea"] * 6, _PRICES
        ),
        "src_orders": list(order_times.items()),
        "src_order_items": _add_duplicates(
            rng, [generate_order_item() for _ in range(250)]
        ),
        "src_user_actions": _add_duplicates(
            rng, [generate_action() for _ in range(250)]
        ),
        "product_id_changes": _add_row_numbers(rng, id_changes),
    }


def _generate_feed_and_run_log(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def generate_job_ts() -> datetime:
        return at(choice(_DAYS)) + timedelta(days=1, hours=choice([0, 0, 0, 6]))

    def generate_attempt() -> tuple:
        logical_ts = generate_job_ts()
        state = choice(["success"] * 4 + ["failed", "running", "Success"])
        return logical_ts, logical_ts + timedelta(days=choice([0, 1, 2, 30])), state

    responses = [(generate_job_ts(), generate_response_body(rng)) for _ in range(60)]
    return {
        "api_sellers": _add_row_numbers(rng, responses),
        "load_runs": _add_row_numbers(rng, [generate_attempt() for _ in range(14)]),
    }


def _generate_json_element(rng: Random) -> str:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_ELEMENTS)
    valid_values = {
        "seller_id": str(rng.randrange(6)),
        "status": rng.choice(['"basic"', '"basic"', '"premium"']),
        "risk_score": rng.choice(["0.1", "0.3", "0.2999", "0.8", "0.79995"]),
        "note": '{"seller_id": -1}',
    }

    def sample_value(name: str) -> str:
        return (
            rng.choice(EDGE_CASE_FIELDS.get(name, ["1"]))
            if rng.random() < 0.2
            else valid_values[name]
        )

    fields = [
        f'"{name}": {sample_value(name)}'
        for name in valid_values
        if rng.random() < 0.97
    ]
    return "{" + ", ".join(rng.sample(fields, len(fields))) + "}"


def _random_timestamp(rng: Random) -> datetime:
    return at(rng.choice(_DAYS)) + timedelta(seconds=rng.choice(_TIMES_OF_DAY))


def _random_nullable_timestamp(rng: Random) -> datetime | None:
    return (
        _random_timestamp(rng)
        if rng.random() < 0.88
        else rng.choice([None] * 5 + _OUTLIER_TIMESTAMPS)
    )


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _add_row_numbers(rng: Random, rows: list[tuple]) -> list[tuple]:
    row_numbers = rng.sample(range(-5, 3 * len(rows)), len(rows))
    return [(row_number, *row) for row_number, row in zip(row_numbers, rows)]
