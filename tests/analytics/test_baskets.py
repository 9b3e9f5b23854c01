"""Test frequent pairs and itemsets against brute-force counts."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import comb
from random import Random

import pytest

from quayside.marts import baskets
from quayside.operators.joins import BROADCAST_THRESHOLD_CONF
from quayside.operators.skew import ROWS_PER_TASK
from tests.helpers import bag, counting_records, make_df, session_settings


def make_order_lines(orders: list[list[int]]):
    rows = [
        (order_id, product_id)
        for order_id, products in enumerate(orders)
        for product_id in products
    ]
    duplicate_and_null_rows = rows[:20] + [(None, 1), (0, None)] * 9
    return make_df("order_id bigint, product_id bigint", rows + duplicate_and_null_rows)


@pytest.mark.parametrize("min_baskets", [1, 5])
def test_pair_counts_are_exact_for_any_basket_size(any_size, min_baskets):
    rng = Random(min_baskets)
    sizes = [rng.randint(1, 6) for _ in range(200)]
    orders = [rng.sample(range(25), size) for size in sizes]
    orders += [
        rng.sample(range(220), size)
        for size in (64, 65, 65, 70, 90, 128, 129, 150, 220)
    ]
    item_counts = Counter(product for order in orders for product in order)
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(orders) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert bag(baskets.frequent_pairs(make_order_lines(orders), min_baskets)) == bag(
        expected
    )


def check_pair_counts(orders: list[list[int]], min_baskets: int = 5) -> int:
    """Check counts against brute force with broadcasts disabled; return the shuffle record count."""
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(set(order)), 2)
    )
    with session_settings({BROADCAST_THRESHOLD_CONF: "-1", ROWS_PER_TASK: "5000"}):
        with counting_records() as record_counts:
            actual = baskets.frequent_pairs(
                make_order_lines(orders), min_baskets
            ).collect()
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert bag(row[:3] for row in actual) == bag(expected)
    return record_counts["shuffled"]


def test_single_occurrence_pairs_are_shuffled_once():
    rng = Random(0)
    orders = [rng.sample(range(2000), 40) for _ in range(300)] + [[1, 2]] * 5
    assert check_pair_counts(orders) < 1.4 * 300 * comb(40, 2)


def test_avoids_enumerating_infrequent_pairs_in_large_baskets():
    orders = [list(range(500))] * 4 + [[1, 2]]
    assert check_pair_counts(orders) < comb(500, 2) / 4


@pytest.mark.parametrize("min_baskets", [2, 3, 5])
def test_counts_pairs_with_mixed_basket_sizes_and_duplicate_items(min_baskets):
    rng = Random(min_baskets)
    orders = [rng.sample(range(300), 25) for _ in range(300)]
    orders += [
        rng.sample(range(300), size) for size in (65, 65, 80, 80, 100, 120, 150, 200)
    ]
    assert check_pair_counts([*orders, [1, 2] * 200, [3] * 70], min_baskets)


@pytest.mark.parametrize("orders", [[], [[1]] * 6])
def test_null_ids_and_single_item_baskets_produce_no_pairs(orders):
    assert baskets.frequent_pairs(make_order_lines(orders)).isEmpty()


def test_finds_frequent_itemsets_of_every_size(any_size):
    rng = Random(0)
    orders = [rng.sample(range(8), rng.randint(1, 6)) for _ in range(90)]
    orders += [[100 + n] for n in range(10)]
    itemset_counts = Counter(
        itemset
        for order in orders
        for size in range(1, len(order) + 1)
        for itemset in combinations(sorted(order), size)
    )
    expected = [
        (s, len(s), count, count / 100)
        for s, count in itemset_counts.items()
        if count >= 7
    ]
    assert max(size for _, size, _, _ in expected) >= 3
    assert bag(
        baskets.frequent_itemsets(make_order_lines(orders), Fraction(7, 100))
    ) == bag(expected)
