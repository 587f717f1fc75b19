"""Tests for product co-occurrence across orders of highly skewed sizes."""

import random
from collections import Counter
from itertools import combinations

from tests.support.frames import assert_rows_equal, create_df, force_small_tasks
from tillbook.reports import baskets


def test_counts_all_orders_and_uses_bitmaps_only_for_large_orders(spark, monkeypatch):
    rng = random.Random(4)
    small_orders = [
        {0, 1, *rng.sample(range(150), rng.randint(0, 9))} for _ in range(600)
    ] + [{7}]
    large_orders = [set(rng.sample(range(150), 60)) for _ in range(7)]
    orders = large_orders + small_orders
    items = [
        (0, n, product, 1) for n, products in enumerate(orders) for product in products
    ]
    items += [items[0]] * 600 + [(0, None, 2, 1), (0, 9, None, 1), (0, 9, 149, 0)]
    bitmap_row_counts = []
    original_fn = baskets._meetings

    def record_row_count(lines_df, *args):
        bitmap_row_counts.append(lines_df.count())
        return original_fn(lines_df, *args)

    monkeypatch.setattr(baskets, "_meetings", record_row_count)
    product_counts = Counter(product for products in orders for product in products)
    pair_counts = Counter(
        pair for products in orders for pair in combinations(sorted(products), 2)
    )
    expected = [
        (a, b, count, count * len(orders) / product_counts[a] / product_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    with force_small_tasks(spark, 400):
        assert_rows_equal(
            baskets.products_bought_together(create_df(spark, "order_items", items)),
            expected,
        )
    assert bitmap_row_counts == [sum(map(len, large_orders))]


def test_empty_input_returns_no_pairs(spark):
    assert_rows_equal(
        baskets.products_bought_together(create_df(spark, "order_items", [])), []
    )
