"""Items bought together against a count of all pairs, with small and large baskets made up for the test."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from eventlens.plans.baskets import bought_together


def by_all_pairs(buys, n=3):
    baskets = {}
    for user, item in buys:
        baskets.setdefault(user, set()).add(item)
    counts = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    partners = {}
    for (a, b), count in counts.items():
        partners.setdefault(a, []).append((-count, b))
    return {(a, i, b, -c) for a, found in partners.items() for i, (c, b) in enumerate(sorted(found)[:n], 1)}


@pytest.mark.parametrize("large", [1, 4, 12, 1000])
def test_equals_all_pairs_whatever_counts_as_large(spark, large):
    draw = np.random.default_rng(large)
    buys = [(int(user), int(item)) for user in range(60) for item in draw.zipf(1.3, draw.integers(1, 25)) % 50]
    found = bought_together(spark.createDataFrame(buys + buys[:40], "user_id long, item_id long"), large=large)
    assert {tuple(r) for r in found.collect()} == by_all_pairs(buys)


def test_a_very_large_basket_finishes(spark):
    buys = spark.range(20_000).selectExpr("1L user_id", "id item_id").union(spark.createDataFrame([(2, 7), (2, 19_999), (3, 5)], "user_id long, item_id long"))
    found = {(r.item_id, r.rnk): (r.other_item_id, r.user_count) for r in bought_together(buys).collect()}
    assert len(found) == 60_000
    assert [found[19_999, i] for i in (1, 2, 3)] == [(7, 2), (0, 1), (1, 1)]
    assert [found[0, i] for i in (1, 2, 3)] == [(1, 1), (2, 1), (3, 1)]


def test_single_purchases_have_no_partner(spark):
    assert bought_together(spark.createDataFrame([(1, 5), (2, 6)], "user_id long, item_id long")).count() == 0
