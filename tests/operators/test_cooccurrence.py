"""Pair counts, frequent itemsets and connected components match brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cooccurrence
from orderlens.operators.components import connected_components
from orderlens.operators.cooccurrence import Baskets, frequent_sets, pair_counts
from orderlens.session import create_local_df
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def contents() -> list[list[int]]:
    rng = random.Random(5)
    sizes = [1, 2, 3, 4] * 15 + [9, 12, 12, 18, 25]
    return [sorted(rng.sample(range(26), size)) for size in sizes]


@pytest.fixture(scope="module")
def baskets(spark, contents) -> Baskets:
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    edge_case_rows = [rows[0], (None, 1), (None, 2), (999, None)]
    return Baskets.of(
        create_local_df(spark, rows + edge_case_rows, "b int, i int"), "b", "i"
    )


def _frequent_itemsets(contents, size, min_count) -> dict[tuple, int]:
    counts = Counter(
        itemset for items in contents for itemset in combinations(items, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize("block_items, min_count", [(512, 3), (4, 1), (4, 3), (1, 2)])
def test_pair_counts(monkeypatch, baskets, contents, block_items, min_count):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", block_items)
    actual = collect_sorted_rows(
        pair_counts(baskets, min_count), "first", "second", "together"
    )
    assert baskets.total == len(contents)
    assert actual == sorted(
        (*pair, n) for pair, n in _frequent_itemsets(contents, 2, min_count).items()
    )


def test_large_basket_is_fully_counted_without_pair_explosion(spark):
    """Enumerating every pair in the large basket would produce five billion rows."""
    large_basket_df = spark.range(100_000).select(F.lit(-1).cast("long"), "id")
    single_item_df = spark.range(200_000).select("id", F.col("id") % 100_000)
    two_item_df = create_local_df(
        spark, [(-2, 4), (-2, 9), (-3, 4), (-3, 9)], "b bigint, i bigint"
    )
    baskets = Baskets.of(
        two_item_df.union(large_basket_df).union(single_item_df), "b", "i"
    )
    assert collect_sorted_rows(pair_counts(baskets, 3)) == [(4, 9, 3, 5, 5)]


def test_frequent_sets(baskets, contents):
    actual = {
        tuple(items): count for items, count in frequent_sets(baskets, 4, 4).collect()
    }
    expected = {
        k: v
        for size in (2, 3, 4)
        for k, v in _frequent_itemsets(contents, size, 4).items()
    }
    assert actual == expected
    assert max(map(len, actual)) == 4


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 260))]
    edges += [(301, 302), (302, 303), (303, 301), (302, 301), (400, 400), (401, None)]
    edges_df = create_local_df(spark, edges, "a int, b int")
    actual = dict(connected_components(edges_df, "a", "b").collect())
    components = [range(100), [*range(200, 260), 299], [301, 302, 303]]
    assert actual == {
        node: min(component) for component in components for node in component
    }
