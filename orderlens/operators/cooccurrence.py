"""Exact co-occurrence counts for items in baskets.

The number of pairs is quadratic in basket size, so three lossless optimizations limit the cost:

1. Items below the minimum support count are pruned first.
2. Prefix filtering: a pair that shares m baskets still shares one after deferring each item's
   m - 1 largest. Deferred oversized baskets generate no candidate pairs; they only add to the
   counts of existing candidates.
3. Remaining oversized baskets are split into blocks, and each block pair is processed separately.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import fill_null
from orderlens.operators.joins import SkewProbe, lookup_join
from orderlens.schema import filter_not_null
from orderlens.session import run_in_parallel, materialize, get_shuffle_partitions

BLOCK_ITEMS = 512
_MAX_SET_ASIDE = 8
_PAIR = ["first", "second"]


@dataclass(frozen=True)
class Baskets:
    """Materialized basket-item rows and their summary statistics."""

    members: DataFrame
    """One row per distinct (`basket`, `item`) pair."""
    support: DataFrame
    """One row per `item`, with the number of `baskets` that contain it."""
    total: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, basket: str, item: str) -> Baskets:
        """Build baskets from two columns, dropping duplicates and rows with a null in either."""
        members = materialize(
            df.select(basket, item).toDF("basket", "item").dropna().distinct()
        )
        support, (num_baskets, max_basket_size) = run_in_parallel(
            df.sparkSession,
            lambda: materialize(
                members.groupBy("item").agg(F.count("*").alias("baskets"))
            ),
            _basket_sizes(members).agg(F.count("*"), fill_null(F.max("size"), 0)).first,
        )
        return cls(members, support, num_baskets, max_basket_size)

    def frequent_members(self, min_count: int) -> DataFrame:
        """Return the basket-item rows whose item appears in at least `min_count` baskets."""
        frequent_items = self.support.where(F.col("baskets") >= min_count).select(
            "item"
        )
        return lookup_join(self.members, frequent_items, ["item"], "semi")


def pair_counts(baskets: Baskets, min_count: int) -> DataFrame:
    """Return item pairs (`first` < `second`) that co-occur in at least `min_count` baskets.

    `together` is the pair's support count; `first_baskets` and `second_baskets` are each item's.
    """
    if baskets.largest <= BLOCK_ITEMS:
        counts = _count_pairs(
            _pairs_within_blocks(
                _collect_item_lists(baskets.frequent_members(min_count), "basket")
            )
        )
    else:
        counts = _count_with_oversized(baskets, min_count)
    pairs = frequent_pairs = materialize(counts.where(F.col("together") >= min_count))
    for side in _PAIR:
        support = baskets.support.toDF(side, f"{side}_baskets")
        pairs = lookup_join(
            pairs, support, [side], "inner", SkewProbe(frequent_pairs, [side])
        )
    return pairs.select(*_PAIR, "together", "first_baskets", "second_baskets")


def frequent_sets(baskets: Baskets, min_count: int, max_size: int) -> DataFrame:
    """Return itemsets of size 2 to `max_size` that appear in at least `min_count` baskets.

    `items` is the sorted itemset and `together` is its support count.

    Itemsets grow one item per level, and only frequent ones are extended. Identical baskets are
    deduplicated and weighted by their count. Set `min_count` to a fraction s of all baskets: each
    basket then retains at most (mean basket size / s) items, regardless of its original size.
    """
    itemsets = materialize(
        _collect_item_lists(baskets.frequent_members(min_count), "basket")
        .where(F.size("items") > 1)
        .groupBy(F.col("items").alias("rest"))
        .agg(F.count("*").alias("weight"))
    )
    itemsets = _extend_itemsets(itemsets.withColumn("items", F.slice("rest", 1, 0)))
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(itemsets)
        counts = candidates.groupBy("items").agg(F.sum("weight").alias("together"))
        levels.append(materialize(counts.where(F.col("together") >= min_count)))
        itemsets = lookup_join(
            candidates, levels[-1].select("items"), ["items"], "semi"
        )
    return reduce(DataFrame.unionByName, levels)


def _collect_item_lists(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _items_after(items: str, index: str) -> Column:
    return F.slice(items, F.col(index) + 2, F.size(items))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate every one-item extension of `items` from `rest`, the basket's remaining suffix."""
    return itemsets.select("*", F.posexplode("rest").alias("index", "item")).select(
        F.concat("items", F.array("item")).alias("items"),
        _items_after("rest", "index").alias("rest"),
        "weight",
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR).agg(F.count("*").alias("together"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("index", "first"))
    return exploded.select(
        "first", F.explode(_items_after("items", "index")).alias("second")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate item pairs across a basket's blocks, grouping each block pair into its own row."""
    block = F.col("block")
    other_block = F.col("other")
    block_pair_keys = ["basket", "low_block", "high_block"]
    return (
        blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where(other_block != block)
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
            }
        )
        .repartition(get_shuffle_partitions(blocks), *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(F.collect_list("items").alias("sides"))
        .select("sides", F.explode(F.get("sides", 0)).alias("one"))
        .select("one", F.explode(F.get("sides", 1)).alias("another"))
        .select(F.least("one", "another"), F.greatest("one", "another"))
        .toDF(*_PAIR)
    )


def _basket_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("basket").agg(F.count("*").alias("size"))


def _generate_blocked_pairs(members: DataFrame) -> DataFrame:
    """Generate pairs from large materialized baskets in blocks, so no task holds a whole basket."""
    blocked_members = (
        lookup_join(members, _basket_sizes(members), ["basket"])
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK_ITEMS))
        .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")))
    )
    blocks = _collect_item_lists(blocked_members, "basket", "blocks", "block")
    return _pairs_within_blocks(blocks).unionByName(_pairs_across_blocks(blocks))


def _count_with_oversized(baskets: Baskets, min_count: int) -> DataFrame:
    oversized_baskets = materialize(
        _basket_sizes(baskets.members).where(F.col("size") > BLOCK_ITEMS)
    )
    probe = SkewProbe(baskets.members, ["basket"])
    members = lookup_join(
        baskets.frequent_members(min_count), oversized_baskets, ["basket"], probe=probe
    )
    oversized_members = materialize(filter_not_null(members, "size"))
    size_desc_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred_members = materialize(
        oversized_members.withColumn("rank", F.row_number().over(size_desc_window))
        .where(F.col("rank") <= min(min_count - 1, _MAX_SET_ASIDE))
        .select("basket", "item")
    )
    remaining_members = materialize(
        oversized_members.drop("size").join(
            deferred_members, ["basket", "item"], "anti"
        )
    )
    regular_baskets = _collect_item_lists(members.where(F.isnull("size")), "basket")
    candidate_counts = materialize(
        _count_pairs(
            _pairs_within_blocks(regular_baskets).unionByName(
                _generate_blocked_pairs(remaining_members)
            )
        )
    )
    deferred_counts = _count_deferred_pairs(
        candidate_counts, deferred_members, oversized_members.select("basket", "item")
    )
    return (
        candidate_counts.unionByName(deferred_counts)
        .groupBy(*_PAIR)
        .agg(F.sum("together").alias("together"))
    )


def _count_deferred_pairs(
    candidates: DataFrame, deferred_members: DataFrame, oversized_members: DataFrame
) -> DataFrame:
    """For each candidate pair, count baskets containing both items but deferred for either one."""
    deferred_by_item = deferred_members.groupBy("item").agg(F.collect_list("basket"))
    pairs_to_check = candidates.select(*_PAIR)
    for side in _PAIR:
        deferred_lookup = deferred_by_item.toDF(side, f"{side}_aside")
        pairs_to_check = lookup_join(
            pairs_to_check, deferred_lookup, [side], probe=SkewProbe(candidates, [side])
        )
    deferred_baskets = F.array_union(
        fill_null("first_aside", []), fill_null("second_aside", [])
    )
    matched = pairs_to_check = materialize(
        pairs_to_check.select(*_PAIR, F.explode(deferred_baskets).alias("basket"))
    )
    for side in _PAIR:
        join_keys = ["basket", side]
        matched = lookup_join(
            matched,
            oversized_members.toDF(*join_keys),
            join_keys,
            "semi",
            SkewProbe(pairs_to_check, join_keys),
        )
    return _count_pairs(matched)
