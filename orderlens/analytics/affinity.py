"""Market basket analysis of categories across a customer's history and products within an order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.analytics.selection import days_before, latest_purchase
from orderlens.functions.numbers import as_double, exact_fraction, safe_ratio
from orderlens.functions.text import clean_text
from orderlens.functions.times import elapsed
from orderlens.operators.components import connected_components
from orderlens.operators.cooccurrence import Baskets, frequent_sets, pair_counts
from orderlens.operators.joins import SkewProbe, colocate, lookup_join
from orderlens.operators.ordering import with_position, with_previous
from orderlens.schema import PURCHASE_TS_COL, filter_not_null
from orderlens.session import materialize, create_local_df


def _with_category(df: DataFrame) -> DataFrame:
    valid_rows = filter_not_null(df, "customer_id", "dominant_category")
    return valid_rows.withColumn("category", clean_text("dominant_category"))


def category_baskets(df: DataFrame) -> Baskets:
    """Build one basket per customer from the dominant categories of their valid rows."""
    return Baskets.of(_with_category(df), "customer_id", "category")


def product_baskets(items: DataFrame) -> Baskets:
    """Build one basket of distinct products per order."""
    return Baskets.of(
        colocate(filter_not_null(items, "order_id"), ["order_id"]),
        "order_id",
        "product_id",
    )


def customer_baskets(df: DataFrame) -> DataFrame:
    """Collect sorted, distinct `categories` per customer. Catalogue size bounds the array."""
    categories = F.sort_array(F.collect_set("category")).alias("categories")
    baskets = _with_category(df).groupBy("customer_id").agg(categories)
    return baskets.withColumn("basket_size", F.size("categories"))


def _min_count(baskets: Baskets, min_support: float) -> int:
    return max(1, math.ceil(baskets.total * exact_fraction(min_support)))


def _support(count_col: str, baskets: Baskets) -> Column:
    return safe_ratio(count_col, F.lit(baskets.total))


def item_support(baskets: Baskets) -> DataFrame:
    """Return the count and share of customers whose basket contains each category."""
    return baskets.support.select(
        F.col("item").alias("category"),
        F.col("baskets").alias("customers"),
        F.lit(baskets.total).cast("long").alias("n_customers_total"),
        _support("baskets", baskets).alias("support"),
    )


def _rules(baskets: Baskets, min_count: int) -> DataFrame:
    """Build both rules for each frequent pair. Lift uses one division to be exactly symmetric."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(antecedent).alias("antecedent"),
            F.col(consequent).alias("consequent"),
            F.col(f"{antecedent}_baskets").alias("with_antecedent"),
            F.col(f"{consequent}_baskets").alias("with_consequent"),
        )

    pair_rules = F.array(build_rule("first", "second"), build_rule("second", "first"))
    marginal_product = as_double("with_antecedent") * F.col("with_consequent")
    return (
        pair_counts(baskets, min_count)
        .select(F.inline(pair_rules), "together")
        .withColumns(
            {
                "support": _support("together", baskets),
                "confidence": safe_ratio("together", "with_antecedent"),
                "lift": safe_ratio(
                    as_double("together") * baskets.total, marginal_product
                ),
            }
        )
    )


def association_rules(baskets: Baskets, min_support: float) -> DataFrame:
    """Return association rules for category pairs bought by at least `min_support` of customers."""
    return _rules(baskets, _min_count(baskets, min_support)).select(
        "antecedent",
        "consequent",
        "support",
        "confidence",
        "lift",
        _support("with_antecedent", baskets).alias("support_antecedent"),
        _support("with_consequent", baskets).alias("support_consequent"),
        F.lit(baskets.total).cast("long").alias("n_customers_total"),
        F.col("together").alias("n_customers_both"),
    )


def top_rules(rules: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rules by lift, confidence and support, breaking ties by name."""
    sort_keys = [F.desc("lift"), F.desc("confidence"), F.desc("support")]
    return rules.orderBy(*sort_keys, "antecedent", "consequent").limit(limit)


def product_rules(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return association rules for product pairs that co-occur in at least `min_orders` orders."""
    order_count = F.col("together").alias("n_orders_both")
    rules = _rules(baskets, min_orders)
    return rules.select(
        "antecedent", "consequent", order_count, "support", "confidence", "lift"
    )


def category_bundles(baskets: Baskets, min_support: float, max_size: int) -> DataFrame:
    """Return frequent itemsets of 2 to `max_size` categories that meet `min_support`."""
    return frequent_sets(baskets, _min_count(baskets, min_support), max_size).select(
        F.col("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("together").alias("customers"),
        _support("together", baskets).alias("support"),
    )


def cross_sell_offers(baskets: Baskets, min_support: float) -> DataFrame:
    """Pick each customer's highest-confidence rule with lift > 1 and an unpurchased consequent."""
    rules = association_rules(baskets, min_support).where(F.col("lift") > 1)
    rules = materialize(rules.select("antecedent", "consequent", "confidence", "lift"))
    members = baskets.frequent_members(_min_count(baskets, min_support))
    members = members.withColumnsRenamed(
        {"basket": "customer_id", "item": "antecedent"}
    )
    purchased = members.groupBy("customer_id").agg(
        F.collect_list("antecedent").alias("owned")
    )
    antecedents = purchased.withColumn("antecedent", F.explode("owned"))
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("confidence"), F.desc("lift"), "consequent", "antecedent"
    )
    return (
        lookup_join(
            antecedents,
            rules,
            ["antecedent"],
            "inner",
            SkewProbe(members, ["antecedent"]),
        )
        .where(~F.array_contains("owned", F.col("consequent")))
        .select(
            "customer_id",
            *rules.columns,
            F.row_number().over(rank_window).alias("rank"),
        )
        .where(F.col("rank") == 1)
        .drop("rank")
    )


def _popularity_baseline_offers(baskets: Baskets) -> DataFrame:
    """Return the most popular category that each customer has not purchased, as `popular`."""
    ranking = with_position(baskets.support, [F.desc("baskets"), "item"]).rows.drop(
        "baskets"
    )
    purchased = lookup_join(baskets.members, ranking, ["item"], "inner")
    purchased = purchased.groupBy("basket").agg(
        F.collect_list("position").alias("owned")
    )
    first_missing_rank = F.array_min(
        F.array_except(F.sequence(F.lit(0), F.size("owned")), "owned")
    )
    offer_ranks = materialize(
        purchased.select("basket", first_missing_rank.alias("position"))
    )
    offers = lookup_join(offer_ranks, ranking, ["position"], "inner")
    return offers.select(
        F.col("basket").alias("customer_id"), F.col("item").alias("popular")
    )


def cross_sell_backtest(
    df: DataFrame, min_support: float, holdout_days: int
) -> DataFrame:
    """Compute offer hit rates by policy over the last `holdout_days`, training on earlier data.

    The 'rules' policy uses `cross_sell_offers`. The 'popular' baseline offers the same customers
    the most popular category they have not purchased. A null category marks a policy's total row.
    """
    df = materialize(df.select("customer_id", "dominant_category", PURCHASE_TS_COL))
    is_train = F.col(PURCHASE_TS_COL) <= days_before(latest_purchase(df), holdout_days)
    baskets = category_baskets(df.where(is_train))
    policies = ["rules", "popular"]
    rule_offers = cross_sell_offers(baskets, min_support).withColumnRenamed(
        "consequent", "rules"
    )
    outcomes = (
        rule_offers.join(_popularity_baseline_offers(baskets), "customer_id")
        .join(customer_baskets(df.where(~is_train)), "customer_id", "left")
        .unpivot("categories", policies, "policy", "category")
        .withColumn("is_hit", F.array_contains("categories", F.col("category")))
        .groupingSets([["policy", "category"], ["policy"]], "policy", "category")
        .agg(F.count("*"), F.count("is_hit"), F.count_if("is_hit"))
    )
    metrics = ("offers", "returning_customers", "hits")
    schema = f"policy string, category string, {', '.join(f'{name} bigint' for name in metrics)}"
    return (
        create_local_df(
            df.sparkSession, [(policy, None, 0, 0, 0) for policy in policies], schema
        )
        .union(outcomes)
        .groupBy("policy", "category")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("hit_rate", safe_ratio("hits", "returning_customers"))
    )


def category_sequences(df: DataFrame) -> DataFrame:
    """Compute category transition counts, probabilities and mean gaps for consecutive orders."""
    orders = _with_category(df).groupBy("customer_id", "order_id", "category")
    orders = materialize(orders.agg(F.min(PURCHASE_TS_COL).alias("bought")))
    lagged = with_previous(
        orders,
        ["customer_id", "bought", "order_id"],
        ["customer_id", "category", "bought"],
    )
    transitions = (
        lagged.where(F.col("previous.customer_id") == F.col("customer_id"))
        .withColumn("from_category", F.col("previous.category"))
        .groupBy("from_category", F.col("category").alias("to_category"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(elapsed("previous.bought", "bought")).alias("mean_gap_days"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    probability = safe_ratio("transitions", outgoing_total).alias("probability")
    return transitions.select(
        "from_category",
        "to_category",
        "transitions",
        "customers",
        probability,
        "mean_gap_days",
    )


def affinity_groups(baskets: Baskets, min_orders: int, min_share: float) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least `min_orders` orders and in at least
    `min_share` of each product's orders. The group id is the component's smallest product id.
    """
    share = exact_fraction(min_share)
    max_basket_count = F.greatest("first_baskets", "second_baskets")
    meets_min_share = (
        F.col("together") * share.denominator >= max_basket_count * share.numerator
    )
    edges = pair_counts(baskets, min_orders).where(meets_min_share)
    components = connected_components(edges, "first", "second").toDF(
        "product_id", "group_id"
    )
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    products = baskets.support.select(F.col("item").alias("product_id"))
    return products.join(
        lookup_join(components, sizes, ["group_id"]), "product_id", "left"
    ).select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
