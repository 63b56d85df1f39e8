"""Purchase pattern reports: market basket analysis, cohorts and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import affinity, cohorts, revenue_classes, scorecards
from orderlens.operators.cooccurrence import Baskets
from orderlens.plans.inputs import valid_rows
from orderlens.settings import KpiSettings, MiningSettings
from orderlens.sources.tables import ORDER_ITEMS, read_table

_DEFAULTS = MiningSettings()


def _category_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return affinity.category_baskets(valid_rows(spark, data_dir, addresses=False))


def _product_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return affinity.product_baskets(read_table(spark, data_dir, ORDER_ITEMS))


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories purchased by each customer."""
    return affinity.customer_baskets(valid_rows(spark, data_dir, addresses=False))


def category_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's support: the share of customers who have purchased it."""
    return affinity.item_support(_category_baskets(spark, data_dir))


def association_rules(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Return all category association rules that meet the minimum support, with no top-N limit."""
    return affinity.association_rules(
        _category_baskets(spark, data_dir), settings.min_support
    )


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    settings: MiningSettings = _DEFAULTS,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent category itemsets as candidates for bundles."""
    baskets = _category_baskets(spark, data_dir)
    return affinity.category_bundles(baskets, settings.min_support, max_size)


def cross_sell_offers(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Use association rules to recommend one category each customer has not yet purchased."""
    return affinity.cross_sell_offers(
        _category_baskets(spark, data_dir), settings.min_support
    )


def cross_sell_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: MiningSettings = _DEFAULTS,
    holdout_days: int = 90,
) -> DataFrame:
    """Backtest the hit rate of rule-based offers against a popularity baseline."""
    valid_df = valid_rows(spark, data_dir, addresses=False)
    return affinity.cross_sell_backtest(valid_df, settings.min_support, holdout_days)


def category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category transitions between consecutive purchases, with the mean gap in days."""
    return affinity.category_sequences(valid_rows(spark, data_dir, addresses=False))


def product_pair_rules(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return association rules for products ordered together, across the full catalogue."""
    return affinity.product_rules(_product_baskets(spark, data_dir), min_orders)


def product_affinity_groups(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 3,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Group products connected by strong co-purchase links for merchandising and promotions."""
    return affinity.affinity_groups(
        _product_baskets(spark, data_dir), min_orders, min_confidence
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Return each monthly cohort's retention rate by months since first purchase."""
    valid_df = valid_rows(spark, data_dir, contents=False, addresses=False)
    return cohorts.cohort_retention(valid_df, settings.cohort_months)


def cohort_matrix(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Pivot retention rates into a cohort-by-period matrix for a heatmap."""
    retention_df = cohort_retention(spark, data_dir, settings)
    return cohorts.cohort_matrix(retention_df, settings.cohort_months)


def cohort_revenue(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Return revenue and cumulative revenue per acquired customer, by cohort and period."""
    valid_df = valid_rows(spark, data_dir, contents=False)
    return cohorts.cohort_revenue(valid_df, settings.cohort_months)


def retention_by_first_delivery(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Compare customer retention by first-order delivery outcome: late, on time or unknown."""
    valid_df = valid_rows(spark, data_dir, contents=False, addresses=False)
    return cohorts.retention_by_first_delivery(valid_df, settings.cohort_months)


def abc_categories(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Assign each category an ABC class based on cumulative revenue share."""
    return revenue_classes.abc_categories(
        valid_rows(spark, data_dir), settings.abc_cuts
    )


def abc_customers(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Rank customers by revenue and assign each an ABC class."""
    valid_df = valid_rows(spark, data_dir, contents=False)
    return revenue_classes.abc_customers(valid_df, settings.abc_cuts)


def category_scorecard(
    spark: SparkSession, data_dir: str, settings: MiningSettings = _DEFAULTS
) -> DataFrame:
    """Return one row per category with its ABC class and demand, loyalty and delivery metrics."""
    df = valid_rows(spark, data_dir)
    return scorecards.category_scorecard(
        df, settings.abc_cuts, KpiSettings().lead_time_quantile
    )
