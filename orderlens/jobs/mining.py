"""Publish the top association rules, cohort retention and category ABC classes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import affinity, cohorts
from orderlens.analytics.audit import order_totals
from orderlens.analytics.kpis import SalesTotals
from orderlens.analytics.revenue_classes import abc_categories
from orderlens.analytics.selection import valid_orders
from orderlens.plans.inputs import fact_view
from orderlens.schema import PURCHASE_TS_COL, conform_schema
from orderlens.session import ensure_materialized, run_in_parallel, scratch_scope
from orderlens.settings import MiningSettings
from orderlens.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    PURCHASE_TS_COL,
    "dominant_category",
    "payment_value",
)


def _top_category_rules(orders: DataFrame, settings: MiningSettings) -> DataFrame:
    rules = affinity.association_rules(
        affinity.category_baskets(orders), settings.min_support
    )
    return affinity.top_rules(rules, settings.top_rules)


def _write_cohorts(
    orders: DataFrame, out: OutputFolder, settings: MiningSettings
) -> None:
    retention = cohorts.cohort_retention(orders, settings.cohort_months)
    sorted_retention = retention.orderBy("cohort_month", "period_index")
    stored_retention = out.store("cohort_retention_long", sorted_retention, "csv")
    matrix = cohorts.cohort_matrix(stored_retention, settings.cohort_months)
    out.write("cohort_retention_matrix", matrix.orderBy("cohort_month"), "csv")


def _write_abc_classes(
    sales: DataFrame, out: OutputFolder, settings: MiningSettings
) -> None:
    classes = abc_categories(sales, settings.abc_cuts)
    sorted_by_gmv = classes.orderBy(classes["gmv"].desc(), "dominant_category")
    out.write("abc_categories", sorted_by_gmv, "csv")


def run(
    fact: DataFrame,
    out: OutputFolder,
    settings: MiningSettings = MiningSettings(),
    totals: SalesTotals | None = None,
) -> DataFrame:
    """Write the rules, both retention tables, the ABC classes and the totals; return the rules."""
    fact = conform_schema(fact, "fact table", REQUIRED_COLUMNS)
    with scratch_scope() as retain:
        orders = ensure_materialized(
            valid_orders(fact).select(*REQUIRED_COLUMNS).drop("order_id")
        )
        rules, totals_row, *_ = run_in_parallel(
            out.spark,
            lambda: retain(_top_category_rules(orders, settings)),
            lambda: out.store(
                "mining_totals", order_totals(orders, totals), "csv"
            ).first(),
            lambda: _write_cohorts(orders, out, settings),
            lambda: _write_abc_classes(
                totals.categories if totals else orders, out, settings
            ),
        )
    out.write(
        "market_basket_rules", affinity.top_rules(rules, settings.top_rules), "csv"
    )
    log.info("Mined the valid orders: %s", totals_row.asDict())
    return rules


def pattern_mining_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Run pattern mining on the shop tables and return the top category association rules."""
    return run(fact_view(spark, data_dir), OutputFolder.at(spark, output_dir), settings)
