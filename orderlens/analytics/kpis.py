"""Demand, logistics and customer KPIs, and the data for their charts.

`valid_df` always holds valid fact rows (see `selection.valid_orders`). GMV (gross merchandise
value) is the sum of their payments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderlens.analytics.fact import delivery_metrics
from orderlens.analytics.selection import valid_orders
from orderlens.functions.numbers import (
    as_double,
    clip,
    exact_fraction,
    fill_null,
    positive_share,
    rate,
    safe_ratio,
)
from orderlens.functions.orders import is_canceled, plausible_lead_time, purchase_month
from orderlens.operators.histogram import Extents, histogram
from orderlens.operators.joins import aggregate_by, null_safe_group_key
from orderlens.operators.quantiles import column_quantiles, exact_quantiles
from orderlens.operators.timeseries import monthly_growth, moving_average
from orderlens.schema import (
    DELAY_COL,
    LEAD_TIME_COL,
    PURCHASE_TS_COL,
    conform_schema,
    filter_not_null,
)
from orderlens.session import (
    ensure_materialized,
    run_in_parallel,
    materialize_summary,
    materialize,
    create_local_df,
)
from orderlens.settings import KpiSettings

REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    PURCHASE_TS_COL,
    "order_status",
    "payment_value",
)
OPTIONAL_COLUMNS = {
    LEAD_TIME_COL: "double",
    DELAY_COL: "double",
    "on_time": "boolean",
    "dominant_category": "string",
}
KPI_NAMES = (
    "orders",
    "customers",
    "gmv",
    "mean_ticket",
    "cancel_rate",
    "repeat_share",
    "on_time_rate",
    "lead_time_mean",
    "lead_time_p95",
    "delay_mean",
    "late_share",
    "top20_customer_share",
    "monthly_growth_mean",
    "categories",
    "top3_category_share",
)


def monthly_orders(valid_df: DataFrame) -> DataFrame:
    """Count distinct `orders` per purchase `month`, omitting months with no rows."""
    return valid_df.groupBy(purchase_month()).agg(
        F.count_distinct("order_id").alias("orders")
    )


def monthly_trend(monthly_df: DataFrame, trend_months: int) -> DataFrame:
    """Add a moving average and growth rate to `monthly_orders`, skipping missing months.

    The windows are unpartitioned, which is safe with one row per calendar month.
    """
    trend = moving_average("orders", trend_months).alias(f"trend_{trend_months}m")
    return monthly_df.select(
        "month", "orders", trend, monthly_growth("orders").alias("growth_pct")
    )


def gmv_by(df: DataFrame, key: str) -> DataFrame:
    """Compute the exact `gmv` for each non-null value of `key`."""
    return (
        filter_not_null(df, key).groupBy(key).agg(F.sum("payment_value").alias("gmv"))
    )


def customer_totals(valid_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate distinct `orders`, exact `gmv` and any `extra_aggs` per non-null customer ID."""
    base_aggs = F.count_distinct("order_id").alias("orders"), F.sum(
        "payment_value"
    ).alias("gmv")
    return aggregate_by(
        filter_not_null(valid_df, "customer_id"),
        ["customer_id"],
        *base_aggs,
        *extra_aggs,
    )


@dataclass(frozen=True)
class SalesTotals:
    """Customer and category aggregates of valid rows, computed once and shared across analyses."""

    categories: DataFrame
    """`order_rows`, `payment_value` and `last_purchase` by `dominant_category`, including null.

    Negative payments are grouped separately, so revenue can be summed with or without them.
    """
    customers: DataFrame
    """The materialized result of `customer_totals`."""
    customer_count: int
    repeat_share: float | None

    @classmethod
    def of(cls, valid_df: DataFrame, *customer_aggs: Column) -> SalesTotals:
        """Aggregate materialized rows. `customer_aggs` are additional per-customer aggregates."""
        categories = valid_df.groupBy(
            "dominant_category", (F.col("payment_value") < 0).alias("is_negative")
        ).agg(
            F.count("*").alias("order_rows"),
            F.sum("payment_value").alias("payment_value"),
            F.max(PURCHASE_TS_COL).alias("last_purchase"),
        )

        def aggregate_customers() -> tuple[DataFrame, int, float | None]:
            customers = materialize(customer_totals(valid_df, *customer_aggs))
            return (
                customers,
                *customers.agg(F.count("*"), rate(F.col("orders") >= 2)).first(),
            )

        by_category, by_customer = run_in_parallel(
            valid_df.sparkSession,
            lambda: materialize_summary(categories),
            aggregate_customers,
        )
        return cls(by_category, *by_customer)


def top_categories_by_gmv(categories: DataFrame, count: int) -> DataFrame:
    """Return the top `count` categories of a materialized `gmv_by`, with the grand `total`."""
    total = categories.agg(F.sum("gmv")).scalar()
    top_df = categories.orderBy(F.desc("gmv"), "dominant_category").limit(count)
    return top_df.select(
        F.col("dominant_category").alias("category"), "gmv", total.alias("total")
    )


def pareto_curve(categories: DataFrame, count: int) -> DataFrame:
    """Return the top `count` categories with their individual and cumulative share of total GMV.

    The unpartitioned window processes only these `count` rows.
    """
    rank_window = Window.orderBy(F.desc("gmv"), "category")
    return top_categories_by_gmv(categories, count).select(
        F.row_number().over(rank_window).alias("gmv_rank"),
        "category",
        as_double("gmv").alias("gmv"),
        safe_ratio("gmv", "total").alias("gmv_share"),
        safe_ratio(F.sum("gmv").over(rank_window), "total").alias("gmv_share_cum"),
    )


@dataclass(frozen=True)
class CustomerSpend:
    """Materialized `gmv` per customer, with two thresholds from a single quantile search."""

    table: DataFrame
    count: int
    top_fraction: float
    lowest: float | None
    below_top: float | None
    cap: float | None

    @classmethod
    def of(
        cls, customers: DataFrame, settings: KpiSettings, count: int | None = None
    ) -> CustomerSpend:
        """Compute the top-customer threshold and histogram cap. Passing `count` avoids a scan."""
        count = customers.count() if count is None else count
        fraction = settings.top_customer_fraction
        rest_count = count - math.ceil(count * exact_fraction(fraction))
        threshold_quantile = min(1.0, max(0.0, (rest_count - 0.5) / max(1, count - 1)))
        quantiles = column_quantiles(
            customers, ["gmv"], [0, threshold_quantile, settings.gmv_cap_quantile]
        )
        return cls(customers, count, fraction, *quantiles["gmv"])


def customer_concentration(spend: CustomerSpend) -> DataFrame:
    """Compute customer count, GMV and GMV share for the top customers and the 'rest'.

    A quantile threshold avoids a sort; customers tied at it fill the remaining top slots.
    """
    customers = spend.table
    customer_count = spend.count
    fraction = spend.top_fraction
    top_count = math.ceil(customer_count * exact_fraction(fraction))
    gmv = F.col("gmv")
    above_threshold = as_double("gmv") > F.lit(spend.below_top).cast("double")
    tied_gmv = (top_count - F.count_if(above_threshold)) * F.max(
        F.when(~above_threshold, gmv)
    )
    top_gmv = fill_null(F.sum(F.when(above_threshold, gmv)), 0) + fill_null(tied_gmv, 0)
    totals = customers.agg(
        top_gmv.alias("top"), fill_null(F.sum(gmv), 0).alias("total")
    )

    def build_segment(name: str, size: int, amount: Column) -> Column:
        return F.struct(
            F.lit(name).alias("segment"),
            F.lit(size).cast("long").alias("customers"),
            as_double(amount).alias("gmv"),
            positive_share(amount, "total").alias("gmv_share"),
        )

    segments = F.array(
        build_segment(f"top{fraction * 100:g}", top_count, F.col("top")),
        build_segment(
            "rest", customer_count - top_count, F.col("total") - F.col("top")
        ),
    )
    return totals.select(F.inline(segments))


def orders_per_customer_histogram(customers: DataFrame, cap: int) -> DataFrame:
    """Count customers by order count, from 1 to `cap` or more, filling empty bins with 0."""
    grouped = customers.groupBy(
        clip(F.col("orders"), high=cap).cast("int").alias("order_count")
    )
    bin_rows = [(count,) for count in range(1, cap + 1)]
    return (
        create_local_df(customers.sparkSession, bin_rows, "order_count int")
        .join(grouped.agg(F.count("*").alias("customers")), "order_count", "left")
        .fillna(0)
    )


def customer_gmv_histogram(spend: CustomerSpend, bins: int) -> DataFrame:
    """Build a histogram of customer GMV, capped so that outliers do not distort the bins."""
    capped = {"gmv": clip(as_double("gmv"), high=spend.cap)}
    counts = histogram(spend.table, capped, bins, [("gmv", spend.lowest, spend.cap)])
    return counts.drop("measure").withColumnRenamed("count", "customers")


def _delivery_measures() -> dict[str, Column]:
    return {"lead_time": plausible_lead_time(), "delay": F.col(DELAY_COL)}


def delivery_histograms(
    valid_df: DataFrame, bins: int, extents: Extents | None = None
) -> DataFrame:
    """Build histograms of lead time and delay versus estimated delivery from materialized rows."""
    counts = histogram(valid_df, _delivery_measures(), bins, extents)
    return counts.withColumnRenamed("count", "order_rows")


def _on_time_counts() -> list[Column]:
    return [
        F.count("*").alias("order_rows"),
        F.count_if("on_time").alias("on_time_rows"),
    ]


def on_time_by_month(valid_df: DataFrame) -> DataFrame:
    """Compute the on-time rate per purchase month. Undelivered rows count as not on time."""
    by_month = valid_df.groupBy(purchase_month())
    return by_month.agg(*_on_time_counts(), rate("on_time").alias("on_time_rate"))


def _logistics_metrics() -> list[Column]:
    """Return the aggregate expressions for the logistics KPIs.

    Null delays lower the on-time rate but not the late share, so the two may not sum to 1.
    """
    return [
        F.avg(plausible_lead_time()).alias("lead_time_mean"),
        F.avg(DELAY_COL).alias("delay_mean"),
        rate(F.col(DELAY_COL) > 0).alias("late_share"),
        rate("on_time").alias("on_time_rate"),
    ]


def with_lead_time_quantile(
    summary: DataFrame, valid_df: DataFrame, key: str, quantile: float
) -> DataFrame:
    """Add the exact `lead_time_p95` per `key` to `summary`, using the materialized `valid_df`."""
    lead_times = valid_df.select(key, plausible_lead_time().alias("days"))
    quantiles = exact_quantiles(lead_times, "days", [quantile], by=[key]).select(
        null_safe_group_key([key]).alias("_group"),
        F.get("quantiles", 0).alias("lead_time_p95"),
    )
    keyed_df = summary.withColumn("_group", null_safe_group_key([key]))
    return keyed_df.join(quantiles, "_group", "left").drop("_group")


def delivery_stats(valid_df: DataFrame, key: str, quantile: float) -> DataFrame:
    """Compute the logistics KPIs per value of `key`, treating null as a separate group."""
    valid_df = materialize(valid_df.select(key, LEAD_TIME_COL, DELAY_COL, "on_time"))
    summary = valid_df.groupBy(key).agg(
        F.count("*").alias("order_rows"), *_logistics_metrics()
    )
    metric_cols = [
        "lead_time_mean",
        "lead_time_p95",
        "delay_mean",
        "late_share",
        "on_time_rate",
    ]
    return with_lead_time_quantile(summary, valid_df, key, quantile).select(
        key, "order_rows", *metric_cols
    )


def _distinct_orders(valid_df: DataFrame) -> DataFrame:
    """Count distinct `orders` per `order_month`, with the grand total in the null-month row.

    Each order is shuffled only once.
    """
    months = F.collect_set(purchase_month()).alias("months")
    rollup_months = F.array_append("months", F.lit(None).cast("date"))
    return (
        filter_not_null(valid_df, "order_id")
        .groupBy("order_id")
        .agg(months)
        .select(F.explode(rollup_months).alias("order_month"))
        .groupBy("order_month")
        .agg(F.count("*").alias("orders"))
    )


def _order_metrics(valid_df: DataFrame) -> DataFrame:
    """Roll up row-level metrics by `month`, with the grand total in the null-month row.

    Orders are counted separately: a distinct count in the same aggregation would shuffle every
    metric at order granularity.
    """
    gmv = F.sum(F.when(F.isnotnull("order_id"), F.col("payment_value")))
    extents = [
        F.struct(F.lit(name), as_double(F.min(measure)), as_double(F.max(measure)))
        for name, measure in _delivery_measures().items()
    ]
    metrics = (
        valid_df.select("*", purchase_month())
        .rollup("month")
        .agg(
            as_double(gmv).alias("gmv"),
            rate("canceled").alias("cancel_rate"),
            F.array(*extents).alias("extents"),
            *_on_time_counts(),
            *_logistics_metrics(),
        )
    )
    return (
        metrics.join(
            _distinct_orders(valid_df), F.equal_null("month", "order_month"), "left"
        )
        .withColumns(
            {
                "orders": fill_null("orders", 0),
                "mean_ticket": safe_ratio("gmv", "orders"),
            }
        )
        .drop("order_month")
    )


@dataclass(frozen=True)
class SalesSummary:
    """Valid rows and materialized aggregates shared by the KPIs and their charts."""

    rows: DataFrame
    figures: DataFrame
    categories: DataFrame
    spend: CustomerSpend
    concentration: DataFrame
    repeat_share: float | None
    lead_time_tail: float | None
    has_categories: bool
    settings: KpiSettings

    @classmethod
    def of(
        cls,
        fact: DataFrame,
        settings: KpiSettings = KpiSettings(),
        totals: SalesTotals | None = None,
    ) -> SalesSummary:
        """Summarise a fact table, reusing precomputed `totals` if provided.

        Missing delivery columns are derived where possible and otherwise filled with null.
        """
        defaults = {
            name: F.lit(None).cast(dtype) for name, dtype in OPTIONAL_COLUMNS.items()
        }
        conformed_df = conform_schema(
            delivery_metrics(fact), "fact table", REQUIRED_COLUMNS, defaults
        )
        valid_df = valid_orders(conformed_df).select(
            *REQUIRED_COLUMNS, *OPTIONAL_COLUMNS
        )
        valid_df = ensure_materialized(
            valid_df.withColumn("canceled", is_canceled()).drop("order_status")
        )

        def aggregate_sales() -> (
            tuple[DataFrame, CustomerSpend, DataFrame, float | None]
        ):
            sales_totals = totals or SalesTotals.of(valid_df)
            categories = materialize_summary(
                gmv_by(sales_totals.categories, "dominant_category")
            )
            spend = CustomerSpend.of(
                sales_totals.customers, settings, sales_totals.customer_count
            )
            return (
                categories,
                spend,
                materialize_summary(customer_concentration(spend)),
                sales_totals.repeat_share,
            )

        lead_times = valid_df.select(plausible_lead_time().alias("days"))
        order_metrics, sales_metrics, quantiles = run_in_parallel(
            fact.sparkSession,
            lambda: materialize_summary(_order_metrics(valid_df)),
            aggregate_sales,
            lambda: column_quantiles(
                lead_times, ["days"], [settings.lead_time_quantile]
            ),
        )
        has_categories = "dominant_category" in fact.columns
        return cls(
            valid_df,
            order_metrics,
            *sales_metrics,
            *quantiles["days"],
            has_categories,
            settings,
        )

    def _trend(self) -> DataFrame:
        return monthly_trend(
            filter_not_null(self.figures, "month").coalesce(1),
            self.settings.trend_months,
        )

    def kpi_table(self) -> DataFrame:
        """Return the fifteen KPIs as `kpi`/`value` rows; null if undefined or missing input."""
        top_categories = top_categories_by_gmv(
            self.categories, self.settings.top_categories
        )
        top_customers = self.concentration.where(F.col("segment") != "rest")
        category_count = F.count("*") if self.has_categories else F.lit(None)
        single_row_dfs = [
            self.figures.where(F.isnull("month")).fillna({"gmv": 0}),
            top_customers.select(F.col("gmv_share").alias("top20_customer_share")),
            self._trend().agg(F.avg("growth_pct").alias("monthly_growth_mean")),
            self.categories.agg(category_count.alias("categories")),
            top_categories.agg(
                positive_share(F.sum("gmv"), F.max("total")).alias(
                    "top3_category_share"
                )
            ),
        ]
        spark = self.rows.sparkSession
        values = {"orders": 0, "gmv": 0, "customers": self.spend.count}
        values |= {
            "repeat_share": self.repeat_share,
            "lead_time_p95": self.lead_time_tail,
        }
        for row in run_in_parallel(spark, *(df.first for df in single_row_dfs)):
            values |= row.asDict() if row else {}
        kpis = [
            (name, None if values.get(name) is None else float(values[name]))
            for name in KPI_NAMES
        ]
        return create_local_df(spark, kpis, "kpi string, value double")

    def chart_tables(self) -> dict[str, DataFrame]:
        """Return the data for the demand, logistics and customer charts, keyed by chart name."""
        settings = self.settings
        bins = self.settings.histogram_bins
        total_row = self.figures.where(F.isnull("month")).first() or Row(extents=[])
        on_time_cols = ["month", "order_rows", "on_time_rows", "on_time_rate"]
        return {
            "monthly_order_trend": self._trend(),
            "category_pareto": pareto_curve(
                self.categories, settings.pareto_categories
            ),
            "delivery_histograms": delivery_histograms(
                self.rows, bins, total_row.extents
            ),
            "on_time_by_month": filter_not_null(self.figures, "month")
            .select(*on_time_cols)
            .coalesce(1),
            "orders_per_customer_histogram": orders_per_customer_histogram(
                self.spend.table, settings.order_count_cap
            ),
            "customer_gmv_histogram": customer_gmv_histogram(self.spend, bins),
            "customer_concentration": self.concentration.coalesce(1),
        }
