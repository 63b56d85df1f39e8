"""Merge the change log, republish all analyses, and report changes in their headline metrics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics import delay, forecast, kpis, revenue_classes, rfm
from orderlens.functions.numbers import fill_null
from orderlens.jobs.incremental import merge_updates, ensure_fact_table
from orderlens.jobs.run_all import analysis_steps, shared_totals
from orderlens.session import ensure_materialized, run_in_parallel, scratch_scope
from orderlens.settings import Settings
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.stored_fact import FACT, fact_table, read_fact
from orderlens.sources.tables import ORDER_UPDATES, read_shop, read_table


def _compute_analysis_results(
    fact: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Compute only the part of each analysis that its headline metrics require."""
    totals = shared_totals(fact)

    def select_best_models() -> DataFrame:
        series = forecast.category_series(fact, settings.forecast.top_series)
        models = forecast.backtest_models(series, "category", settings.forecast)
        return forecast.forecast_winners(
            forecast.predict(models, "category"), "category"
        )

    def count_customers() -> DataFrame:
        return rfm.rfm_scaled(fact, settings.segments, totals).agg(
            F.count("*").alias("customers")
        )

    delay_aggregates = F.count("*").alias("orders"), F.avg("late").alias("late_rate")
    steps = {
        "kpis": lambda: kpis.SalesSummary.of(fact, settings.kpis, totals).kpi_table(),
        "forecast": select_best_models,
        "delay": lambda: delay.delay_features(fact).agg(*delay_aggregates),
        "segments": count_customers,
        "mining": lambda: revenue_classes.category_revenue(totals.categories),
    }
    return dict(
        zip(steps, run_in_parallel(fact.sparkSession, *steps.values()), strict=True)
    )


def _published_results(
    fact: DataFrame, out: OutputFolder, settings: Settings
) -> dict[str, DataFrame]:
    """Write the fact table and all analyses, and return the inputs to the headline metrics."""
    totals = shared_totals(fact)
    steps = analysis_steps(fact, out, settings, totals)
    *results, _ = run_in_parallel(
        out.spark, *steps.values(), partial(out.write, FACT, fact, "csv")
    )
    return dict(zip(steps, results, strict=True)) | {
        "segments": out.read("cluster_sizes", "csv", "cluster int, customers bigint"),
        "mining": revenue_classes.category_revenue(totals.categories),
    }


def _headline_metrics(results: Mapping[str, DataFrame], value_col: str) -> DataFrame:
    """Return one row per metric, with `analysis`, `figure` and the value in `value_col`."""
    delay_metrics = results["delay"].select(F.col("orders").cast("double"), "late_rate")
    metrics_by_analysis = {
        "kpi": results["kpis"],
        "forecast": results["forecast"].select("category", "mae"),
        "delay": delay_metrics.unpivot([], delay_metrics.columns, "figure", "value"),
        "segments": results["segments"].agg(
            F.lit("customers"), fill_null(F.sum("customers"), 0)
        ),
        "mining": results["mining"],
    }
    metric_dfs = [
        df.toDF("figure", value_col).select(
            F.lit(analysis).alias("analysis"), "figure", F.col(value_col).cast("double")
        )
        for analysis, df in metrics_by_analysis.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


@scratch_scope()
def refresh_analyses_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge the change log into the stored fact table and overwrite all analysis outputs.

    Returns the headline metrics for the table as originally built and with all changes merged so
    far, and writes them to `figure_changes`. Builds the table first if the output folder has none.
    """
    shop = read_shop(spark, data_dir)
    updates = read_table(spark, data_dir, ORDER_UPDATES)
    out = OutputFolder.at(spark, output_dir)
    fact_path = ensure_fact_table(shop, out)

    def compute_baseline_metrics() -> DataFrame:
        fact = out.read(FACT, "parquet")
        return _headline_metrics(
            _compute_analysis_results(fact, settings), "value_before"
        )

    def merge_and_publish() -> DataFrame:
        merge_updates(fact_table(spark, fact_path), shop, updates)
        # Each read joins the table to its changes (merge-on-read), so materialize it once for reuse.
        fact = ensure_materialized(read_fact(spark, fact_path))
        return _headline_metrics(_published_results(fact, out, settings), "value_after")

    before, after = run_in_parallel(spark, compute_baseline_metrics, merge_and_publish)
    return out.store(
        "figure_changes", before.join(after, ["analysis", "figure"], "full")
    )
