"""Publish the business KPIs and their chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics.kpis import SalesSummary, SalesTotals
from orderlens.plans.inputs import fact_view
from orderlens.session import run_in_parallel, scratch_scope
from orderlens.settings import KpiSettings
from orderlens.sources.outputs import OutputFolder


@scratch_scope()
def run(
    fact: DataFrame,
    out: OutputFolder,
    settings: KpiSettings = KpiSettings(),
    totals: SalesTotals | None = None,
) -> DataFrame:
    """Write `kpis_eda` and the tables under `charts/`; return the KPIs."""
    summary = SalesSummary.of(fact, settings, totals)
    kpis, _ = run_in_parallel(
        out.spark,
        summary.kpi_table,
        lambda: out.below("charts").publish(summary.chart_tables()),
    )
    out.write("kpis_eda", kpis.coalesce(1), "csv")
    return kpis


def kpi_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: KpiSettings = KpiSettings(),
) -> DataFrame:
    """Compute and publish the 15 demand, logistics and customer KPIs from the shop tables."""
    return run(fact_view(spark, data_dir), OutputFolder.at(spark, output_dir), settings)
