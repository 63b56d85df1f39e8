"""Run the full pipeline: build the fact table, run five analyses and write twenty CSV tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import __version__
from orderlens.analytics.kpis import SalesTotals
from orderlens.analytics.rfm import history_aggregates
from orderlens.analytics.selection import valid_orders
from orderlens.jobs import dataset, delay, forecast, kpis, mining, segments
from orderlens.schema import ShopTables, conform_schema
from orderlens.session import run_in_parallel, scratch_scope, create_local_df
from orderlens.settings import Settings
from orderlens.sources import files
from orderlens.sources.csv_files import load_raw_tables
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.stored_fact import FACT, fact_table, read_fact
from orderlens.sources.tables import SHOP_TABLES, read_shop

log = logging.getLogger(__name__)

# Analysis entry points, keyed by settings section name.
ANALYSES = {
    "kpis": kpis.run,
    "forecast": forecast.run,
    "delay": delay.run,
    "segments": segments.run,
    "mining": mining.run,
}
# Analyses that share the same per-customer and per-category aggregates.
_ANALYSES_USING_TOTALS = {kpis.run, segments.run, mining.run}

# Expected CSV outputs of each step.
OUTPUTS = {
    "dataset": tuple(f"{name}_processed" for name in SHOP_TABLES),
    "fact_export": (FACT,),
    "kpis": ("kpis_eda",),
    "forecast": (
        "forecast_metrics",
        "forecast_predictions_test",
        "forecast_winners_summary",
    ),
    "delay": ("metrics", "cv_folds", "predictions_oof"),
    "segments": ("customers_with_cluster", "cluster_profile", "cluster_sizes"),
    "mining": (
        "market_basket_rules",
        "cohort_retention_long",
        "cohort_retention_matrix",
        "abc_categories",
    ),
}


@dataclass(frozen=True)
class _ProgressTracker:
    """Tracks completed steps, and their inputs and settings, with markers in the output folder."""

    out: OutputFolder
    inputs: int | None
    settings: Settings
    merges: int | None = None

    def is_finished(self, step: str) -> bool:
        """Return whether the step's completion marker is current and its outputs are complete."""
        is_current = files.read_marker(
            self.out.spark, self._marker(step)
        ) == self._stamp(step)
        return is_current and all(
            self.out.is_complete(name, "csv") for name in OUTPUTS[step]
        )

    @contextmanager
    def running(self, step: str) -> Iterator[None]:
        """Mark the step as started on entry, and as finished only if the block succeeds."""
        log.info("Running step %s", step)
        files.write_marker(self.out.spark, self._marker(step), "started")
        yield
        files.write_marker(self.out.spark, self._marker(step), self._stamp(step))

    def _marker(self, step: str) -> str:
        return f"{self.out.root}/_progress/{step}"

    def _stamp(self, step: str) -> str:
        step_settings = getattr(self.settings, step, None)
        input_state = (
            self.inputs,
            self.merges,
            self.settings.csv,
            self.settings.preparation,
        )
        hash_inputs = (__version__, input_state, step_settings)
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()


def load_shop(
    spark: SparkSession, data_dir: str, input_format: str, settings: Settings
) -> ShopTables:
    """Load and validate the five input tables from 'parquet' tables or raw 'csv' files."""
    read_csv = partial(
        load_raw_tables, quoted_line_breaks=settings.csv.quoted_line_breaks
    )
    return {"parquet": read_shop, "csv": read_csv}[input_format](spark, data_dir)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the path, size and modification time of each file under `paths` without opening it."""
    existing = [path for path in paths if files.exists(spark, path)]
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing)
    )
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def shared_totals(fact: DataFrame) -> SalesTotals:
    """Aggregate a stored fact table into the totals shared by the KPI, segment and mining jobs."""
    orders = valid_orders(conform_schema(fact, "fact table", mining.REQUIRED_COLUMNS))
    return SalesTotals.of(orders, *history_aggregates())


def analysis_steps(
    fact: DataFrame, out: OutputFolder, settings: Settings, totals: SalesTotals | None
) -> dict[str, Callable[[], DataFrame]]:
    """Map each analysis name to a callable bound to the fact table and its `shared_totals`."""
    steps = {}
    for name, run in ANALYSES.items():
        kwargs = {"totals": totals} if run in _ANALYSES_USING_TOTALS else {}
        steps[name] = partial(run, fact, out, vars(settings)[name], **kwargs)
    return steps


def _pending_steps(
    fact: DataFrame, progress: _ProgressTracker
) -> dict[str, Callable[[], object]]:
    """Return the unfinished analysis and export steps, sharing totals if several need them."""
    pending = [
        step for step in (*ANALYSES, "fact_export") if not progress.is_finished(step)
    ]
    steps_using_totals = [
        step for step in pending if ANALYSES.get(step) in _ANALYSES_USING_TOTALS
    ]
    totals = shared_totals(fact) if len(steps_using_totals) > 1 else None
    steps = analysis_steps(fact, progress.out, progress.settings, totals)
    steps["fact_export"] = partial(progress.out.write, FACT, fact, "csv")
    return {step: steps[step] for step in pending}


def run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    input_format: str = "parquet",
) -> DataFrame:
    """Build the fact table, run all analyses on it, and return each output's row count.

    Inputs are validated before anything is written. A rerun with the same `output_dir` repeats
    only steps that are unfinished or whose inputs or settings have changed. Updates merged into
    the stored fact table count as input changes and are preserved until the table is rebuilt.
    """
    table_paths = [table.path(data_dir) for table in SHOP_TABLES.values()]
    input_fingerprint = fingerprint(
        spark, table_paths if input_format == "parquet" else [data_dir]
    )
    out = OutputFolder.at(spark, output_dir)
    progress = _ProgressTracker(out, input_fingerprint, settings)

    if not (progress.is_finished("dataset") and out.is_complete(FACT, "parquet")):
        shop = load_shop(spark, data_dir, input_format, settings)
        with progress.running("dataset"):
            dataset.run(shop, out, settings.preparation, processed_format="csv")
    fact = read_fact(spark, out.path(FACT, "parquet"))
    progress = replace(
        progress, merges=fact_table(spark, out.path(FACT, "parquet")).version()
    )

    def run_and_count_rows(
        step: str, run: Callable[[], object] | None
    ) -> list[tuple[str, int]]:
        if run:
            with progress.running(step):
                run()
        return [(name, out.count_csv_rows(name)) for name in OUTPUTS[step]]

    with scratch_scope():
        pending = _pending_steps(fact, progress)
        counts = run_in_parallel(
            spark,
            *(partial(run_and_count_rows, step, pending.get(step)) for step in OUTPUTS),
        )
    rows = [count for step_counts in counts for count in step_counts]
    return create_local_df(spark, rows, "output_name string, row_count bigint")
