"""Analysis settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from orderlens.schema import DEFAULT_CATEGORY


@dataclass(frozen=True)
class CsvSettings:
    """Options for reading raw CSV files."""

    quoted_line_breaks: bool = True
    """If disabled, large files are split across tasks and a parse error affects only one line."""


@dataclass(frozen=True)
class PreparationSettings:
    """Transformations from real data to demo data. Off by default because they overwrite values."""

    shift_dates: bool = False
    recode_categories: bool = False
    reassign_customers: bool = False
    cancel_orders: bool = False
    target_date: str = "2026-02-01"
    category_labels: Sequence[str] = tuple(f"cat_{i}" for i in range(10))
    fallback_category: str = DEFAULT_CATEGORY
    repeat_rate: float = 0.18
    pool_fraction: float = 0.25
    cancel_rate: float = 0.07
    seed: int = 42


@dataclass(frozen=True)
class KpiSettings:
    """Thresholds and limits for KPIs and their chart data."""

    lead_time_quantile: float = 0.95
    top_customer_fraction: float = 0.2
    top_categories: int = 3
    pareto_categories: int = 10
    trend_months: int = 3
    histogram_bins: int = 30
    order_count_cap: int = 6
    gmv_cap_quantile: float = 0.99


@dataclass(frozen=True)
class ForecastSettings:
    """Series selection, train/test split and training settings for demand forecasting."""

    top_series: int = 6
    horizon: int = 3
    min_months: int = 12
    min_ridge_rows: int = 6
    ridge_alpha: float = 1.0
    chart_history_months: int = 6


@dataclass(frozen=True)
class DelaySettings:
    """Cross-validation and training settings for the late-delivery model."""

    folds: int = 3
    max_iterations: int = 5000
    threshold_steps: int = 20


@dataclass(frozen=True)
class SegmentSettings:
    """Settings for spend winsorization and k-means clustering."""

    clusters: int = 4
    restarts: int = 10
    seed: int = 42
    winsor_low: float = 0.01
    winsor_high: float = 0.99


@dataclass(frozen=True)
class RepeatPurchaseSettings:
    """Prediction horizon and training settings for the repeat-purchase model."""

    horizon_days: int = 90
    max_iterations: int = 5000


@dataclass(frozen=True)
class MiningSettings:
    """Settings for association rules, cohort analysis and ABC classification."""

    min_support: float = 0.005
    top_rules: int = 30
    cohort_months: int = 12
    abc_cuts: Sequence[float] = (0.80, 0.95)


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size, join salting and trigger settings for streaming queries."""

    files_per_batch: int = 1000
    join_salts: int = 8
    """Salt buckets per hot key in stream-stream joins. Cannot be changed after the first run."""
    interval: str | None = None
    """Trigger interval, e.g. '1 minute'. If unset, a query processes available data and stops."""


@dataclass(frozen=True)
class Settings:
    """Settings for a complete run, with one section per job."""

    csv: CsvSettings = CsvSettings()
    preparation: PreparationSettings = PreparationSettings()
    kpis: KpiSettings = KpiSettings()
    forecast: ForecastSettings = ForecastSettings()
    delay: DelaySettings = DelaySettings()
    segments: SegmentSettings = SegmentSettings()
    repeat_purchase: RepeatPurchaseSettings = RepeatPurchaseSettings()
    mining: MiningSettings = MiningSettings()
    streams: StreamSettings = StreamSettings()

    @classmethod
    def from_sections(cls, sections: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Build settings from defaults and overrides such as `{"segments": {"clusters": 5}}`."""
        defaults = vars(cls())
        for name, values in sections.items():
            if name not in defaults:
                raise ValueError(
                    f"Unknown settings section {name!r}; known: {list(defaults)}"
                )
            unknown_keys = sorted(set(values) - set(vars(defaults[name])))
            if unknown_keys:
                raise ValueError(f"Unknown settings {unknown_keys} in section {name!r}")
        return cls(
            **{
                name: replace(defaults[name], **values)
                for name, values in sections.items()
            }
        )
