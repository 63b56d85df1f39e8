"""URL filtering with allow and block rules, falling back to a trained model if no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Training and
scoring use only built-in Spark functions: each training pass is one aggregation that returns at
most one gradient entry per weight, and scoring is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import constant, fill_null
from orderlens.operators.descent import minimize
from orderlens.session import cached

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: from the first `://` to `/`, `?` or `#`, else empty."""
    host = F.regexp_extract(fill_null(url, ""), HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`. Empty if the URL has no `://`."""
    return F.regexp_extract(fill_null(url, ""), HOST_AND_PATH, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct, or null. Ties go to the first rule listed."""
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    fields = "verdict: string, host: string, path: string, name: string"
    rule_records = [rule._asdict() | {"name": rule.name} for rule in sorted_rules]

    def matches_url(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    return F.get(
        F.filter(constant(rule_records, f"array<struct<{fields}>>"), matches_url), 0
    )


def _hash_ngrams(host: Column, path: Column, slots: int) -> Column:
    """Return the distinct hash slots of a URL's n-grams, with separators and digits normalised."""

    def extract_ngrams(part: Column, size: int) -> Column:
        padded = F.concat(
            F.lit(" "), F.translate(F.lower(part), "123456789", "0" * 9), F.lit(" ")
        )
        words = F.regexp_replace(padded, r"[^\p{L}0]+", " ")
        return F.regexp_extract_all(words, F.lit(f"(?=(.{{{size}}}))"), 1)

    ngrams = F.concat(
        *(extract_ngrams(part, size) for part in (host, path) for size in NGRAM_SIZES)
    )
    return F.array_distinct(
        F.transform(ngrams, lambda ngram: F.pmod(F.hash(ngram), slots))
    )


def _margin(features: Column, weights: np.ndarray) -> Column:
    """Compute the log-odds of an L2-normalised feature vector. The last weight is the intercept."""
    weight_array = constant(weights.tolist(), "array<double>")
    weight_sum = F.aggregate(
        features, F.lit(0.0), lambda acc, slot: acc + F.get(weight_array, slot)
    )
    return weight_sum * _feature_value(features) + F.get(weight_array, len(weights) - 1)


def _feature_value(features: Column) -> Column:
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash slot, followed by the intercept."""

    weights: np.ndarray

    def features(self, host: Column, path: Column) -> Column:
        return _hash_ngrams(host, path, len(self.weights) - 1)

    def block_probability(self, features: Column) -> Column:
        return _sigmoid(_margin(features, self.weights))


def fit_url_model(
    labelled_df: DataFrame,
    url: str = "url",
    blocked: str = "blocked",
    slots: int = 1 << 15,
    l2_penalty: float = 0.05,
    tolerance: float = 0.005,
) -> UrlModel:
    """Fit the model by minimising total log loss plus `l2_penalty / 2` times the squared weights.

    Rows with a null label are ignored, and duplicate rows each contribute to the loss. With no
    training rows, every predicted probability is 0.5.
    """
    examples = labelled_df.where(F.col(blocked).isNotNull()).select(
        _hash_ngrams(extract_host(url), extract_path(url), slots).alias("features"),
        F.col(blocked).cast("double").alias("label"),
    )
    features = F.col("features")
    label = F.col("label")
    margin = F.col("margin")
    is_intercept = F.col("slot") == slots
    feature_value = F.when(is_intercept, 1.0).otherwise(_feature_value(features))
    row_loss = (
        F.greatest(margin, F.lit(0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
    aggregations = F.sum((_sigmoid(margin) - label) * feature_value), F.sum(
        row_loss * is_intercept.cast("int")
    )
    exploded_slots = F.explode(F.array_append(features, slots)).alias("slot")

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty / 2 * (weights @ weights)
        gradient = l2_penalty * weights
        scored = examples.withColumn("margin", _margin(features, weights)).select(
            "*", exploded_slots
        )
        for slot, slot_gradient, slot_loss in (
            scored.groupBy("slot").agg(*aggregations).collect()
        ):
            gradient[slot] += slot_gradient
            loss += slot_loss
        return loss, gradient

    with cached(examples):
        return UrlModel(minimize(objective, np.zeros(slots + 1), tolerance))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url: str = "url",
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` to every row.

    The verdict comes from the longest matching rule, falling back to the model. A URL that is null
    or lacks `://` gets an empty host and path and is scored on the intercept alone. Existing
    columns with the same names are overwritten, and duplicate rows are preserved.
    """
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    probability = F.col("block_probability")
    model_verdict = F.when(probability > block_threshold, "block").otherwise("allow")
    return (
        pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("rule", longest_matching_rule(host, path, rules))
        .withColumn("block_probability", model.features(host, path))
        .withColumn("block_probability", model.block_probability(probability))
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": F.coalesce(rule["verdict"], model_verdict),
            }
        )
    )
