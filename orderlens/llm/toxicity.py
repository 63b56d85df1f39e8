"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a few latent factors that model pairwise interactions. An insult
combined with the name of a group can therefore score high even if neither term does alone.
Spark samples the labelled rows, counts their terms and selects the most informative features; the
model is fitted on that bounded table. Scoring is a column function and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import (
    ArrayKernel,
    make_column_udf,
    map_chunks,
    columns_to_numpy,
    sanitize_utf8,
)
from orderlens.llm.characters import IN_WORD, character_classes
from orderlens.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
    fit_factorization_machine,
)
from orderlens.llm.ragged import Ragged, slice_hashes
from orderlens.session import materialize, scratch_scope

SLOT_BITS = 24
STEM_LETTERS = 5
# Term frequency is measured per DENSITY_TERMS terms, with DENSITY_PADDING added to the text length.
DENSITY_TERMS, DENSITY_PADDING = 450, 150


def hashed_terms(texts: pa.Array, char_classes: np.ndarray) -> Ragged:
    """Return the hash slot of each lowercased word and, if the word is long enough, of its stem."""
    code_points = Ragged.of_code_points(pc.utf8_lower(texts))
    starts, ends = code_points.runs(
        char_classes.take(code_points.values, mode="clip") & IN_WORD > 0
    )
    term_ends = np.column_stack([ends, np.minimum(ends, starts + STEM_LETTERS)])
    slots = slice_hashes(code_points.values, starts[:, None], term_ends) >> np.uint64(
        64 - SLOT_BITS
    )
    slots = slots.astype(np.int32) ^ np.array([0, 1], np.int32)
    terms = Ragged(slots.ravel(), 2 * np.searchsorted(starts, code_points.offsets))
    return terms.where((ends - starts)[:, None] >= [1, STEM_LETTERS])


@dataclass(frozen=True)
class TermTable:
    """Hash slots selected as features, each with a scale based on its absolute log odds ratio."""

    slots: np.ndarray
    scales: np.ndarray

    def feature_numbers(self) -> np.ndarray:
        """Return a lookup table from hash slot to 1-based feature index, or 0 if not selected."""
        lookup = np.zeros(1 << SLOT_BITS, np.min_scalar_type(len(self.slots)))
        lookup[self.slots] = np.arange(len(self.slots)) + 1
        return lookup

    def rows(
        self, features: Ragged, counts: np.ndarray, n_terms: np.ndarray
    ) -> SparseRows:
        term_frequency = (
            counts * (DENSITY_TERMS / (n_terms + DENSITY_PADDING))[features.rows]
        )
        return SparseRows(
            features, self.scales[features.values] * np.sqrt(term_frequency)
        )


def _count_features(
    terms: Ragged, feature_lookup: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    feature_ids = feature_lookup[terms.values].astype(np.int64)
    return terms.with_values(feature_ids - 1).where(feature_ids > 0).tally()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its feature extraction tables."""

    character_table: np.ndarray
    terms: TermTable
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return each full text's toxicity probability. Null or empty texts use only the bias."""

        def make_kernel() -> ArrayKernel:
            feature_lookup = self.terms.feature_numbers()

            def score_batch(texts: pa.Array) -> pa.Array:
                terms = hashed_terms(texts, self.character_table)
                features = self.terms.rows(
                    *_count_features(terms, feature_lookup), terms.lengths
                )
                return pa.array(self.machine.probabilities(features))

            return score_batch

        return make_column_udf(make_kernel, "double")(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 1024,
    training: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a model on at most `max_rows` labelled documents, sampled by a hash of the id.

    The features are the `max_terms` hash slots most associated with the label in that sample.
    Labels are 0 or 1. Rows with a null id or label are ignored, ids with conflicting labels are
    treated as toxic, and texts are deduplicated per label. Invalid UTF-8 is replaced with U+FFFD,
    as in scoring. With no labelled text, every score is 0.2.
    """
    join_key = F.col(id_column).alias("id")
    toxic = F.col(label).cast("int").alias("toxic")
    with scratch_scope():
        valid_labels = (
            labels.select(join_key, toxic)
            .dropna()
            .join(docs.select(join_key), "id", "semi")
        )
        sampled_labels = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
        sampled_labels = F.broadcast(
            sampled_labels.orderBy(F.xxhash64("id")).limit(max_rows)
        )
        texts = docs.select(join_key, F.col(text).alias("text")).join(
            sampled_labels, "id"
        )
        sample = materialize(_count_terms(texts.select("toxic", "text").distinct()))
        terms = _select_top_terms(sample, max_terms)
        features, targets = _collect_features(sample, terms, max_rows)
    model = fit_factorization_machine(features, targets, len(terms.slots), training)
    return ToxicityModel(character_classes(), terms, model)


def _count_terms(texts: DataFrame) -> DataFrame:
    char_classes = character_classes()

    def count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = hashed_terms(sanitize_utf8(batch["text"]), char_classes)
        return _build_term_count_batch(batch["toxic"], terms.lengths, *terms.tally())

    schema = "toxic int, n_terms long, terms array<int>, counts array<int>"
    return map_chunks(texts, "text", count_batch_terms, schema)


def _build_term_count_batch(
    toxic: pa.Array, n_terms: np.ndarray, terms: Ragged, counts: np.ndarray
) -> pa.RecordBatch:
    list_columns = [
        terms.with_values(values.astype(np.int32)).to_lists()
        for values in (terms.values, counts)
    ]
    return pa.record_batch(
        [toxic, n_terms, *list_columns], ["toxic", "n_terms", "terms", "counts"]
    )


def _select_top_terms(sample: DataFrame, max_terms: int) -> TermTable:
    """Select the top hash slots by G-test against the label, among those in at least two texts."""
    n_distinct_terms = F.size("terms").cast("long")
    toxic_terms, total_terms = sample.agg(
        F.sum(n_distinct_terms * F.col("toxic")), F.sum(n_distinct_terms)
    ).first()
    base_rate = ((toxic_terms or 0) + 1) / ((total_terms or 0) + 2)
    toxic_count = F.sum("toxic")
    doc_count = F.count("*")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / (doc_count * expected_rate)
        )

    statistic = g_test_term(toxic_count, base_rate) + g_test_term(
        doc_count - toxic_count, 1 - base_rate
    )
    log_ratio = F.log(
        (toxic_count / base_rate + 2)
        / ((doc_count - toxic_count) / (1 - base_rate) + 2)
    )
    top_terms = (
        sample.select("toxic", F.explode("terms").alias("slot"))
        .groupBy("slot")
        .agg(
            doc_count.alias("texts"),
            statistic.alias("statistic"),
            log_ratio.alias("log_ratio"),
        )
        .where(F.col("texts") > 1)
        .orderBy(F.desc("statistic"), "slot")
        .limit(max_terms)
    )
    slots, log_ratios = columns_to_numpy(top_terms.toArrow(), "slot", "log_ratio")
    return TermTable(slots, np.maximum(np.abs(log_ratios), 1) / 3)


def _collect_features(
    sample: DataFrame, terms: TermTable, max_rows: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's features and labels in an order that is independent of partitioning."""

    def select_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = Ragged.of_lists(batch["terms"])
        counts = Ragged.of_lists(batch["counts"]).values
        feature_ids = terms.feature_numbers()[slots.values].astype(np.int32)
        features = slots.with_values(feature_ids - 1).where(feature_ids > 0)
        return _build_term_count_batch(
            batch["toxic"], batch["n_terms"], features, counts[feature_ids > 0]
        )

    features_df = map_chunks(sample, "terms", select_features, sample.schema.toDDL())
    table = (
        features_df.orderBy(F.xxhash64(*features_df.columns)).limit(max_rows).toArrow()
    )
    features, counts = (
        Ragged.of_lists(table[name].combine_chunks()) for name in ("terms", "counts")
    )
    targets, n_terms = columns_to_numpy(table, "toxic", "n_terms")
    return terms.rows(features, counts.values, n_terms), targets
