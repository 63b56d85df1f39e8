"""Tests that the factorization machine learns term interactions and flags held-out toxic text."""

from itertools import combinations

import numpy as np
import pytest

from orderlens.llm import queries
from orderlens.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
)
from orderlens.llm.ragged import Ragged
from orderlens.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_column_mapping,
    table,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_probabilities_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(3, 6))
    )
    entries = [(0, 0.5), (2, 1.0), (5, 0.2)]
    features, values = map(np.array, zip(*entries))
    margin = 0.3 + model.weights[features] @ values
    for (i, x), (j, y) in combinations(entries, 2):
        margin += model.factors[:, i] @ model.factors[:, j] * x * y
    actual = model.probabilities(
        SparseRows(Ragged.of_lengths(features, [3, 0]), values)
    )
    assert actual == pytest.approx(1 / (1 + np.exp([-margin, -0.3])))


@pytest.mark.parametrize("rank, is_learned", [(4, True), (0, False)])
def test_learns_interactions_that_linear_model_misses(spark, rank, is_learned):
    # Synthetic XOR data: every word is equally frequent in toxic and non-toxic texts.
    phrases = {
        "filthy martians": 1,
        "filthy kitchen": 0,
        "brave martians": 0,
        "brave kitchen": 1,
    }
    rows = [
        (f"{generate_text(30, n)} {phrase}", phrases[phrase])
        for n in range(60)
        for phrase in phrases
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    labels_df = table(
        spark, [(n, label) for n, (_, label) in enumerate(rows)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(docs_df, labels_df, training=TrainingSettings(rank=rank))
    actual = scores(
        spark, model, [f"{phrase} {generate_text(30, 999)}" for phrase in phrases]
    )
    assert (np.round(actual).tolist() == list(phrases.values())) == is_learned


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(spark):
    texts = [f"{generate_text(40, n)} {'Dolt! ' * 3 * (n % 4 == 0)}" for n in range(80)]
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "dolt"), (80, None)]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(80)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (80, 0),
    ]
    model = fit_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    long_text = generate_text(200_000, 100)
    *non_toxic_scores, toxic_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, long_text, long_text + " dolt" * 15_000]
    )
    assert 0 <= min(non_toxic_scores) and max(non_toxic_scores) < 0.3 < toxic_score <= 1


def test_empty_tables(spark):
    model = fit_toxicity_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert scores(spark, model, ["text", None]) == pytest.approx([0.2, 0.2])
    assert scores(spark, model, []) == []


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_dir):
    labels = read_column_mapping(sample_dir, "labels", "doc_id", "toxic")
    predictions = queries.toxicity_scores(spark, sample_dir).where("held_out").collect()
    flagged_ids = {
        row.doc_id for row in predictions if row.predicted and row.doc_id in labels
    }
    toxic_ids = {row.doc_id for row in predictions if labels.get(row.doc_id)}
    assert (
        len(flagged_ids & toxic_ids) >= 0.8 * max(len(flagged_ids), len(toxic_ids)) > 0
    )
