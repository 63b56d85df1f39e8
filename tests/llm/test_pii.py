"""Tests for PII patterns, the CRF and redaction. All names, numbers and keys are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import queries
from orderlens.llm.crf import ChainCrf, PackedSequences
from orderlens.llm.pii import SPAN_SCHEMA, fit_pii_model
from orderlens.llm.pii_examples import generate_labelled_examples
from orderlens.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_column_mapping,
    table,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*"a@.+- 1é", "b.c", "256", "0.0", "(555)", "4111111111111111"]
MASKING_CASES = {
    "Write 🙂 to jo.doe@example.org today": "Write 🙂 to [EMAIL] today",
    "from 192.0.2.44, not 192.0.2.440": "from [IP], not 192.0.2.440",
    "paid by 4111 1111 1111 1111.": "paid by [CARD].",
    "ring +1 (555) 555-0100 now": "ring [PHONE] now",
    "root@192.0.2.1": "[EMAIL]",
    "We met Dr. Ximena Quorrel at noon.": "We met Dr. [NAME] at noon.",
    "Hello, my name is Émile Varnoux and so on": "Hello, my name is [NAME] and so on",
    "They moved to 412 Larkspur Avenue last year.": "They moved to [ADDRESS] last year.",
    "first line\nplease call 555-010-0199 soon": "first line\nplease call [LOCAL_PHONE] soon",
    "SSN 000-12-3456 is on file": "SSN [ID_NUMBER] is on file",
    'api_key = "0a1b2c3d4e5f0a1b2c3d4e5f0a1b"': 'api_key = "[SECRET]"',
}
NON_PII_TEXTS = [
    "The Old Man And The Sea",
    "By Night And Day For Ever " * 20 + "By " * 200,
    "Released 2021-03-04, version 2.1.",
    "THE STREET WAS QUIET!!",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        terms = [
            digit * (1 + n % 2) for n, digit in enumerate(extract_digits(value)[::-1])
        ]
        return 16 <= len(terms) <= 19 and sum(t - 9 * (t > 9) for t in terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_luhn_valid),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_labelled_examples(spark))


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_pattern_spans_match_reference(text):
    for variant in (text, f"a@b.c{text}@b.c 1.2.3.{text}"):
        assert find_pattern_spans(variant) == reference_pii_spans(variant)


def test_patterns_avoid_catastrophic_backtracking():
    assert (
        find_pattern_spans(f"{'a' * 300_000} @ {'7' * 300_000} + 1.1.1.{'9' * 5000}")
        == []
    )


def test_crf_viterbi_and_loss_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3, 2])
    crf = ChainCrf(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(7, size=lengths.sum())
    best_paths, expected_loss = [], 0
    for sequence in np.split(features, np.cumsum(lengths)[:-1]):
        path_scores = {
            path: crf.emissions[sequence, path].sum()
            + crf.transitions[path[:-1], path[1:]].sum()
            for path in product(range(3), repeat=len(sequence))
        }
        best_paths += max(path_scores, key=path_scores.get)
        expected_loss += np.logaddexp.reduce(list(path_scores.values())) - max(
            path_scores.values()
        )
    assert crf.viterbi([features], lengths).tolist() == best_paths
    assert crf.loss([features], PackedSequences(lengths), best_paths)[
        0
    ] == pytest.approx(expected_loss)


def test_redacts_unseen_pii_and_preserves_other_text(spark, model):
    long_text = generate_text(30_000, 1)
    expected = MASKING_CASES | {
        text: text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    }
    expected[f"{long_text} Mrs. Oddleigh said"] = f"{long_text} Mrs. [NAME] said"
    docs_df = documents(spark, [(None, text) for text in expected] * 2)
    actual = docs_df.select("text", model.redact("text")).collect()
    assert len(actual) == 2 * len(expected) and dict(actual) == expected


@pytest.mark.parametrize(
    "labelled", [[], [(None, None), ("plain", None), ("", [None])]]
)
def test_falls_back_to_patterns_without_training_examples(spark, labelled):
    model = fit_pii_model(table(spark, labelled, f"text string, spans {SPAN_SCHEMA}"))
    docs_df = documents(spark, [(1, "Dr. Who at a@example.org"), (2, None)])
    actual = collect_sorted_rows(docs_df.select("doc_id", model.spans("text")))
    assert actual == [(1, [("email", 11, 24)]), (2, [])]
    assert documents(spark, []).select(model.spans("text")).collect() == []


def test_sample_corpus_spans_match_reference(spark, sample_dir):
    texts = read_column_mapping(sample_dir, "documents", "doc_id", "text")
    actual = queries.personal_data(spark, sample_dir).collect()
    num_docs_with_crf_spans = 0
    for row in actual:
        spans = reference_pii_spans(texts[row.doc_id] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans) and row.spans.startswith(
            serialized_spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        num_docs_with_crf_spans += row.spans != serialized_spans
    assert len(actual) == len(texts) and num_docs_with_crf_spans < 0.03 * len(actual)
