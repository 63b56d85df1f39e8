"""Detect and redact PII using regex patterns and a conditional random field (CRF).

The patterns match fixed-format PII. The CRF tags context-dependent PII such as names, street
addresses and access keys. Its features are the shapes of each token and its neighbours, plus cue
words selected from the training data. Each line is one sequence, and all lines in a batch are
decoded together. Detection and redaction are column functions, so neither requires a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import make_column_udf
from orderlens.llm.characters import DIGIT, IN_WORD, SYMBOL, UPPER, character_classes
from orderlens.llm.crf import ChainCrf, fit_crf
from orderlens.llm.pii_patterns import Span, find_pattern_spans
from orderlens.llm.ragged import Ragged, changes, slice_hashes

CONTEXT = 3
# Length bucket boundaries for tokens that contain digits.
LENGTH_STEPS = (2, 3, 4, 5, 6, 10, 20)
SHAPES = 512
MIN_WORD_COUNT = 4
SPAN_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
SPAN_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


class Tokens:
    """A batch of texts tokenised into runs of word characters or symbols, grouped by line.

    A token's shape encodes its character classes, whether it is capitalised, whether it directly
    adjoins the previous token, and its length bucket. Shape 0 is padding outside the line.
    """

    def __init__(self, texts: pa.Array, character_table: np.ndarray):
        code_points = Ragged.of_code_points(texts)
        classes = character_table.take(code_points.values, mode="clip")
        starts, ends = code_points.runs((classes & IN_WORD > 0) | classes & SYMBOL)
        self.rows = np.searchsorted(code_points.offsets, starts, "right") - 1
        self.starts, self.ends = (
            np.array([starts, ends]) - code_points.offsets[self.rows]
        )
        self.words = slice_hashes(
            Ragged.of_code_points(pc.utf8_lower(texts)).values, starts, ends
        )

        newlines_before = np.searchsorted(
            np.flatnonzero(code_points.values == ord("\n")), starts
        )
        line_starts = np.flatnonzero(changes(self.rows, newlines_before))
        is_adjacent = starts == np.roll(ends, 1)
        is_adjacent[line_starts] = False
        class_bits = np.bitwise_or.reduceat(classes, starts).astype(np.intp)
        length = np.where(
            class_bits & DIGIT, ends - starts, np.minimum(ends - starts, 2)
        )
        bucket = np.searchsorted(LENGTH_STEPS, length, "right")
        shapes = (
            class_bits
            | (classes[starts] == UPPER) << 4
            | is_adjacent << 5
            | bucket << 6
        )
        self.lines = Ragged(shapes, np.append(line_starts, len(starts)))

    def features(self, known_words: np.ndarray) -> list[np.ndarray]:
        """Return shape and word feature indices for each offset within the `CONTEXT` window."""
        word_ids = (
            pc.index_in(self.words, pa.array(known_words)).fill_null(-1).to_numpy()
        )
        positions = np.arange(len(word_ids)) + CONTEXT * (self.lines.rows + 1)
        padded = np.zeros((2, len(word_ids) + CONTEXT * (len(self.lines) + 1)), np.intp)
        padded[:, positions] = self.lines.values, SHAPES + 1 + word_ids
        return [
            column.take(positions + offset)
            + index * _features_per_position(known_words)
            for index, offset in enumerate(range(-CONTEXT, CONTEXT + 1))
            for column in padded
        ]


def _features_per_position(known_words: np.ndarray) -> int:
    return SHAPES + 1 + len(known_words)


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans are merged."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PiiModel:
    """A fitted PII detector. CRF state 0 is non-PII text, and state `n` is `kinds[n - 1]`."""

    kinds: list[str]
    known_words: np.ndarray
    character_table: np.ndarray
    field: ChainCrf

    def spans(self, text: Column | str) -> Column:
        """Return the `kind`, `start` and `end` of each PII span, with offsets in code points.

        Pattern matches precede CRF spans, each ordered by kind and start. CRF spans that overlap a
        pattern match are dropped. Null and empty texts have no spans. Line length is unlimited.
        """

        def kernel(texts: pa.Array) -> pa.Array:
            return pa.array(
                [list(map(tuple, spans)) for spans in self.find(texts)], SPAN_TYPE
            )

        return make_column_udf(lambda: kernel, SPAN_SCHEMA)(text)

    def redact(self, text: Column | str) -> Column:
        """Replace PII with placeholders such as `[EMAIL]` and `[NAME]`. Nulls are preserved."""

        def kernel(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self.find(texts))
            return pa.array(
                [text and mask(text, spans) for text, spans in pairs], pa.string()
            )

        return make_column_udf(lambda: kernel, "string")(text)

    def find(self, texts: pa.Array) -> list[list[Span]]:
        tokens = Tokens(texts, self.character_table)
        states = self.field.viterbi(
            tokens.features(self.known_words), tokens.lines.lengths
        )
        learned: list[list[Span]] = [[] for _ in range(len(texts))]
        for start, end in zip(*tokens.lines.runs(states)):
            bounds = int(tokens.starts[start]), int(tokens.ends[end - 1])
            learned[tokens.rows[start]].append(
                Span(self.kinds[states[start] - 1], *bounds)
            )
        return list(map(_merge_pattern_spans, texts.fill_null("").to_pylist(), learned))


def _merge_pattern_spans(text: str, learned: list[Span]) -> list[Span]:
    spans = find_pattern_spans(text)
    if not learned:
        return spans
    is_matched = np.zeros(len(text), bool)
    for span in spans:
        is_matched[span.start : span.end] = True
    return spans + sorted(
        span for span in learned if not is_matched[span.start : span.end].any()
    )


def _select_cue_words(tokens: Tokens, states: np.ndarray) -> np.ndarray:
    """Return hashes of frequent symbols and of frequent words that mostly occur in or near PII.

    Other words get no weights, since they would only fit noise in a small training set.
    """
    is_near_pii = np.zeros(len(states) + 2 * CONTEXT, bool)
    is_near_pii[np.flatnonzero(states)[:, None] + np.arange(2 * CONTEXT + 1)] = True
    is_cue = is_near_pii[CONTEXT:-CONTEXT] | (tokens.lines.values & SYMBOL > 0)
    is_cue &= tokens.lines.values & DIGIT == 0
    words, word_ids, counts = np.unique(
        tokens.words, return_inverse=True, return_counts=True
    )
    return words[
        (counts >= MIN_WORD_COUNT) & (2 * np.bincount(word_ids, is_cue) >= counts)
    ]


def fit_pii_model(
    labelled_df: DataFrame,
    text: str = "text",
    spans: str = "spans",
    max_rows: int = 5000,
) -> PiiModel:
    """Fit a PII model on up to `max_rows` short texts, sampled by hash. `spans` must label all PII.

    Rows with null text are skipped, and null spans are treated as empty. If there are no labelled
    spans, the model returns only pattern matches.
    """
    rows = labelled_df.select(F.col(text).alias("text"), F.col(spans).alias("spans"))
    rows = (
        rows.where(F.col("text").isNotNull())
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_rows)
    )
    tokens = Tokens(
        pa.array([row.text for row in rows], pa.string()), character_classes()
    )
    labelled_spans = [
        (i, span) for i, row in enumerate(rows) for span in row.spans or []
    ]
    labelled_spans = [
        (i, Span(*span))
        for i, span in labelled_spans
        if span and None not in tuple(span)
    ]
    kinds = sorted({span.kind for _, span in labelled_spans})
    states = np.zeros(len(tokens.words), np.intp)
    for row, span in labelled_spans:
        row_slice = slice(*np.searchsorted(tokens.rows, [row, row + 1]))
        overlaps = (tokens.starts[row_slice] < span.end) & (
            tokens.ends[row_slice] > span.start
        )
        states[row_slice][overlaps] = kinds.index(span.kind) + 1

    known_words = _select_cue_words(tokens, states)
    n_features = (2 * CONTEXT + 1) * _features_per_position(known_words)
    features = tokens.features(known_words)
    lengths = tokens.lines.lengths
    crf = fit_crf(features, lengths, states, n_features, len(kinds) + 1)
    return PiiModel(kinds, known_words, character_classes(), crf)
