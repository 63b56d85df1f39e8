"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's labelled sample, using
a suffix automaton of the sample. The phrase count times the bits per phrase estimates the
cross-entropy, and the language with the lowest estimate is predicted. Prediction is a column
function, so it needs no shuffle and reads only the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import ArrayKernel, make_column_udf
from orderlens.llm.ragged import Ragged, concat_ranges
from orderlens.session import create_local_df

UNDETERMINED = "und"
EXCERPT_BYTES = 256
LANE_BYTES = 512
LETTER = r"\p{L}"
SPACE, PADDING = 0x20, 0x00


def normalise(texts: pa.Array) -> Ragged:
    """Return lower-cased UTF-8 bytes with each run of ASCII non-letters collapsed to one space."""
    raw = Ragged.of_bytes(pc.utf8_lower(texts))
    in_word = (raw.values >= 0x80) | (
        (raw.values >= ord("a")) & (raw.values <= ord("z"))
    )
    follows_word = np.concatenate([[False], in_word])
    follows_word[raw.offsets] = False
    cleaned = raw.with_values(np.where(in_word, raw.values, np.uint8(SPACE)))
    return cleaned.where(in_word | follows_word[:-1])


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Build the suffix automaton of `sample` as (state, byte, next state) transitions.

    The paths from state 0 match exactly the substrings of `sample`.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, edges in enumerate(transitions)
        for edge in edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


class CrossParser:
    """An automaton as a dense transition table, where a missing transition starts a new phrase.

    An entry is twice the offset of the next state's row, plus one if a phrase starts. Column 0 is
    reserved for padding and column 1 for bytes not seen in the sample. The last row is the start
    state of every parse and has no transitions of its own.
    """

    def __init__(self, automaton: np.ndarray):
        states, labels, targets = automaton.T
        alphabet = np.unique(labels)
        self.columns = np.ones(256, np.uint8)
        self.columns[PADDING], self.columns[alphabet] = 0, np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2
        start_state = int(targets.max(initial=0)) + 1
        self.start = start_state * width

        default_row = np.full(width, 2 * self.start + 1, np.int32)
        default_row[self.columns[labels[states == 0]]] = (
            2 * width * targets[states == 0] + 1
        )
        default_row[0] = 2 * self.start
        self.table = np.tile(default_row, start_state + 1)
        self.table[states * width + self.columns[labels]] = 2 * width * targets

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix, vectorised across columns."""
        state = np.full(lanes.shape[1], self.start, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for byte_row in lanes:
            entry = self.table.take(state + self.columns.take(byte_row))
            phrase_counts += entry & 1
            state = entry >> 1
        return phrase_counts


def count_phrases(texts: Ragged, parsers: list[CrossParser]) -> np.ndarray:
    """Count phrases by text and parser, forcing a phrase boundary every `LANE_BYTES` bytes.

    This splits long texts into equal-length lanes for vectorised parsing, and penalises every
    language equally.
    """
    lane_offsets = np.concatenate([[0], np.cumsum(-(-texts.lengths // LANE_BYTES))])
    padded = np.full(lane_offsets[-1] * LANE_BYTES, PADDING, np.uint8)
    padded[concat_ranges(lane_offsets[:-1] * LANE_BYTES, texts.lengths)] = texts.values
    lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
    cumulative_counts = np.zeros((lanes.shape[1] + 1, len(parsers)), np.int64)
    for parser_idx, parser in enumerate(parsers):
        cumulative_counts[1:, parser_idx] = np.cumsum(parser.count_phrases(lanes))
    return np.diff(cumulative_counts[lane_offsets], axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and sample size of each language, in alphabetical order."""

    languages: list[str]
    automata: list[np.ndarray]
    sample_sizes: list[int]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and its softmax confidence `score`, from 0 to 1.

        Texts are never truncated. Ties go to the first language alphabetically. Texts that are null
        or have no letters get `und` with score 0, as do all texts if the model has no languages.
        """
        return make_column_udf(
            self._kernel, "struct<lang: string, score: double>", 1 << 21
        )(text)

    def _kernel(self) -> ArrayKernel:
        parsers = [CrossParser(automaton) for automaton in self.automata]
        labels = pa.array([*self.languages, UNDETERMINED])
        # Each phrase is encoded as an offset into the sample plus one literal byte.
        phrase_bits = np.log2(np.maximum(self.sample_sizes, 1)) + 8

        def predict_batch(texts: pa.Array) -> pa.Array:
            label_idx = np.full(len(texts), len(parsers))
            scores = np.zeros(len(texts))
            valid_idx = np.flatnonzero(
                pc.match_substring_regex(texts, LETTER).fill_null(False)
            )
            if parsers and len(valid_idx):
                costs = (
                    count_phrases(normalise(texts.take(valid_idx)), parsers)
                    * phrase_bits
                    / phrase_bits.max()
                )
                label_idx[valid_idx] = costs.argmin(axis=1)
                scores[valid_idx] = 1 / np.exp(
                    costs.min(axis=1, keepdims=True) - costs
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(label_idx), scores], ["lang", "score"]
            )

        return predict_batch


def fit_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    rows_per_language: int = 256,
    max_rows: int = 4096,
) -> LanguageModel:
    """Build one automaton per language, each in its own task, from a bounded sample.

    Up to `rows_per_language` distinct texts per language are sampled by hash, and each contributes
    an excerpt of `EXCERPT_BYTES` at a hash-derived offset. `max_rows` caps the sample across all
    languages, which bounds the model size. Rows with a null language or no letters are ignored,
    and duplicates count once.
    """
    df = labelled_df.select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text")
    )
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    excerpts = _sample_excerpts(df, rows_per_language, max_rows)
    schema = "lang string, automaton binary, size long"
    model_rows = sorted(
        excerpts.groupBy("lang").applyInArrow(_fit_language_automaton, schema).collect()
    )
    return LanguageModel(
        [row.lang for row in model_rows],
        [np.frombuffer(row.automaton, np.int32).reshape(-1, 3) for row in model_rows],
        [row.size for row in model_rows],
    )


def _sample_excerpts(df: DataFrame, rows_per_language: int, max_rows: int) -> DataFrame:
    """Downsample each language to about twice its quota before the shuffle, then take the quota."""
    df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    counts = df.groupBy("lang").agg(F.approx_count_distinct("draw")).take(max_rows + 1)
    if len(counts) > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot hold every language; raise max_rows."
        )
    quota = min(rows_per_language, max_rows // max(len(counts), 1))
    fractions = [(lang, (2 * quota + 32) / count) for lang, count in counts]
    fractions = create_local_df(df.sparkSession, fractions, "lang string, share double")

    start = F.col("draw") % F.greatest(
        F.octet_length("text") - EXCERPT_BYTES + 1, F.lit(1)
    )
    excerpt = F.substring(
        F.col("text").cast("binary"), start.cast("int") + 1, EXCERPT_BYTES
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        df.join(F.broadcast(fractions), "lang")
        .where(F.col("draw") / 2.0**63 < F.col("share"))
        .select("lang", "draw", excerpt.alias("excerpt"))
        .distinct()
        .withColumn("place", row_number)
        .where(F.col("place") <= quota)
    )


def _fit_language_automaton(excerpts: pa.Table) -> pa.Table:
    text = b" ".join(excerpts.sort_by("place")["excerpt"].to_pylist()).decode(
        errors="ignore"
    )
    sample = normalise(pa.array([text])).values.tobytes()
    automaton = suffix_automaton(sample).tobytes()
    return pa.table(
        {"lang": excerpts["lang"][:1], "automaton": [automaton], "size": [len(sample)]}
    )
