"""Tests that invalid UTF-8, which Spark allows in string columns, does not fail a job."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.language import fit_language_model
from orderlens.llm.near_duplicates import near_duplicate_groups
from orderlens.llm.packing import pack_examples
from orderlens.llm.repeats import remove_repeats
from orderlens.llm.tables import WORD_VOCABULARY, vocabulary_path
from orderlens.llm.toxicity import fit_toxicity_model
from orderlens.session import materialize
from tests.llm.corpora import generate_text, table
from tests.support import collect_sorted_rows

# Synthetic texts containing invalid UTF-8 sequences.
PASSAGE = generate_text(30, 1).encode() + b" caf\xe9 " + generate_text(30, 2).encode()
TEXTS = [PASSAGE, PASSAGE + b" more\xff", b"cut off \xe2\x82"]


@pytest.fixture(scope="module")
def docs(spark):
    binary_df = table(spark, enumerate(TEXTS), "doc_id long, text binary")
    return materialize(binary_df.withColumn("text", F.col("text").cast("string")))


def test_packing_decodes_invalid_utf8_as_replacement_characters(docs, word_tokenizer):
    packed_df = pack_examples(docs, vocabulary_path(WORD_VOCABULARY), 2, prompt="text")
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in collect_sorted_rows(packed_df, "doc_id", "ids")
    ]
    encoded = (
        word_tokenizer.encode(text.decode(errors="replace")).ids for text in TEXTS
    )
    assert actual == [[*ids, *ids, 2] for ids in encoded]


def test_removes_repeated_passages_with_invalid_utf8(docs):
    kept_bytes = [
        bytes(data)
        for _, data in collect_sorted_rows(remove_repeats(docs), "doc_id", "kept_bytes")
    ]
    assert kept_bytes == [PASSAGE, b" more\xff", TEXTS[2]]


def test_detects_near_duplicates_with_invalid_utf8(docs):
    groups_df = near_duplicate_groups(docs)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_toxicity_scores_match_when_trained_on_invalid_or_sanitized_text(spark, docs):
    def fit_and_score(texts: list[bytes]) -> list[float]:
        rows = [(n, text, int(n < 20)) for n, text in enumerate(texts)]
        train_df = table(spark, rows, "doc_id long, text binary, toxic int")
        train_df = materialize(
            train_df.withColumn("text", F.col("text").cast("string"))
        )
        scored_df = docs.select(
            "doc_id", fit_toxicity_model(train_df, train_df).score("text")
        )
        return [score for _, score in collect_sorted_rows(scored_df)]

    # Use ten suffixes per text: with only three rows, regularization would zero out every weight.
    corrupted = [
        text + f" {generate_text(3, seed)}".encode()
        for text in TEXTS
        for seed in range(10, 20)
    ]
    sanitized = [text.decode(errors="replace").encode() for text in corrupted]
    first_score, second_score, non_toxic_score = scores = fit_and_score(corrupted)
    assert 1 >= min(first_score, second_score) > non_toxic_score >= 0
    assert scores == pytest.approx(fit_and_score(sanitized))


def test_language_model_trains_on_invalid_utf8(docs):
    model = fit_language_model(docs.withColumn("lang", F.lit("xx")))
    assert (
        collect_sorted_rows(docs.select(model.predict("text")["lang"].alias("lang")))
        == [("xx",)] * 3
    )
