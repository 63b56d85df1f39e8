"""Tests for cross-parsing phrase counts and language identification on held-out documents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import language, queries
from orderlens.llm.ragged import Ragged
from tests.llm.corpora import documents, read_column_mapping, table
from tests.support import collect_sorted_rows

ENGLISH = "the weather was fine and the children went out to play with their friends"
GERMAN = "das Wetter war schön und die Kinder gingen hinaus, um mit ihren Freunden zu spielen"


def reference_phrase_count(text: str, sample: str) -> int:
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while (
            end < len(text)
            and end % language.LANE_BYTES
            and text[start : end + 1] in sample
        ):
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=3),
)
def test_phrase_counts_match_naive_search(sample, texts):
    texts = [*texts, texts[0] * 40]
    parser = language.CrossParser(language.suffix_automaton(sample.encode()))
    counts = language.count_phrases(Ragged.of_bytes(pa.array(texts)), [parser])
    assert counts[:, 0].tolist() == [
        reference_phrase_count(text, sample) for text in texts
    ]


def predict_languages(spark, train_rows, texts) -> list[tuple]:
    model = language.fit_language_model(
        table(spark, train_rows, "text string, lang string")
    )
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [tuple(prediction) for _, prediction in collect_sorted_rows(predictions_df)]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    train_rows = [(ENGLISH, "en")] * 50 + [
        (GERMAN, "de"),
        (None, "fr"),
        ("12", "es"),
        (GERMAN, None),
    ]
    texts = ["THE CHILDREN WENT", "die Kinder spielen", ENGLISH * 50 + GERMAN * 30_000]
    predictions = predict_languages(
        spark, train_rows, [*texts, None, "", "12 — !", "日本語"]
    )
    assert [lang for lang, _ in predictions[:3]] == ["en", "de", "de"]
    assert predictions[3:6] == [("und", 0.0)] * 3
    assert predictions[6][0] in ("de", "en") and all(
        0 <= score <= 1 for _, score in predictions
    )


def test_ties_are_broken_alphabetically(spark):
    assert predict_languages(spark, [(ENGLISH, "b"), (ENGLISH, "a")], [ENGLISH]) == [
        ("a", 0.5)
    ]


def test_empty_tables(spark):
    assert predict_languages(spark, [], [ENGLISH]) == [("und", 0.0)]
    assert predict_languages(spark, [(ENGLISH, "en")], []) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = read_column_mapping(sample_dir, "documents", "doc_id", "lang")
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.97 * len(is_correct) > 0
    )
