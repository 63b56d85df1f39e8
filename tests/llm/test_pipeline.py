"""Tests that each corpus pipeline stage handles injected cases and preserves clean documents."""

import numpy as np
import pytest

import corpus_pipeline
from orderlens.session import materialize
from tests.llm.corpora import generate_text, table
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(60, 1000)
# The toxic text and email address below are synthetic.
CLEAN_DOCS = {n: generate_text(80, n) for n in range(60)} | {
    60: None,
    61: "",
    62: f"{generate_text(99, 62)}.{PASSAGE}",
}
TOXIC_DOCS = {n: f"{generate_text(80, n)} dolt dolt dolt" for n in range(100, 120)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: f"{CLEAN_DOCS[1].upper()} more"}
EDITED_DOCS = {
    300: (f"{generate_text(99, 300)}!{PASSAGE}", f"{generate_text(99, 300)}!"),
    301: (
        f"{generate_text(9000, 301)} jo@example.org",
        f"{generate_text(9000, 301)} [EMAIL]",
    ),
}


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """Return the input documents and each stage's output DataFrame, keyed by name."""
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | {n: before for n, (before, _) in EDITED_DOCS.items()}
    )
    labels = [(n, int(n in TOXIC_DOCS)) for n in [*range(50), *range(100, 115)]]
    rows = [*texts.items(), (5, CLEAN_DOCS[5]), (None, "no id")]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    results = {"documents": (df := spark.read.parquet(f"{data_dir}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = materialize(stage(spark, df, data_dir))
    return results


def collect_doc_ids(df) -> set:
    return {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}


def test_stages_before_packing_preserve_schema(outputs):
    assert all(
        df.dtypes == outputs["documents"].dtypes for df in list(outputs.values())[:-1]
    )


def test_filters_drop_only_toxic_and_duplicate_documents(outputs):
    assert collect_doc_ids(outputs["documents"]) - collect_doc_ids(
        outputs["toxicity"]
    ) == set(TOXIC_DOCS)
    assert collect_doc_ids(outputs["toxicity"]) - collect_doc_ids(
        outputs["near_duplicates"]
    ) == set(DUPLICATE_DOCS)


def test_edits_only_repeats_and_pii_and_packs_all_remaining_text(
    outputs, word_tokenizer
):
    expected = (
        {None: "no id"}
        | CLEAN_DOCS
        | {n: after for n, (_, after) in EDITED_DOCS.items()}
    )
    cleaned_rows = collect_sorted_rows(
        outputs["personal_data"], "doc_id", "text", "n_chars"
    )
    assert cleaned_rows == [(n, text, len(text or "")) for n, text in expected.items()]
    packed_bytes = b"".join(
        ids
        for *_, ids in collect_sorted_rows(outputs["packing"], "doc_id", "start", "ids")
    )
    expected_ids = [
        [*word_tokenizer.encode(text or "").ids, 2] for text in expected.values()
    ]
    assert np.array_equal(
        np.frombuffer(packed_bytes, "<u4"), np.concatenate(expected_ids)
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
