"""Tests that BPE token IDs match the tokenizers library and decode to the original text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import bpe, queries
from orderlens.llm.tables import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_column_mapping,
)
from tests.support import collect_sorted_rows

# The last two code points are classified as letters only in recent Unicode versions.
FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|end",
        " ",
        "\n",
        "\x1c",
        "\xa0",
        "'ll",
        "aaa",
        "00",
        "\u088f",
        "\u1c89",
    ]
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(vocabulary_path(BYTE_VOCABULARY))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=6)).map("".join), min_size=1, max_size=5
    )
)
def test_encode_matches_tokenizers_library(vocabulary, byte_tokenizer, texts):
    ids = vocabulary.encode_batch(pa.array(texts))
    assert ids.to_pylist() == [byte_tokenizer.encode(text).ids for text in texts]
    assert vocabulary.decode_batch(ids).to_pylist() == texts


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300), max_size=12))
def test_decode_matches_tokenizers_library(vocabulary, byte_tokenizer, ids):
    (text,) = vocabulary.decode_batch(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert text == byte_tokenizer.decode(ids, skip_special_tokens=False)


def test_decode_skips_null_lists_and_invalid_ids(vocabulary):
    ids = pa.array([None, [64, None, -1, 65]], pa.list_(pa.int32()))
    assert vocabulary.decode_batch(ids).to_pylist() == ["", "ab"]


def test_round_trip_preserves_edge_case_and_long_texts(
    spark, vocabulary, byte_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        generate_text(200_000, 1),
        generate_text(40_000, 2).replace(" ", ""),
    ]
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    actual = collect_sorted_rows(
        encoded_df.select("doc_id", "ids", bpe.decode("ids", vocabulary))
    )
    assert actual == [
        (n, byte_tokenizer.encode(t or "").ids, t or "") for n, t in enumerate(texts)
    ]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # 0xFF is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert invalid_df.select(bpe.round_trip("text", vocabulary)["decoded"]).first() == (
        "a\ufffdb",
    )


def test_empty_table(spark, vocabulary):
    assert (
        documents(spark, []).select(bpe.round_trip("text", vocabulary)).collect() == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(vocabulary_path(WORD_VOCABULARY))


def test_sample_corpus_digests_match_reference(spark, sample_dir, byte_tokenizer):
    expected = []
    for doc_id, text in sorted(
        read_column_mapping(sample_dir, "documents", "doc_id", "text").items()
    ):
        ids = byte_tokenizer.encode(text or "").ids
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == expected
