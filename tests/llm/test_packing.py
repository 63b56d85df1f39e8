"""Tests that sequence packing is lossless and respects all sequence limits."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import queries
from orderlens.llm.packing import (
    SequenceLimits,
    pack_examples,
    padded_sequences,
    place_examples,
)
from orderlens.llm.tables import WORD_VOCABULARY, vocabulary_path
from orderlens.llm.text_encoder import TextEncoder
from orderlens.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_column_mapping,
    table,
)
from tests.support import collect_sorted_rows

TRICKY = [
    "ΟΔΟΣ Σ İ e \u0301 e\u0301",
    "a\xa0b\x1cc\x85d",
    "x<|endoftext|>y 'S it 's 2024!?",
    "",
]


def group_rows(rows, group_col: str, sort_col: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_col]):
        groups[row[group_col]].append(row)
    return groups


def sequence_lengths(segments) -> list[int]:
    """Return the token count of each sequence, asserting that its segments are contiguous."""
    lengths = []
    for sequence_segments in group_rows(segments, "sequence_id", "offset").values():
        *offsets, total = np.cumsum(
            [0, *(segment.length for segment in sequence_segments)]
        )
        assert [segment.offset for segment in sequence_segments] == offsets
        lengths.append(total)
    return lengths


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), min_size=1),
    st.builds(
        SequenceLimits, st.integers(1, 50), st.integers(1, 5), st.integers(1, 50)
    ),
    st.booleans(),
)
def test_packs_every_token_once_within_limits(examples, limits, fill):
    prompt_lengths, answer_lengths = np.array(examples).T
    example_totals = np.zeros((len(examples), 3), int)
    sequence_totals = defaultdict(lambda: np.zeros(3, int))
    for row, start, length, loss_tokens, sequence_id, offset in place_examples(
        prompt_lengths + answer_lengths, prompt_lengths, limits, fill
    ):
        assert (start, offset) == (
            example_totals[row, 0],
            sequence_totals[sequence_id][0],
        ) and length > 0
        assert loss_tokens == max(0, start + length - max(start, prompt_lengths[row]))
        example_totals[row] += length, 1, loss_tokens
        sequence_totals[sequence_id] += length, 1, loss_tokens
    assert (example_totals[:, 0] == prompt_lengths + answer_lengths).all()
    assert (
        np.array(list(sequence_totals.values())) <= list(vars(limits).values())
    ).all()
    fits_unsplit = (prompt_lengths + answer_lengths <= limits.tokens) & (
        answer_lengths <= limits.loss_tokens
    )
    assert fill or (example_totals[fits_unsplit, 1] == 1).all()


def test_loss_heavy_and_prompt_heavy_examples_are_paired():
    prompt_lengths = np.array([10] * 20 + [40] * 20)
    segments = list(
        place_examples(
            np.full(40, 50), prompt_lengths, SequenceLimits(100, 4, 50), fill=False
        )
    )
    assert len({sequence_id for *_, sequence_id, _ in segments}) == 20


@pytest.mark.parametrize("name", ["word_tokenizer", "byte_tokenizer"])
def test_per_word_encoding_matches_full_text_encoding(request, name):
    tokenizer = request.getfixturevalue(name)
    encoder = TextEncoder(tokenizer.to_str())
    fragments = st.sampled_from([*TRICKY, *".,'s Ab"])

    @settings(deadline=None, derandomize=True, database=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=4)).map("".join), min_size=1))
    def assert_encodings_match(texts):
        ids = encoder.encode(pa.array(texts))
        assert [row.tolist() for row in ids] == [
            tokenizer.encode(text).ids for text in texts
        ]

    assert_encodings_match()


def test_instruction_examples_round_trip_across_pools_and_tasks(spark, word_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [(n, generate_text(n % 9, -n) or None, text) for n, text in enumerate(texts)]
    examples_df = table(spark, rows, "doc_id long, question string, text string")
    options = {
        "limits": SequenceLimits(256, 4, 200),
        "prompt": "question",
        "pool_bytes": 4000,
    }
    materialized_df = materialize(examples_df.repartition(7))
    packed_df = pack_examples(
        materialized_df, vocabulary_path(WORD_VOCABULARY), 2, **options
    )
    segments = packed_df.collect()
    assert (
        segments == packed_df.coalesce(1).collect()
        and segments[-1].sequence_id >> 32 > 0
    )
    assert max(sequence_lengths(segments)) <= 256
    for sequence_segments in group_rows(segments, "sequence_id", "offset").values():
        assert (
            len(sequence_segments) <= 4
            and sum(segment.loss_tokens for segment in sequence_segments) <= 200
        )
    segments_by_doc = group_rows(segments, "doc_id", "start")
    for doc_id, *parts in rows:
        prompt_ids, answer_ids = (
            word_tokenizer.encode(part or "").ids for part in parts
        )
        packed_ids = np.frombuffer(
            b"".join(segment.ids for segment in segments_by_doc[doc_id]), "<u4"
        )
        assert packed_ids.tolist() == [*prompt_ids, *answer_ids, 2]
        assert (
            sum(segment.loss_tokens for segment in segments_by_doc[doc_id])
            == len(answer_ids) + 1
        )


def test_pads_sequences_unless_length_is_power_of_two(spark, word_tokenizer):
    limits, (token_id,) = (
        SequenceLimits(tokens=6, segments=1),
        word_tokenizer.encode("a").ids,
    )
    docs_df = documents(spark, [(1, "a a a"), (2, "a a")])
    packed_df = pack_examples(docs_df, vocabulary_path(WORD_VOCABULARY), 2, limits)
    actual = collect_sorted_rows(padded_sequences(packed_df, 9, limits))
    assert [
        (np.frombuffer(ids, "<u4").tolist(), segments) for _, ids, segments in actual
    ] == [
        ([token_id, token_id, token_id, 2], [(0, 4, 4)]),
        ([token_id, token_id, 2, 9, 9, 9], [(0, 3, 3)]),
    ]


@pytest.mark.parametrize("copies", [0, 300])
def test_handles_empty_table_and_duplicate_rows_with_null_ids(spark, copies):
    docs_df = documents(spark, [(None, "the cat")] * copies)
    segments = pack_examples(
        docs_df, vocabulary_path(WORD_VOCABULARY), 2, pool_bytes=20_000
    ).collect()
    assert len(segments) == copies and sum(sequence_lengths(segments)) == 3 * copies


def test_small_corpus_is_distributed_across_tasks(spark):
    docs_df = materialize(
        documents(spark, ((n, generate_text(40, n)) for n in range(60))).repartition(6)
    )
    segments = pack_examples(
        docs_df, vocabulary_path(WORD_VOCABULARY), 2, pool_bytes=24_000
    ).collect()
    assert sorted(segment.doc_id for segment in segments) == list(range(60))
    task_ids = {segment.sequence_id >> 32 for segment in segments}
    assert len(task_ids) == min(2, spark.sparkContext.defaultParallelism)


def test_sample_corpus_packs_losslessly_into_full_sequences(
    spark, sample_dir, word_tokenizer
):
    segments = queries.packed_documents(spark, sample_dir).collect()
    assert set(sorted(sequence_lengths(segments))[1:]) == {4096}
    segments_by_doc = group_rows(segments, "doc_id", "start")
    for doc_id, text in read_column_mapping(
        sample_dir, "documents", "doc_id", "text"
    ).items():
        ids = np.array([*word_tokenizer.encode(text or "").ids, 2], "<u4")
        start = 0
        for segment in segments_by_doc[doc_id]:
            checksum = zlib.crc32(ids[start : start + segment.length])
            assert (segment.start, segment.ids_crc32, segment.doc_tokens) == (
                start,
                checksum,
                len(ids),
            )
            start += segment.length
        assert start == len(ids)


def test_sample_conversations_pack_efficiently_without_splitting(
    spark, sample_dir, word_tokenizer
):
    turns = (
        pq.read_table(f"{sample_dir}/conversations.parquet").to_pandas().itertuples()
    )
    token_counts = {
        (t.conv_id, t.turn, t.role): len(word_tokenizer.encode(t.text)) for t in turns
    }
    expected = [
        (
            conv_id,
            turn,
            token_counts.get((conv_id, turn - 1, "user"), 0) + num_tokens + 1,
            num_tokens + 1,
        )
        for (conv_id, turn, role), num_tokens in sorted(token_counts.items())
        if role == "assistant"
    ]
    packed_df = queries.packed_instructions(spark, sample_dir)
    assert (
        collect_sorted_rows(packed_df, "conv_id", "turn", "length", "loss_tokens")
        == expected
    )
    lengths = sequence_lengths(packed_df.collect())
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.8 * 4096
