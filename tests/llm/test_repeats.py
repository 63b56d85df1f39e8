"""Tests that repeated passage removal matches a brute-force sliding-window scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import queries
from orderlens.llm.repeats import remove_repeats
from orderlens.llm.suffix_array import sort_suffixes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_column_mapping,
)
from tests.support import collect_sorted_rows


def brute_force(texts: dict[int, str | None], window: int) -> list[tuple]:
    """Return the ID, removed byte spans and remaining bytes of each document."""
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"ab", b"abab" * 5, b"\xff"])), st.integers(1, 40)
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(parts, depth):
    data = b"".join(parts)
    suffixes, bucket_ids = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(data)))
    prefix_buckets = [
        (data[s : s + depth], bucket_ids[s]) for s in suffixes if s + depth <= len(data)
    ]
    assert prefix_buckets == sorted(prefix_buckets)
    assert (
        len(set(prefix_buckets))
        == len(dict(prefix_buckets))
        == len({bucket for _, bucket in prefix_buckets})
    )


def test_handles_duplicate_documents_shared_passages_and_edge_cases(spark):
    passage = generate_text(60, 1)
    long_text = generate_text(30_000, 2)
    with_passage = [
        f"{generate_text(20, n)} {passage} {generate_text(20, -n)}" for n in range(3, 9)
    ]
    boundary_cases = [
        passage[:99],
        passage[:100],
        passage[:50],
        passage[50:],
        "ab" * 400,
        "é" * 300,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *with_passage,
        *boundary_cases,
        long_text,
        f"{long_text[:70_000]}!{long_text[70_000:]}",
        with_passage[0],
    ]
    ids = random.Random(0).sample(range(-20, 20), len(texts))
    result_df = remove_repeats(documents(spark, zip(ids, texts)))
    expected = brute_force(dict(zip(ids, texts)), 100)
    assert collect_sorted_rows(result_df, "doc_id", "removed", "kept_bytes") == expected


@pytest.mark.parametrize("bucket_limit", [2, 1000])
def test_splitting_skewed_buckets_preserves_results(
    spark, large_data_paths, bucket_limit
):
    rng = random.Random(3)
    texts = {
        n: "".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, 150)))
        for n in range(60)
    }
    result_df = remove_repeats(
        documents(spark, texts.items()),
        min_bytes=14,
        anchor_bytes=3,
        bucket_limit=bucket_limit,
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "removed", "kept_bytes"
    ) == brute_force(texts, 14)


def test_handles_null_and_duplicate_ids_extra_columns_and_split_utf8(spark):
    passage = generate_text(40, 5)
    rows = [
        (None, passage),
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (2, f"<{passage}è>"),
        (2, "b"),
    ]
    result_df = remove_repeats(documents(spark, [*rows, (3, None)]))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed",
        "kept_bytes",
        "kept_text",
    ]
    expected = [*rows[:3], (2, "<>"), (2, "b"), (3, None)]
    assert collect_sorted_rows(result_df, "doc_id", "kept_text", "cut") == [
        (*row, "x") for row in expected
    ]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_digests_match_brute_force(spark, sample_dir):
    texts = read_column_mapping(sample_dir, "documents", "doc_id", "text")
    byte_counts = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            byte_counts[doc_id],
            byte_counts[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes in brute_force(texts, 100)
    ]
