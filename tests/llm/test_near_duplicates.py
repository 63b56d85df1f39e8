"""Tests that near-duplicate groups match connected components from exact pairwise Jaccard."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import queries
from orderlens.llm.minhash import CirculantMinHash, shingle_hashes
from orderlens.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.event_log import recorded
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_column_mapping,
    words,
)
from tests.support import collect_sorted_rows


def brute_force(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingles[doc_id] = {
            b" ".join(tokens[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if 5 * min_size >= 4 * max_size > 0 and 9 * len(
            shingles[a] & shingles[b]
        ) >= 4 * (min_size + max_size):
            min_id, max_id = sorted([groups[a], groups[b]])
            groups = {
                doc_id: min_id if group == max_id else group
                for doc_id, group in groups.items()
            }
    return [(n, len(shingles[n]), groups[n], groups[n] == n) for n in sorted(texts)]


def replace_words(original: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(original)), num_edits)
    return " ".join(
        f"e{seed}" if n in positions else word for n, word in enumerate(original)
    )


def test_signatures_match_circulant_minhash_definition():
    minhash = CirculantMinHash(0.8, 1e-7, 0)
    shingles = shingle_hashes(pa.array([generate_text(900, 1)]), 4)
    buckets = minhash.scatter[(shingles[0] >> 48).astype(int)]
    for shift, signature_value in enumerate(minhash.signatures(shingles)[0]):
        assert (
            signature_value
            == shingles[0][np.roll(minhash.order, -shift)[buckets].argmin()]
        )


@pytest.mark.parametrize("length", [30, 300_000])
def test_minhash_estimates_jaccard_for_short_and_long_texts(length):
    tokens = words(length, 2)
    texts = pa.array(
        [" ".join(tokens[: length * 3 // 4]), " ".join(tokens[length // 4 :])]
    )
    signature_a, signature_b = CirculantMinHash(0.8, 1e-7, 0).signatures(
        shingle_hashes(texts, 1)
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(0.5, abs=0.12)


@pytest.mark.parametrize("block_shingles", [1500, 100_000])
def test_handles_transitive_matches_skew_boilerplate_and_edge_cases(
    spark, large_data_paths, block_shingles
):
    base_words = words(150, 3)
    chain_words = words(400, 4)
    threshold_words = words(53, 5)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_words(base_words, seed % 7, seed) for seed in range(90)),
        *(" ".join(chain_words[start : start + 120]) for start in range(0, 280, 10)),
        *(
            f"{generate_text(90, 6)} {generate_text(4 + seed % 20, seed)}"
            for seed in range(100, 150)
        ),
        *(" ".join(threshold_words[:end]) for end in (53, 43, 34)),
        *(
            "One  TWO\tthree",
            "one two three",
            "one two",
            "É",
            generate_text(50_000, 7),
            generate_text(49_000, 7),
        ),
    ]
    ids = random.Random(0).sample(range(-100, 400), len(texts))
    similarity = SimilaritySettings(shingle_words=4, block_shingles=block_shingles)
    groups_df = near_duplicate_groups(
        documents(spark, zip(ids, texts)), similarity=similarity
    )
    assert collect_sorted_rows(groups_df) == brute_force(dict(zip(ids, texts)), 4)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(80, 8)
    rows = (
        [(None, text)] * 2 + [(4, text)] * 2 + [(5, f"{text} more"), (6, None), (7, "")]
    )
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *rows[:3],
        *rows[5:],
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = read_column_mapping(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == brute_force(texts, 4)


def test_skewed_groups_avoid_quadratic_shuffle(spark, tmp_path):
    base_words, group_size = words(100, 9), 1500
    texts = [
        *(replace_words(base_words, 1, seed) for seed in range(group_size)),
        *(
            f"{generate_text(60, 10)} {generate_text(25, seed)}"
            for seed in range(group_size, 2 * group_size)
        ),
        *[generate_text(100, 11)] * group_size,
    ]
    with recorded(spark, tmp_path) as metrics:
        groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    expected = (
        [0] * group_size
        + list(range(group_size, 2 * group_size))
        + [2 * group_size] * group_size
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )
    assert metrics.shuffled_rows < 200 * len(texts)
