"""Exact substring deduplication using a distributed suffix array.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* is its minimizer, the q-gram
with the smallest hash. Equal windows have equal anchors, so anchors serve as the initial shuffle
buckets. Consecutive windows usually share an anchor and are shuffled together as one *snippet*.

1. Shuffle only the anchors. An anchor that is unique in the corpus needs no further processing.
2. Extract the snippets of the remaining anchors and deduplicate them, keeping the first occurrence.
3. Split buckets that are still oversized, using longer substrings around the anchor as keys.
4. Sort the suffixes of each task's buckets by bucket-pointer refinement, and emit the first
   occurrence of each distinct window. Every other window from step 2 is a duplicate.

Hashes are only used for partitioning. Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import quoted
from orderlens.llm.batches import map_chunks, map_groups, columns_to_numpy
from orderlens.llm.ragged import (
    Ragged,
    changes,
    is_duplicate_key,
    mix64,
    concat_ranges,
    slice_hashes,
)
from orderlens.llm.suffix_array import sort_suffixes
from orderlens.operators.joins import lookup_join
from orderlens.session import materialize, scratch_scope

CHUNK_BYTES = 1 << 16
SNIPPET_BATCH_SIZE = 1 << 14
SORT_BATCH_BYTES = 1 << 18
# `version` is a hash of the text that distinguishes rows with the same id but different texts.
DOC_KEY = ["doc", "version"]
DOC_KEY_SCHEMA = "doc long, version int"


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    bucket_limit: int = 1000,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by id, then by offset. Substrings may overlap, never span documents,
    and are matched against the original input. `anchor_bytes` and `bucket_limit` (the maximum
    number of distinct snippets per bucket) affect the execution plan but never the result.

    Returns every row with three added columns, which overwrite any of the same name: `removed`,
    the merged byte ranges as `start` and `end` offsets; `kept_bytes`, the remaining bytes; and
    `kept_text`, the remaining text without any partial characters left at range boundaries.

    A null text yields empty `kept_bytes` and a null `kept_text`. Rows with a null id are excluded
    from matching and have nothing removed. Rows with the same id and text are one document and get
    the same result; different texts with the same id are separate documents, ordered by hash.
    """
    if not 0 < min_bytes < 1 << 16:
        raise ValueError("min_bytes must be between 1 and 65,535.")
    anchor_bytes = min(anchor_bytes, min_bytes)
    keyed_docs = docs.select(
        F.col(id_column).cast("long").alias("doc"),
        F.hash(text).alias("version"),
        F.col(text).alias("text"),
        F.struct(*(quoted(name) for name in docs.columns if name != text)).alias(
            "others"
        ),
    )
    texts = keyed_docs.drop("others").where(F.col("doc").isNotNull())
    with scratch_scope() as keep:
        candidates = materialize(
            _find_candidate_locations(texts, min_bytes, anchor_bytes)
        )
        snippets = _extract_snippets(texts.join(candidates, DOC_KEY), min_bytes)
        buckets = _build_bounded_buckets(
            snippets, min_bytes, min_bytes - anchor_bytes + 1, bucket_limit
        )
        annotations = keep(
            candidates.join(
                _find_first_occurrence_edges(buckets, min_bytes), DOC_KEY, "left"
            )
        )

    deduplicated = _remove_duplicate_ranges(
        keyed_docs.join(annotations, DOC_KEY, "left"), min_bytes
    )
    input_columns = {name: F.col("others")[name] for name in docs.columns} | {
        text: F.col("text")
    }
    added_columns = {
        name: F.col("cut")[name] for name in ("removed", "kept_bytes", "kept_text")
    }
    return deduplicated.select(
        *(
            column.alias(name)
            for name, column in (input_columns | added_columns).items()
        )
    )


def _pack_locations(
    starts: np.ndarray, window_counts: np.ndarray, anchor_offsets: np.ndarray
) -> np.ndarray:
    """Pack each snippet's start offset, window count and relative anchor offset into an int64."""
    return starts << 32 | window_counts << 16 | anchor_offsets


def _unpack_locations(
    locations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return locations >> 32, locations >> 16 & 0xFFFF, locations & 0xFFFF


def _find_chunk_snippets(
    texts: Ragged, chunk_start: int, window: int, gram: int
) -> np.ndarray:
    """Return the row, anchor hash and location of each snippet whose windows start in the chunk."""
    data = texts.values[chunk_start : chunk_start + CHUNK_BYTES + window - 1]
    positions = np.arange(len(data) - gram + 1)
    hashes = slice_hashes(data, slice(0, len(positions)), slice(gram, None)).view(
        np.int64
    )
    minimizers = hashes & ~0xFFFFF | positions
    span = 1
    while step := min(span, window - gram + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    is_start = changes(minimizers)
    chunk_rows = slice(
        *np.searchsorted(texts.offsets, [chunk_start, chunk_start + len(minimizers)])
    )
    is_start[texts.offsets[chunk_rows] - chunk_start] = True
    starts = np.flatnonzero(is_start)
    rows = np.searchsorted(texts.offsets, starts + chunk_start, "right") - 1
    last_valid_starts = texts.offsets[rows + 1] - chunk_start - window
    window_counts = (
        np.minimum(np.append(starts[1:], len(minimizers)), last_valid_starts + 1)
        - starts
    )
    anchors = minimizers[starts] & 0xFFFFF
    locations = _pack_locations(
        starts + chunk_start - texts.offsets[rows], window_counts, anchors - starts
    )
    return np.stack([rows, hashes[anchors], locations])[:, window_counts > 0]


def _build_anchor_rows(batch: pa.RecordBatch, window: int, gram: int) -> pa.RecordBatch:
    """Build one row per snippet, flagging anchors duplicated within the batch as `shared`.

    One row per anchor keeps its bucket key so that it can match other batches. The rest are salted
    to avoid skew: even a very common passage sends only one row per batch to its bucket.
    """
    texts = Ragged.of_bytes(batch["text"])
    chunk_starts = range(0, len(texts.values) - window + 1, CHUNK_BYTES)
    chunk_snippets = [
        _find_chunk_snippets(texts, start, window, gram) for start in chunk_starts
    ]
    rows, buckets, locations = np.concatenate(
        [np.empty((3, 0), np.int64), *chunk_snippets], axis=1
    )
    order = np.argsort(buckets, kind="stable")
    is_bucket_start = changes(buckets[order])
    is_shared = np.empty(len(order), bool)
    is_shared[order] = is_duplicate_key(is_bucket_start)
    duplicate_indices = order[~is_bucket_start]
    buckets[duplicate_indices] ^= mix64(duplicate_indices.astype(np.uint64)).view(
        np.int64
    )
    doc_keys = batch.select(DOC_KEY).take(rows).columns
    names = [*DOC_KEY, "bucket", "place", "shared"]
    return pa.record_batch([*doc_keys, buckets, locations, is_shared], names)


def _filter_shared_anchors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep rows flagged `shared` or with a duplicate bucket key. Input must be sorted by bucket."""
    previous: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*previous, batch])
        buckets, is_shared = columns_to_numpy(rows, "bucket", "shared")
        is_bucket_start = changes(buckets)
        yield rows.filter(is_shared | is_duplicate_key(is_bucket_start)).select(
            [*DOC_KEY, "place"]
        )
        previous = [rows[-1:]]


def _find_candidate_locations(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Collect, per document, the locations (`places`) of snippets whose anchor is not unique.

    Sorting first makes batching deterministic, so a retried task produces the same salted rows.
    """
    anchors = map_chunks(
        texts.sortWithinPartitions(*DOC_KEY),
        "text",
        partial(_build_anchor_rows, window=window, gram=gram),
        f"{DOC_KEY_SCHEMA}, bucket long, place long, shared boolean",
        chunk_size=1 << 23,
    )
    return (
        anchors.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_filter_shared_anchors, f"{DOC_KEY_SCHEMA}, place long")
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("place").alias("places"))
    )


def _extract_snippets(texts: DataFrame, window: int) -> DataFrame:
    """Extract snippets in bounded batches, since a run of one letter yields a snippet per byte."""

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = Ragged.of_bytes(batch["text"])
            locations = Ragged.of_lists(batch["places"])
            raw_bytes, source_rows = data.values.tobytes(), locations.rows
            for batch_start in range(0, len(locations.values), SNIPPET_BATCH_SIZE):
                batch_slice = slice(batch_start, batch_start + SNIPPET_BATCH_SIZE)
                starts, window_counts, anchor_offsets = _unpack_locations(
                    locations.values[batch_slice]
                )
                buffer_starts = data.offsets[source_rows[batch_slice]] + starts
                bounds = zip(
                    buffer_starts.tolist(),
                    (buffer_starts + window_counts + window - 1).tolist(),
                )
                snippets = pa.array(
                    [raw_bytes[start:end] for start, end in bounds], pa.binary()
                )
                doc_keys = batch.select(DOC_KEY).take(source_rows[batch_slice]).columns
                columns = [
                    *doc_keys,
                    starts.astype(np.int32),
                    anchor_offsets.astype(np.int32),
                    snippets,
                ]
                yield pa.record_batch(columns, [*DOC_KEY, "start", "lead", "snippet"])

    return texts.mapInArrow(
        extract_batches, f"{DOC_KEY_SCHEMA}, start int, lead int, snippet binary"
    )


def _deduplicate_snippets(snippets: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*DOC_KEY, "start")).alias("first")
    dedup_keys = ["bucket", "lead", "snippet"]
    return materialize(
        snippets.groupBy(*dedup_keys)
        .agg(first_occurrence)
        .select(*dedup_keys, "first.*")
    )


def _build_bounded_buckets(
    snippets: DataFrame, window: int, width: int, bucket_limit: int
) -> DataFrame:
    """Build buckets of at most `bucket_limit` distinct snippets, co-locating equal windows.

    `width` is the number of possible anchor offsets among the windows of a bucket. At width 1 a
    bucket holds a single window, so splitting always terminates.
    """
    anchor = F.substring("snippet", F.col("lead") + 1, window - width + 1)
    pending = _deduplicate_snippets(snippets.withColumn("bucket", F.xxhash64(anchor)))
    completed = []
    while width > 1:
        bucket_sizes = pending.groupBy("bucket").count()
        oversized = materialize(
            bucket_sizes.where(F.col("count") > bucket_limit).select("bucket")
        )
        if oversized.isEmpty():
            break
        completed.append(lookup_join(pending, oversized, ["bucket"], "anti"))
        width = max(width // 4, 1)
        pending = _deduplicate_snippets(
            _split(lookup_join(pending, oversized, ["bucket"], "semi"), window, width)
        )
    return reduce(DataFrame.unionByName, completed, pending)


def _split(snippets: DataFrame, window: int, width: int) -> DataFrame:
    """Group windows by anchor offset in steps of `width`, and rebucket each group.

    The new bucket key includes the substring common to all windows in that offset range.
    """
    anchor_offset, step = F.col("lead"), F.col("step")
    last_window = F.octet_length("snippet") - window
    steps = F.sequence(
        ((anchor_offset - last_window) / width).cast("int"),
        (anchor_offset / width).cast("int"),
    )
    common_start = anchor_offset - step * width
    common_substring = F.substring("snippet", common_start + 1, window - width + 1)
    min_start = F.greatest(common_start - width + 1, F.lit(0))
    max_start = F.least(common_start, last_window)
    return snippets.withColumn("step", F.explode(steps)).select(
        *DOC_KEY,
        F.xxhash64("bucket", step, common_substring).alias("bucket"),
        (F.col("start") + min_start).alias("start"),
        (anchor_offset - min_start).alias("lead"),
        F.substring("snippet", min_start + 1, max_start - min_start + window).alias(
            "snippet"
        ),
    )


def _find_first_occurrence_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the `[start, end)` ranges of window offsets that are first occurrences."""
    is_bucket_start = changes(batch["bucket"].to_numpy())
    in_shared_bucket = is_duplicate_key(is_bucket_start)
    batch = pa.concat_batches(
        [batch.filter(in_shared_bucket), batch.filter(~in_shared_bucket)]
    )
    snippets = Ragged.of_bytes(batch["snippet"])
    n_shared = int(in_shared_bucket.sum())
    doc_ids, versions, starts = columns_to_numpy(batch, *DOC_KEY, "start")
    window_counts = snippets.lengths - window + 1
    windows = Ragged.of_lengths(
        concat_ranges(snippets.offsets[:-1], window_counts), window_counts
    )

    _, pointers = sort_suffixes(snippets.values[: snippets.offsets[n_shared]], window)
    corpus_order = np.lexsort(
        (starts[:n_shared], versions[:n_shared], doc_ids[:n_shared])
    )
    candidates = concat_ranges(
        windows.offsets[corpus_order], window_counts[corpus_order]
    )
    _, first_indices = np.unique(
        pointers[windows.values[candidates]], return_index=True
    )
    is_first = np.arange(len(windows.values)) >= len(candidates)
    is_first[candidates[first_indices]] = True

    run_starts, run_ends = windows.runs(is_first)
    rows = np.searchsorted(windows.offsets, run_starts, "right") - 1
    shift = starts[rows] - windows.offsets[rows]
    doc_keys = batch.select(DOC_KEY).take(rows).columns
    return pa.record_batch(
        [*doc_keys, run_starts + shift, run_ends + shift], [*DOC_KEY, "start", "end"]
    )


def _find_first_occurrence_edges(buckets: DataFrame, window: int) -> DataFrame:
    """Collect the boundaries of each document's first-occurrence ranges into `first_edges`."""
    kernel = partial(_find_first_occurrence_runs, window=window)
    schema = f"{DOC_KEY_SCHEMA}, start long, end long"
    runs = map_groups(
        buckets.drop("lead"), "bucket", "snippet", kernel, schema, SORT_BATCH_BYTES
    )
    edges = F.flatten(F.collect_list(F.array("start", "end"))).alias("first_edges")
    return runs.repartition(*DOC_KEY).groupBy(*DOC_KEY).agg(edges)


def _find_duplicate_ranges(
    locations: np.ndarray, first_edges: np.ndarray, window: int
) -> list[list[int]]:
    """Return the merged byte ranges of windows in `locations` that are not first occurrences.

    First-occurrence ranges are nested within the locations, so every boundary of either kind
    toggles between duplicate and non-duplicate.
    """
    starts, window_counts, _ = _unpack_locations(locations)
    lower, upper = (
        np.sort(np.concatenate([starts, starts + window_counts, first_edges]))
        .reshape(-1, 2)
        .T
    )
    lower, upper = lower[lower < upper], upper[lower < upper] + window - 1
    is_range_start = lower > np.concatenate([[-1], upper[:-1]])
    return np.stack(
        [lower[is_range_start], upper[np.roll(is_range_start, -1)]], axis=1
    ).tolist()


def _remove_duplicate_ranges(df: DataFrame, window: int) -> DataFrame:
    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    result_type = pa.struct(
        {"removed": ranges_type, "bytes": pa.binary(), "text": pa.string()}
    )

    def deduplicate_text(
        data: np.ndarray, locations: np.ndarray, first_edges: np.ndarray
    ) -> tuple:
        ranges = (
            _find_duplicate_ranges(locations, first_edges, window)
            if len(locations)
            else []
        )
        if not ranges:
            return [], None, None
        edges = [0, *(edge for byte_range in ranges for edge in byte_range), len(data)]
        segments = [
            data[start:end].tobytes() for start, end in zip(edges[::2], edges[1::2])
        ]
        decoded_text = "".join(segment.decode(errors="ignore") for segment in segments)
        return list(map(tuple, ranges)), b"".join(segments), decoded_text

    @F.arrow_udf(
        "removed array<struct<start: long, end: long>>, bytes binary, text string"
    )
    def deduplicate_udf(
        texts: pa.Array, locations: pa.Array, first_edges: pa.Array
    ) -> pa.Array:
        columns = (
            Ragged.of_bytes(texts),
            Ragged.of_lists(locations),
            Ragged.of_lists(first_edges),
        )
        return pa.array(map(deduplicate_text, *columns), result_type, size=len(texts))

    candidate_text = F.when(F.col("places").isNotNull(), F.col("text"))
    result = F.struct(
        F.col("cut.removed").alias("removed"),
        F.coalesce("cut.bytes", F.col("text").cast("binary"), F.lit(b"")).alias(
            "kept_bytes"
        ),
        F.coalesce("cut.text", "text").alias("kept_text"),
    )
    df = df.withColumn("cut", deduplicate_udf(candidate_text, "places", "first_edges"))
    return df.withColumn("cut", result)
