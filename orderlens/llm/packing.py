"""Pack examples into training sequences using the dot-product heuristic for vector bin packing.

Each sequence has three limits: tokens, segments and loss tokens. Among the examples that fit, the
packer picks the one whose demand vector has the largest dot product with the remaining capacity
(Panigrahy et al., 2011). Each task buffers its rows into size-bounded pools, then tokenises and
packs each pool independently. This avoids a shuffle and underfills only one sequence in hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import fill_null
from orderlens.llm.batches import portions, release_memory
from orderlens.llm.ragged import Ragged
from orderlens.llm.text_encoder import TextEncoder

# Per-row overhead added to the text size. Caps the row count in a pool of very short texts.
ROW_BYTES = 512
# Pools in a task share its tokenisation cache. Tasks get fewer pools if cores would sit idle.
POOLS_PER_TASK = 20
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


def place_examples(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: SequenceLimits, fill: bool
) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Yield (example index, start, length, loss tokens, sequence id, offset) for each segment.

    An example is split only if it exceeds the capacity of an empty sequence or, with `fill`, if no
    whole example fits the remaining capacity. The dot product weights each limit by its scarcity.
    """
    remaining = lengths.copy()
    prompt_remaining = prompt_lengths.copy()
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    totals = np.array(
        [remaining.sum(), len(remaining), (remaining - prompt_remaining).sum()]
    )
    weights = totals / capacity.astype(float) ** 3

    def get_prefix_demands(rows: int | slice, free: np.ndarray) -> np.ndarray:
        """Return the demand of each row's longest remaining prefix that fits in `free`."""
        tokens = np.minimum(
            np.minimum(remaining[rows], free[0]), prompt_remaining[rows] + free[2]
        )
        return np.array(
            [tokens, tokens > 0, np.maximum(tokens - prompt_remaining[rows], 0)], float
        )

    demands = get_prefix_demands(slice(None), capacity)
    for seq_id in count():
        free = capacity.copy()
        while free[0] and free[1]:
            scores = (weights * free) @ demands
            scores *= (demands[0] <= free[0]) & (demands[2] <= free[2])
            candidates, best = demands, scores.argmax()
            if not scores[best] and fill:
                candidates = get_prefix_demands(slice(None), free)
                scores = (
                    candidates[0] * (remaining.max() + 1) + remaining * candidates[1]
                )
                best = scores.argmax()
            if not scores[best]:
                break
            tokens, _, loss = allocated = candidates[:, best].astype(int)
            yield best, lengths[best] - remaining[best], tokens, loss, seq_id, capacity[
                0
            ] - free[0]
            free -= allocated
            remaining[best] -= tokens
            prompt_remaining[best] -= tokens - loss
            demands[:, best] = get_prefix_demands(best, capacity)
        if not remaining.any():
            return


def _iter_pools(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows into pools of roughly `pool_bytes` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for chunk in portions(sizes, max(pool_bytes // 8, 1)):
            buffer.append(batch[chunk])
            if (buffered_bytes := buffered_bytes + sizes[chunk].sum()) >= pool_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: TextEncoder,
    end_id: int,
    limits: SequenceLimits,
    fill: bool,
    first_seq_id: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one pool and yield its segments in sequence order, starting at `first_seq_id`."""
    prompts = encoder.encode(pool["prompt"])
    texts = encoder.encode(pool["text"])
    end_token = np.array([end_id], "<u4")
    lengths = prompts.lengths + texts.lengths + 1
    segments = np.array(
        list(place_examples(lengths, prompts.lengths, limits, fill)), np.int64
    )

    def slice_token_ids(row: int, start: int, length: int) -> Iterator[np.ndarray]:
        for part in (prompts[row], texts[row], end_token):
            yield part[max(start, 0) : max(start + length, 0)]
            start -= len(part)

    for chunk in portions(segments[:, 2]):
        row, start, length, loss, seq_id, offset = segments[chunk].T
        ids = [
            part
            for seg in segments[chunk, :3].tolist()
            for part in slice_token_ids(*seg)
        ]
        yield pa.record_batch(
            {
                "id": pool["id"].take(row),
                "start": start,
                "length": length,
                "loss_tokens": loss,
                "example_tokens": lengths[row],
                "sequence_id": seq_id + first_seq_id,
                "offset": offset,
                "ids": Ragged.of_lengths(np.concatenate(ids), length).to_binary(),
            }
        )


def pack_examples(
    examples_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    fill: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenise and pack examples into sequences, returning one row per segment.

    Each example consists of its `prompt` tokens (excluded from the loss), its `text` tokens and
    `end_id`. With `fill`, examples are split to fill sequences to capacity, as in pre-training.

    Output columns are the id, `start` (token offset within the example), `length`, `loss_tokens`
    (number of trailing tokens that count towards the loss), `example_tokens`, `sequence_id` (unique
    but not consecutive), `offset` within the sequence, and `ids` (little-endian uint32).

    Null texts and prompts are treated as empty. Duplicate rows and rows with a null id are packed
    too. Invalid UTF-8 is read as U+FFFD. Ties go to the earlier row. Other columns are ignored.

    `examples_df` should be materialised: it is read twice, and task retries need the same row order
    to produce the same sequences. Sets the session's Arrow batch size to 8 MB if it is unset.
    """
    if examples_df.sparkSession.conf.get(ARROW_BATCH_BYTES, None) is None:
        examples_df.sparkSession.conf.set(ARROW_BATCH_BYTES, "8m")
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    input_df = examples_df.select(
        F.col(id_column).alias("id"),
        (fill_null(prompt, "") if prompt else F.lit("")).alias("prompt"),
        fill_null(text, "").alias("text"),
    )
    input_df = input_df.withColumn(
        "size", F.octet_length("prompt") + F.octet_length("text") + ROW_BYTES
    )
    n_pools = math.ceil((input_df.agg(F.sum("size")).first()[0] or 1) / pool_bytes)
    n_cores = examples_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_pools / POOLS_PER_TASK), min(n_pools, n_cores))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = TextEncoder(tokenizer_definition)
        next_seq_id = 0
        for pool in _iter_pools(batches, pool_bytes):
            first_seq_id = max(next_seq_id, pool["task"][0].as_py() << 32)
            for segments in _pack_pool(
                pool, encoder, end_id, limits, fill, first_seq_id
            ):
                next_seq_id = segments["sequence_id"][-1].as_py() + 1
                yield segments
        del encoder
        release_memory()

    long_columns = (
        "start",
        "length",
        "loss_tokens",
        "example_tokens",
        "sequence_id",
        "offset",
    )
    schema = f"id {input_df.dtypes[0][1]}, {', '.join(f'{name} long' for name in long_columns)}, ids binary"
    input_df = input_df.coalesce(n_tasks).withColumn("task", F.spark_partition_id())
    return input_df.mapInArrow(pack_partition, schema).withColumnRenamed(
        "id", id_column
    )


def padded_sequences(
    segments_df: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence with its `ids` and `segments` (offset, length, loss tokens).

    Each sequence is padded to the token limit, unless its length is already a power of two.
    """
    segment_with_ids = F.struct(
        F.struct("offset", "length", "loss_tokens").alias("segment"), "ids"
    )
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment_with_ids)).alias("pieces"),
        F.sum("length").alias("length"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    target_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        limits.tokens
    )
    padded_ids = F.rpad(
        ids, (4 * target_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    segments = F.col("pieces.segment").alias("segments")
    return sequences_df.select("sequence_id", padded_ids.alias("ids"), segments)
