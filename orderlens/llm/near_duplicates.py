"""Near-duplicate document grouping using circulant MinHash LSH and exact verification.

Only the connected components are needed, so buckets are never expanded into all pairs:

1. Exact duplicates are linked to their first occurrence, and only that one is processed further.
2. Every member of a bucket is compared with its *hub*, the member with the most bucket collisions
   across all bands. This is linear in the size of a near-duplicate group, and leaves few members
   *unmatched*, that is, outside their hub's group.
3. For hubs with unmatched members, a document is pruned if too many of its shingles occur in no
   other such document. This exact bound eliminates the buckets caused by boilerplate.
4. The remaining unmatched members are compared with all remaining members of their hub, in tiles
   of bounded size that emit only the links which join two groups.

So every pair that shares a bucket is compared, already connected, or proved to be dissimilar.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import clip, exact_fraction
from orderlens.llm.batches import map_chunks, map_groups, columns_to_numpy
from orderlens.llm.minhash import CirculantMinHash, JaccardLinker, shingle_hashes
from orderlens.llm.ragged import changes
from orderlens.operators.components import star_forest
from orderlens.operators.joins import KeyFilter, lookup_join
from orderlens.session import materialize, scratch_scope


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity criteria and sizing parameters for near-duplicate detection.

    `miss_rate` is the probability that a pair exactly at `threshold` shares no bucket; more similar
    pairs are missed far less often. Each side of a tile is limited to about `block_shingles`
    shingles or `block_rows` rows.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-7
    block_shingles: int = 100_000
    block_rows: int = 128
    seed: int = 0


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (its group's smallest id) and `kept`.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Each is represented by its set of
    shingles, or by its whole word sequence if that is shorter than one shingle. Texts are linked if
    the Jaccard similarity of their full sets meets the threshold.

    Null and blank texts have an empty set and are never linked. Rows that share an id are treated
    as one document, which has the links of all its texts. Rows with a null id are never linked,
    have a null component and are kept. Other columns are ignored.
    """
    df = docs.select(
        F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")
    )
    with scratch_scope() as keep:
        signatures = materialize(_compute_signatures(df, similarity))
        unique_docs, duplicate_links = _collapse_exact_duplicates(signatures)
        members = materialize(_bucket_members(unique_docs))
        texts = materialize(_member_texts(members, df))

        hub_members = members.withColumns(
            {"group": F.col("doc"), "probe": F.col("doc") == F.col("hub")}
        )
        hub_links = _verified_links(hub_members, texts, similarity)
        groups = star_forest(duplicate_links.union(hub_links), "low", "high")

        candidates = materialize(
            _filter_by_size_bounds(_with_groups(members, groups), texts, similarity)
        )
        remaining_links = _verified_links(candidates, texts, similarity)
        groups = star_forest(remaining_links.union(groups), "low", "high")
        return keep(
            _relabel(signatures, "doc", groups).select(
                F.col("doc").alias(id_column),
                F.col("size").alias("n_shingles"),
                F.col("group").alias("component_id"),
                F.col("doc").eqNullSafe(F.col("group")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Keep one row, with all columns, for each group's smallest id. Null-id rows are all kept."""
    groups = near_duplicate_groups(docs, id_column, text_column, similarity)
    id_counts = groups.groupBy(id_column, "kept").count()
    duplicate_ids = materialize(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    # Rows that are certain to be kept bypass the shuffle.
    maybe_duplicate = KeyFilter(
        duplicate_ids, F.xxhash64(F.col(id_column).cast("long"))
    ).admits()
    maybe_duplicate &= F.isnotnull(id_column)
    retained_df = docs.where(maybe_duplicate).join(
        duplicate_ids.where(~F.col("kept")), id_column, "anti"
    )
    return docs.where(~maybe_duplicate).unionByName(
        retained_df.dropDuplicates([id_column])
    )


def _compute_signatures(df: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    minhash = CirculantMinHash(
        similarity.threshold, similarity.miss_rate, similarity.seed
    )

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_hashes(batch["text"], similarity.shingle_words)
        text_bytes = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        digests = [
            hashlib.sha256(b" ".join(text.lower().split())).digest()
            for text in text_bytes
        ]
        columns = [
            batch["doc"],
            sets.lengths,
            digests,
            minhash.band_keys(sets).to_lists(),
        ]
        return pa.record_batch(columns, ["doc", "size", "digest", "buckets"])

    return map_chunks(
        df,
        "text",
        hash_batch,
        "doc long, size long, digest binary, buckets array<long>",
    )


def _collapse_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document of each word sequence, and links to its exact duplicates."""
    valid_df = signatures.where(F.col("doc").isNotNull() & (F.col("size") > 0))
    signature_aggs = [F.first(name).alias(name) for name in ("size", "buckets")]
    id_bounds = [F.min("doc").alias("doc"), F.max("doc").alias("last")]
    unique_docs = materialize(
        valid_df.groupBy("digest").agg(*id_bounds, *signature_aggs)
    )
    duplicate_digests = unique_docs.where(F.col("doc") < F.col("last")).select(
        "digest", "doc"
    )
    duplicates = lookup_join(
        valid_df, duplicate_digests.toDF("digest", "low"), ["digest"], "inner"
    )
    return unique_docs, duplicates.select("low", F.col("doc").alias("high"))


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Pair each `hub` with the documents in its buckets.

    `crowded` is true if any bucket that pairs them has more than two members.
    """
    entries = unique_docs.select("doc", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("members"))
    entries = lookup_join(
        entries, bucket_sizes.where(F.col("members") > 1), ["bucket"], "inner"
    )
    collision_count = F.sum("members").over(Window.partitionBy("doc"))
    entries = materialize(entries.withColumn("mates", collision_count))
    hub = F.min_by("doc", F.struct(-F.col("mates"), "doc")).alias("hub")
    return (
        lookup_join(entries, entries.groupBy("bucket").agg(hub), ["bucket"], "inner")
        .groupBy("hub", "doc")
        .agg(F.max("size").alias("size"), (F.max("members") > 2).alias("crowded"))
    )


def _member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the members' non-blank texts, filtering out most other texts before the shuffle."""
    prefiltered_df = docs.where(KeyFilter(members, F.xxhash64("doc")).admits())
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return prefiltered_df.where(has_words).join(members, "doc", "semi").distinct()


def _relabel(
    df: DataFrame, node_column: str, components: DataFrame, output_column: str = "group"
) -> DataFrame:
    """Set `output_column` to the component of `node_column`, defaulting to the node's own id."""
    joined_df = lookup_join(
        df, components.withColumnRenamed("node", node_column), [node_column]
    )
    return joined_df.withColumn(
        output_column, F.coalesce("component", node_column)
    ).drop("component")


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the `crowded` members with their `group`, flagging unmatched members as probes."""
    labelled_df = _relabel(
        _relabel(members.where("crowded"), "hub", groups, "home"), "doc", groups
    )
    return materialize(labelled_df.withColumn("probe", F.col("group") != F.col("home")))


def _partner_size_bounds(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each document's `own_size` and the maximum size of a match (`largest_partner`).

    A document's overlap with any other is bounded by its number of non-unique shingles. Documents
    with too few of those to match a set of any size are dropped.
    """

    def hash_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_hashes(batch["text"], similarity.shingle_words)
        hashes = sets.with_values(sets.values.view(np.int64)).to_lists()
        return batch.drop_columns("text").append_column("shingles", hashes)

    versions = texts.select("doc", F.xxhash64("text").alias("version"), "text")
    shingles_df = map_chunks(
        versions, "text", hash_shingles, "doc long, version long, shingles array<long>"
    )
    # Append a null sentinel, grouped per set, so that sets with no unique shingles keep a row.
    shingle = F.explode(F.array_append("shingles", F.lit(None).cast("long"))).alias(
        "shingle"
    )
    set_keys = ["doc", "version", "size"]
    is_sentinel = F.isnull("shingle")
    threshold = exact_fraction(similarity.threshold)
    max_overlap = F.col("size") - F.col("alone")
    max_match_size = (
        F.floor(max_overlap * threshold.denominator / threshold.numerator)
        + max_overlap
        - F.col("size")
    )
    return (
        shingles_df.withColumn("size", F.size("shingles"))
        .select(*set_keys, shingle)
        .groupBy(
            "shingle",
            F.when(is_sentinel, F.col("doc")),
            F.when(is_sentinel, F.col("version")),
        )
        .agg(
            F.count("shingle").alias("holders"),
            *(F.min(name).alias(name) for name in set_keys),
        )
        .where(F.col("holders") <= 1)
        .groupBy(*set_keys)
        .agg(F.sum("holders").alias("alone"))
        .where(max_match_size >= max_overlap)
        .groupBy("doc")
        .agg(
            F.min("size").alias("own_size"),
            F.max(max_match_size).alias("largest_partner"),
        )
    )


def _filter_by_size_bounds(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Prune members whose size bounds rule out a match within their hub.

    A member is kept if the hub's smallest member is within its bound, and it is either a probe or
    within the bound of one of the hub's probes.
    """
    unresolved_df = lookup_join(
        members, members.where("probe").select("hub").distinct(), ["hub"], "semi"
    )
    size_bounds = _partner_size_bounds(
        texts.join(unresolved_df, "doc", "semi"), similarity
    )
    members = materialize(members.join(size_bounds, "doc"))
    doc_size = F.col("own_size")
    max_match_size = F.col("largest_partner")
    hub_bounds = members.groupBy("hub").agg(
        F.min(doc_size).alias("smallest"),
        F.max(F.when(F.col("probe"), max_match_size)).alias("wanted"),
    )
    can_link = (max_match_size >= F.col("smallest")) & (
        F.col("probe") | (doc_size <= F.col("wanted"))
    )
    return lookup_join(members, hub_bounds, ["hub"], "inner").where(can_link)


def _assign_tiles(members: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign each hub's members to tiles, so that every probe shares a tile with every member.

    Probes are hashed into the first blocks. The other members start in the last probe block, so a
    typical hub needs only one tile.
    """

    def count_blocks(condition: Column) -> Column:
        block_fraction = clip(
            F.col("size") / similarity.block_shingles, 1 / similarity.block_rows, 1.0
        )
        return F.ceil(
            F.sum(F.when(condition, block_fraction).otherwise(0).cast("decimal(9,8)"))
        ).cast("int")

    is_probe = F.col("probe")
    probe_blocks = F.col("probing")
    other_blocks = F.col("resting")
    block_counts = members.groupBy("hub").agg(
        count_blocks(is_probe).alias("probing"),
        F.greatest(count_blocks(~is_probe), F.lit(1)).alias("resting"),
    )
    doc_hash = F.xxhash64("doc")
    block = F.when(is_probe, F.pmod(doc_hash, probe_blocks)).otherwise(
        probe_blocks - 1 + F.pmod(doc_hash, other_blocks)
    )
    last_partner_block = F.when(is_probe, probe_blocks + other_blocks - 2).otherwise(
        probe_blocks - 1
    )
    tile = F.xxhash64("hub", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        lookup_join(members, block_counts.where(probe_blocks > 0), ["hub"], "inner")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner_block)))
        .select(tile.alias("tile"), "doc", "group", "probe")
    )


def _verified_links(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return (`low`, `high`) links from each probe's group to the groups of similar members."""
    threshold = exact_fraction(similarity.threshold)

    def find_links(batch: pa.RecordBatch) -> pa.RecordBatch:
        tile_ids, groups, is_probe = columns_to_numpy(batch, "tile", "group", "probe")
        linker = JaccardLinker(batch["text"], similarity.shingle_words, threshold)
        tile_bounds = pairwise([*np.flatnonzero(changes(tile_ids)), len(tile_ids)])
        links = [
            pair
            for bounds in tile_bounds
            for pair in linker.links(slice(*bounds), groups, is_probe)
        ]
        return pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["low", "high"]
        )

    tiles = materialize(_assign_tiles(members, similarity).repartition("tile", "doc"))
    tiles_with_text = lookup_join(tiles, texts, ["doc"], "inner").drop("doc")
    return map_groups(
        tiles_with_text, "tile", "text", find_links, "low long, high long"
    )
