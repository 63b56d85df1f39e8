"""Queries that run each operator on a full corpus table, replacing large outputs with hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe
from orderlens.llm.curve_search import nearest_neighbours
from orderlens.llm.language import fit_language_model
from orderlens.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from orderlens.llm.packing import SequenceLimits, pack_examples
from orderlens.llm.pii import fit_pii_model
from orderlens.llm.pii_examples import generate_labelled_examples
from orderlens.llm.pii_patterns import PATTERN_KINDS
from orderlens.llm.repeats import remove_repeats
from orderlens.llm.tables import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    read_table,
    vocabulary_path,
)
from orderlens.llm.threshold_search import exact_top_k
from orderlens.llm.toxicity import fit_toxicity_model
from orderlens.llm.url_examples import labelled_urls
from orderlens.llm.urls import Rule, fit_url_model, classify_urls
from orderlens.operators.joins import lookup_join

END_OF_DOCUMENT = 2
INSTRUCTION_LIMITS = SequenceLimits(tokens=4096, segments=12, loss_tokens=3584)
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout of the documents, excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    docs_df = read_table(spark, data_dir, "documents")
    return docs_df.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("trip")
    ).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes; return per-document counts and a retained-text hash."""
    docs_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs_df = read_table(spark, data_dir, "documents")
    prediction = fit_language_model(docs_df.where(~_is_held_out())).predict("text")
    return docs_df.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.where(F.col("vec_id") % 20 == 0), k=20
    ).neighbours


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 matches by quantised inner product for every 50th embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors_df, vectors_df.where(F.col("vec_id") % 50 == 0), k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, falling back to the model if no rule matches."""
    model = fit_url_model(labelled_urls(spark))
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs_df, similarity=SimilaritySettings(shingle_words=4)
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return segments with token id checksums."""
    docs_df = read_table(spark, data_dir, "documents")
    tokenizer_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    return pack_examples(docs_df, tokenizer_path, END_OF_DOCUMENT, fill=True).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def packed_instructions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack each assistant turn with the preceding user turn as its prompt.

    All three sequence limits apply. Examples are split only if they cannot fit an empty sequence.
    """
    turns_df = read_table(spark, data_dir, "conversations")
    join_keys = ["conv_id", "turn"]
    prompts_df = turns_df.where(F.col("role") == "user").withColumn(
        "turn", F.col("turn") + 1
    )
    prompts_df = prompts_df.groupBy(*join_keys).agg(F.max("text").alias("question"))
    examples_df = lookup_join(
        turns_df.where(F.col("role") == "assistant"), prompts_df, join_keys
    )
    segments_df = pack_examples(
        examples_df.withColumn("example", F.struct(*join_keys)),
        vocabulary_path(WORD_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT,
        INSTRUCTION_LIMITS,
        id_column="example",
        prompt="question",
    )
    return segments_df.select(
        "example.*", *segments_df.columns[1:-1], F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = fit_toxicity_model(docs_df, labels_df.where(~_is_held_out())).score("text")
    scored_df = docs_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    spans = fit_pii_model(generate_labelled_examples(spark)).spans("text")
    spans_df = read_table(spark, data_dir, "documents").select(
        "doc_id", spans.alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
