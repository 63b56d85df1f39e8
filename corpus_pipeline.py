"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import quoted
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.packing import pack_examples
from orderlens.llm.pii import fit_pii_model
from orderlens.llm.pii_examples import generate_labelled_examples
from orderlens.llm.queries import END_OF_DOCUMENT, TOXICITY_THRESHOLD
from orderlens.llm.repeats import remove_repeats
from orderlens.llm.tables import WORD_VOCABULARY, read_table, vocabulary_path
from orderlens.llm.toxicity import fit_toxicity_model
from orderlens.session import build_session, drop_materialized, scratch_scope


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` for rows with non-null text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`.

    Only the text is scored. Rows with null or empty text and duplicate non-toxic rows are kept.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(corpus, labels)
    has_text = F.coalesce(F.col("text") != "", F.lit(False))
    return docs.where(~has_text | (model.score("text") < TOXICITY_THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% similarity, keeping one row with the smallest id per cluster.

    Similarity is computed on five-word shingles. Rows with no words or no id are not clustered.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence.

    No rows are dropped, even if their text becomes empty. Null text stays null.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    deduplicated = remove_repeats(docs.select("doc_id", "text", other_columns))
    flattened = deduplicated.select("others.*", F.col("kept_text").alias("text"))
    return _update_char_counts(flattened.select(*map(quoted, docs.columns)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type in brackets. No rows are dropped; null text stays null."""
    model = fit_pii_model(generate_labelled_examples(spark))
    return _update_char_counts(docs.withColumn("text", model.redact("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into full 4,096-token sequences and return the chunks with their ids.

    Null or empty text is encoded as just the end-of-document token.
    """
    return pack_examples(
        docs, vocabulary_path(WORD_VOCABULARY), END_OF_DOCUMENT, fill=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            previous_docs, docs = docs, retain(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
