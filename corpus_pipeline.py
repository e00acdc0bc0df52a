"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, decontamination, tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha2, struct, when

from linkloom.llm import byte_bpe, toxicity
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.lines import dedup_lines
from linkloom.llm.near_duplicates import drop_near_duplicates
from linkloom.llm.queries import BYTE_RANKS, load_table, tokenizer_path
from linkloom.llm.tables import keep
from linkloom.sources.scratch import discard


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts get the same score.
    """
    model = toxicity.train(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars`` for modified documents.

    Documents reduced to whitespace are dropped. Documents that were already null or empty are kept.
    """
    deduplicated = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    is_changed = col("removed_lines") > 0
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    filtered = deduplicated.where(~is_changed | col("text").rlike(r"\S"))
    return filtered.select(
        when(is_changed, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 of the decoded text. Null texts have no tokens."""
    return byte_bpe.round_trip(
        docs, byte_bpe.Vocabulary(tokenizer_path(BYTE_RANKS))
    ).select(
        "doc_id",
        "token_ids",
        expr("octet_length(token_ids) DIV 4 AS n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        stage_output = keep(stage(spark, docs, sf_dir))
        discard(*previous_outputs)
        docs = stage_output.frame
        previous_outputs = [stage_output]
    return docs
