"""Queries that run the corpus operators with default settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from linkloom.llm import (
    byte_bpe,
    language,
    language_model,
    search,
    token_counts,
    toxicity,
)
from linkloom.llm.decontamination import find_contamination
from linkloom.llm.near_duplicates import near_duplicate_classes
from linkloom.sources.readers import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose id is a multiple of 100."""
    docs = load_table(spark, data_dir, "documents")
    queries = docs.where("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    return search.search(search.build_index(docs), queries)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return find_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = load_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train(docs, load_table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with one of three folds held out."""
    docs = load_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and the number of characters that fit in the context window."""
    docs = load_table(spark, data_dir, "documents")
    return token_counts.prefix_token_counts(
        docs, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix(CONTEXT_TOKENS).alias("fitting_chars"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one of five folds held out."""
    held_out = in_fold(5, 1)
    scores = language_model.score_texts(
        load_table(spark, data_dir, "documents"), learn=~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def byte_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary(tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.round_trip(
        load_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        expr("octet_length(token_ids) DIV 4 AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return near_duplicate_classes(load_table(spark, data_dir, "documents"))
