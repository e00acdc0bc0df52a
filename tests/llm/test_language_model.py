"""Test the backoff automaton against a token-by-token evaluation of the smoothing formula."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from linkloom.llm import language_model, queries
from linkloom.llm.language_model import score_texts
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df


def compute_reference_scores(
    rows, is_training_doc, order: int, smoothing: float
) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = ["start", *re.findall(rb"\S+", (text or "").encode().lower()), "end"]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    training_ngrams = (
        ngram
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for ngram in extract_ngrams(text)
    )
    counts = Counter(
        ngram[start:] for ngram in training_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (context_counts[()] + 0.5 * (vocab_size + 1))
        return (counts[ngram] + smoothing * compute_probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + smoothing
        )

    def score_document(doc_ngrams: list[tuple]) -> tuple:
        unigram_score, ngram_score = (
            sum(
                math.log10(compute_probability(ngram[-length:])) for ngram in doc_ngrams
            )
            for length in (1, order)
        )
        return (
            len(doc_ngrams),
            sum(ngram[-1:] in counts for ngram in doc_ngrams),
            unigram_score,
            ngram_score,
            context_counts[()],
        )

    return [(doc_id, *score_document(extract_ngrams(text))) for doc_id, text in rows]


@pytest.mark.parametrize(
    "order, batch_bytes", [(1, 1 << 20), (2, 1), (3, 1 << 20), (5, 2000)]
)
def test_scores_match_reference_across_batches_and_shards(
    spark, monkeypatch, order, batch_bytes
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 20_000)
    rng = random.Random(8)
    rows = [
        (n, " ".join(rng.choices([*"aAbÉé", f"w{n}"], k=rng.choice([1, 2, 300]))))
        for n in range(10, 30)
    ]
    rows += EDGE_CASE_ROWS
    result_df = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 3 != 1, order, 2.0, batch_bytes
    )
    assert_same_rows(
        result_df,
        compute_reference_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 != 1, order, 2.0
        ),
    )


def test_held_out_text_scores_higher_than_its_shuffled_version(spark):
    rows = [(0, "the cat sat on the mat")] * 50 + [
        (1, "the cat sat on the rug"),
        (2, "rug the on sat cat the"),
    ]
    _, original, shuffled = sorted(
        score_texts(make_documents_df(spark, rows), col("doc_id") == 0)
        .distinct()
        .collect()
    )
    assert (
        original.base_score == pytest.approx(shuffled.base_score)
        and original.score > shuffled.score + 2
    )


def test_stored_documents_are_scored_with_one_fold_held_out(spark, small_tables):
    rows = to_sorted_rows(
        queries.load_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_scores = compute_reference_scores(
        rows, lambda doc_id: doc_id not in held_out_ids, 3, 100.0
    )
    expected = [
        (n, n in held_out_ids, *counts, training_tokens, base_score, score)
        for n, *counts, base_score, score, training_tokens in reference_scores
    ]
    assert_same_rows(queries.language_model_scores(spark, small_tables), expected)


def test_empty_training_set_and_empty_input(spark):
    assert_same_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), learn=False),
        [(1, 3, 0, 0.0, 0.0, 0)],
    )
    assert score_texts(make_documents_df(spark, [])).isEmpty()
