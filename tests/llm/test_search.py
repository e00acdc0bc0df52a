"""Test BM25 search against brute-force scoring of every document."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.search import Shard, TopK, build_index, search
from linkloom.llm.words import Words, build_symbol_table
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    tokenize_words,
    generate_text,
)


def brute_force_search(rows, queries, k: int) -> list[tuple]:
    term_freqs_by_doc = [Counter(tokenize_words(text)) for _, text in rows]
    doc_lengths = [term_freqs.total() for term_freqs in term_freqs_by_doc]
    doc_freqs = Counter(term for term_freqs in term_freqs_by_doc for term in term_freqs)
    avg_doc_length = sum(doc_lengths) / len(rows)
    result = []
    for query_id, query in set(queries):
        weights = {
            term: count
            * math.log(
                1 + (len(rows) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term, count in Counter(tokenize_words(query)).items()
        }
        hits = []
        for (doc_id, _), term_freqs, doc_length in zip(
            rows, term_freqs_by_doc, doc_lengths
        ):
            length_norm = 1.2 * (0.25 + 0.75 * doc_length / avg_doc_length)
            if term_scores := [
                weights[t] * term_freqs[t] * 2.2 / (term_freqs[t] + length_norm)
                for t in term_freqs.keys() & weights.keys()
            ]:
                hits.append((doc_id, math.fsum(term_scores)))
        hits.sort(key=lambda hit: (-round(hit[1], 9), hit[0] is not None, hit[0]))
        result += [(query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return result


def run(
    spark, rows, queries, k: int, shard_bytes: int = 1 << 30, block_terms: int = 10**6
):
    queries_df = make_documents_df(spark, queries).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search(
        build_index(make_documents_df(spark, rows).coalesce(2), shard_bytes),
        queries_df,
        k,
        block_terms=block_terms,
    )


@pytest.mark.parametrize(
    "session, shard_bytes, block_terms",
    [("spark", 1 << 30, 10**6), ("strained", 50_000, 100)],
)
def test_results_match_brute_force_across_shards_and_query_blocks(
    request, session, shard_bytes, block_terms
):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(seed := rng.randrange(2000), seed % 40 + 1))
        for doc_id in rng.sample(range(9000), 3000)
    ]
    queries = [
        (query_id, generate_text(query_id, rng.choice([1, 2, 3, 30])))
        for query_id in range(40)
    ]
    result_df = run(
        request.getfixturevalue(session), rows, queries, 5, shard_bytes, block_terms
    )
    assert_same_rows(result_df, brute_force_search(rows, queries, 5))


def test_selective_query_skips_most_blocks(spark):
    rows = [
        (n, "common common common" + " rare" * (n % 3500 == 0) + " rare" * (n == 7000))
        for n in range(10_000)
    ]
    (shard_batch,) = (
        build_index(make_documents_df(spark, rows).coalesce(1))
        .shards.frame.toArrow()
        .to_batches()
    )
    term_hashes = (
        Words(pa.array(["common rare"]), build_symbol_table())
        .whole()
        .hashes.view(np.int64)
    )
    top_k = TopK(1, 1)
    assert (
        Shard(shard_batch, 1.2, 0.75, 3.0).search(
            pa.array([term_hashes]), pa.array([[0.1, 7.0]]), top_k
        )
        <= 2
    )
    assert top_k.doc_ids.tolist() == [[7000]]


def test_handles_edge_case_rows_as_documents_and_queries(spark):
    assert_same_rows(
        run(spark, EDGE_CASE_ROWS, EDGE_CASE_ROWS, 3, shard_bytes=1),
        brute_force_search(EDGE_CASE_ROWS, EDGE_CASE_ROWS, 3),
    )


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_returns_no_rows(spark, rows, queries):
    assert run(spark, rows, queries, 3).isEmpty()
