"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from linkloom.llm import byte_bpe, queries
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text

EDGE_CASE_WHITESPACE = "\x1c\x1f\x85\xa0\u180e\u200b\u2028\ufeff"
TEXT_FRAGMENTS = [
    *"aab  e.=\n\t\r0é漢²\N{BLUE BOOK}",
    *EDGE_CASE_WHITESPACE,
    "'s",
    "'LL",
    "the",
    "tion",
    "    ",
]


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary(queries.tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def expected():
    lines = Path(queries.tokenizer_path(queries.BYTE_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token_b64): int(rank)
        for token_b64, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda rows: [
        (
            doc_id,
            np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes(),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, vocabulary, expected
):
    rng = random.Random(9)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))))
        for n in range(100, 600)
    ]
    assert_same_rows(
        byte_bpe.decode(
            byte_bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
        ),
        expected(rows),
    )


def test_very_long_words_match_tiktoken(spark, vocabulary, expected):
    texts = [
        prefix + unit * 1001
        for prefix in ("", " ", "xy")
        for unit in ("a", "0", ".", " ", "ha", "abcde", "漢", "\n")
    ]
    texts += [
        "a" * 300_000,
        " " + "0" * 100_000,
        "".join(letter * 301 for letter in "aeiouhmz"),
    ]
    rows = list(enumerate([*texts, generate_text(1, 5000).replace(" ", "")]))
    assert_same_rows(
        byte_bpe.round_trip(make_documents_df(spark, rows), vocabulary), expected(rows)
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    rows = [
        (1, None),
        (2, bytes(3)),
        (3, np.array([0, 2**32 - 1], "<u4").tobytes()),
        (4, bytes(4)),
    ]
    actual = byte_bpe.decode(
        create_literal_df(spark, rows, "doc_id int, token_ids binary"), vocabulary
    )
    assert_same_rows(
        actual.drop("token_ids"), [(1, b""), (2, None), (3, None), (4, b"!")]
    )


def test_stored_document_digests_match_tiktoken(spark, small_tables, expected):
    rows = to_sorted_rows(
        queries.load_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    digests = [
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, text in expected(rows)
    ]
    assert_same_rows(queries.byte_token_digests(spark, small_tables), digests)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_bpe.round_trip(make_documents_df(spark, []), vocabulary).isEmpty()
