"""Test prefix token counts against the SentencePiece encoding of every prefix."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from linkloom.llm import queries
from linkloom.llm.token_counts import longest_prefix, prefix_token_counts, total_tokens
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df

TEXT_FRAGMENTS = [
    *"ab  e.=\n\t0é漢▁\N{BLUE BOOK}\U00013000",
    "the",
    "ing",
    "tion",
    "      ",
    "<s>",
    "<0x41>",
    "ﬁ",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def count(model_path):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text or ""))


def test_prefix_token_counts_match_sentencepiece(spark, model_path, count):
    rng = random.Random(7)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))))
        for n in range(400)
    ]
    rows += [(-1, " " * 70), (-2, "=" * 90)]
    expected = []
    for doc_id, text in rows:
        counts = [count(text[:length]) for length in range(len(text) + 1)]
        max_prefix_length = max(
            length for length, num_tokens in enumerate(counts) if num_tokens <= 9
        )
        expected.append((doc_id, len(text.encode()), counts, max_prefix_length))
    assert any(counts != sorted(counts) for _, _, counts, _ in expected)
    assert_same_rows(
        prefix_token_counts(make_documents_df(spark, rows), model_path).select(
            "*", longest_prefix(9)
        ),
        expected,
    )


def test_handles_edge_case_rows_and_very_long_word(spark, model_path, count):
    rows = [*EDGE_CASE_ROWS, (9, dict(EDGE_CASE_ROWS)[8].replace(" ", ""))]
    result_df = prefix_token_counts(make_documents_df(spark, rows), model_path).select(
        "doc_id", total_tokens()
    )
    assert_same_rows(result_df, [(doc_id, count(text)) for doc_id, text in rows])
    assert prefix_token_counts(make_documents_df(spark, []), model_path).isEmpty()


def test_stored_documents_are_checked_against_context_window(
    spark, medium_tables, count
):
    texts = dict(
        to_sorted_rows(
            queries.load_table(spark, medium_tables, "documents").select(
                "doc_id", "text"
            )
        )
    )
    result_rows = queries.token_budgets(spark, medium_tables).collect()
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in result_rows], expected)
    over_limit_docs = [
        (texts[row.doc_id], row.fitting_chars) for row in result_rows if row.over_limit
    ]
    assert over_limit_docs and all(
        count(text[:length]) <= 4096 < count(text[: length + 1])
        for text, length in over_limit_docs
    )
