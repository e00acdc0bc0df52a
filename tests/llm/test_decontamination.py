"""Test greedy string tiling against a reference implementation and on injected benchmark passages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import decontamination
from linkloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_tile_lengths,
)
from tests.comparison import assert_same_rows
from tests.llm import samples
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    tokenize_words,
    generate_text,
)


def reference_greedy_tiling(item: list, text: list, min_match: int) -> list[int]:
    item = [*item, "end of item"]
    text = [*text, "end of text"]
    tile_lengths = []
    while True:
        length, i, j = 0, 0, 0
        for a, b in product(range(len(item)), range(len(text))):
            match_length = 0
            while item[a + match_length] == text[b + match_length]:
                match_length += 1
            if match_length > length:
                length, i, j = match_length, a, b
        if length < min_match:
            return tile_lengths
        item[i : i + length], text[j : j + length] = ["marked in item"] * length, [
            "marked in text"
        ] * length
        tile_lengths.append(length)


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=40)] * 2, st.integers(1, 4))
def test_tile_lengths_match_reference(item, text, min_match):
    assert greedy_tile_lengths(
        np.uint64(item), np.uint64(text), min_match
    ) == reference_greedy_tiling(item, text, min_match)


@pytest.mark.parametrize("session, filter_words", [("spark", 1 << 22), ("strained", 1)])
def test_find_contamination_matches_brute_force_tiling(
    request, monkeypatch, session, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(4)
    spark = request.getfixturevalue(session)
    items = [samples.words(rng, size) for size in (3, 8, 20, 20, 45)]

    def generate_document() -> str:
        edited = samples.apply_random_edits(
            rng, rng.choice(items) + rng.choice(items), rng.randrange(6)
        )
        passages = [
            edited[start : start + 9] + samples.words(rng, rng.randrange(2))
            for start in range(0, len(edited), 9)
        ]
        return " ".join(
            word
            for passage in rng.sample(passages, rng.randint(1, len(passages)))
            for word in passage
        )

    rows = [(doc_id, generate_document()) for doc_id in range(60)]
    expected = []
    for doc_id, text in rows:
        tilings = {
            item_id: reference_greedy_tiling(item, tokenize_words(text), 4)
            for item_id, item in enumerate(items)
        }
        candidates = [
            (item_id, sum(tiles) / len(items[item_id]), len(tiles))
            for item_id, tiles in tilings.items()
            if tiles
        ]
        matches = [
            match
            for match in candidates
            if match[1] >= 0.5 or max(tilings[match[0]]) >= 13
        ]
        expected.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                *max(matches, key=lambda match: match[1], default=[None] * 3),
            )
        )
    assert 10 < sum(row[1] for row in expected) < 50
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
    )
    assert_same_rows(result_df, expected)


def test_drops_reordered_uppercased_and_embedded_items_and_keeps_edge_case_rows(spark):
    item = [f"word{i}" for i in range(40)]
    contaminated_rows = [
        (
            20,
            " filler ".join(
                " ".join(item[start : start + 5]) for start in range(35, -1, -5)
            ),
        ),
        (21, ",\n".join(item).upper()),
        (22, f"{generate_text(1, 50_000)} {' '.join(item[:13])}"),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (23, " ".join(item[:12])),
        (24, " ".join(reversed(item))),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows * 2)
    benchmark_df = make_benchmark_df(
        spark, [(None, " ".join(item))] * 2 + [(1, None), (2, ""), (3, "one")]
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )
    expected_matches = [
        (20, True, 1, None, 1.0, 8),
        (21, True, 1, None, 1.0, 1),
        (22, True, 1, None, 13 / 40, 1),
    ] * 2
    assert_same_rows(
        find_contamination(docs_df, benchmark_df),
        expected_matches
        + [(doc_id, False, 0, None, None, None) for doc_id, _ in clean_rows],
    )


def test_empty_tables(spark):
    rows = [(1, "a b c d")]
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    assert_same_rows(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ),
        [(1, False, 0, None, None, None)],
    )
