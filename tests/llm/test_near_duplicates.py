"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import groups
from linkloom.llm.alignment import Aligner
from linkloom.llm.near_duplicates import (
    NearDuplicateOptions,
    drop_near_duplicates,
    near_duplicate_classes,
    signatures,
)
from linkloom.llm.words import Words, build_symbol_table
from tests.comparison import assert_same_rows
from tests.llm import samples
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_distance,
    apply_random_edits,
)


def compute_signatures(
    texts: list[list[str]], options: NearDuplicateOptions = NearDuplicateOptions()
) -> list[np.ndarray]:
    words = Words(pa.array(map(" ".join, texts)), build_symbol_table()).whole()
    return [
        signatures(doc_shingles, options)
        for doc_shingles in words.shingles(options.shingle_words).by_text()
    ]


@pytest.mark.parametrize("size, symbols", [(1, 2), (12, 2), (70, 3), (300, 500)])
def test_banded_alignment_matches_full_edit_distance(size, symbols):
    rng = random.Random(size)
    original = rng.choices(range(symbols), k=size)
    texts = [[], original[size // 5 :] + original[: size // 5]]
    for num_edits in (0, 1, 2, 5, 15, 40):
        texts.append(list(original))
        for position in (rng.randint(0, size) for _ in range(num_edits)):
            texts[-1][position : position + rng.randrange(5)] = rng.choices(
                range(symbols), k=rng.randrange(5)
            )
    normalized_distances = np.array(
        [
            edit_distance(left, right) / max(len(left), len(right), 1)
            for left in texts
            for right in texts
        ]
    )
    pairs = np.divmod(np.arange(len(normalized_distances)), len(texts))
    for tolerance in np.abs(
        np.unique(normalized_distances)[:, None] + [-1e-9, 1e-9]
    ).ravel():
        assert np.array_equal(
            Aligner(list(map(np.uint32, texts)), tolerance).are_linked(*pairs),
            normalized_distances <= tolerance,
        )


def test_signatures_are_sensitive_to_word_order_and_repetition():
    text = [f"w{i}" for i in range(100)]
    forward, backward, repeated = compute_signatures(
        [text, text[::-1], text * 2],
        NearDuplicateOptions(shingle_words=1, signatures=1000),
    )
    assert not np.any(forward == backward)
    assert np.mean(forward == repeated) == pytest.approx(0.25, abs=0.06)


@pytest.mark.parametrize("session, part_load", [("spark", 512), ("strained", 3)])
def test_clusters_match_brute_force_alignment_of_pairs_sharing_a_signature(
    request, monkeypatch, session, part_load
):
    monkeypatch.setattr(groups, "PART_LOAD", part_load)
    rng = random.Random(10)
    originals = [samples.words(rng, size) for size in (20, 40, 40, 60)]
    shared_prefix = samples.words(rng, 30)
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.choice([0, 1, 2, 3, 6, 12]))
        for _ in range(50)
    ]
    texts += [
        shared_prefix + samples.words(rng, rng.randrange(3, 20)) for _ in range(15)
    ]
    texts.append(originals[3][30:] + originals[3][:30])
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    doc_signatures = compute_signatures(texts)
    edges = [
        (a, b)
        for a, b in similar_pairs
        if np.any(doc_signatures[a] == doc_signatures[b])
    ]
    assert len(edges) >= 0.97 * len(similar_pairs)

    min_ids = samples.get_component_min_ids(range(len(texts)), edges)
    expected = [
        (n, min_id, list(min_ids.values()).count(min_id), n == min_id)
        for n, min_id in min_ids.items()
    ]
    docs_df = make_documents_df(
        request.getfixturevalue(session), list(enumerate(map(" ".join, texts)))
    )
    assert_same_rows(near_duplicate_classes(docs_df), expected)


def test_keeps_one_edge_case_row_per_cluster(spark):
    long_near_duplicate = " ".join(
        apply_random_edits(random.Random(1), dict(EDGE_CASE_ROWS)[8].split(), 600)
    )
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, long_near_duplicate),
            (10, "One!"),
            (11, "this text has no id at all, really"),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [(*row, *CONFLICTING_COLUMNS) for row in set(EDGE_CASE_ROWS) - {(2, "")}],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).isEmpty()
