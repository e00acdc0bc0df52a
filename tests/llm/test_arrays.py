"""The helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.arrays import ROW_BYTES, compress_ints, rebatch, unpack
from linkloom.llm.words import Words, build_symbol_table
from tests.llm.samples import EDGE_CASE_ROWS, tokenize_words


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_integers_come_back(values):
    assert (
        unpack(
            pa.scalar(compress_ints(np.array(values, np.uint64))), np.uint64
        ).tolist()
        == values
    )


def test_portions_split_and_join_batches_without_losing_a_row():
    texts = ["a" * size for size in (0, 500, 10, 10, 10, 10, 0)]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.string())})
        for part in (texts[:3], [], texts[3:])
    ]
    found = [portion["text"].to_pylist() for portion in rebatch(batches, 3 * ROW_BYTES)]
    assert found == [texts[:2], texts[2:5], texts[5:]]


def test_words_have_equal_hashes_exactly_if_they_are_equal():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["ÉTÉ, Été été"]
    hashed = Words(pa.array(texts), build_symbol_table()).whole().by_text()
    pairs = {
        pair
        for text, own in zip(texts, hashed)
        for pair in zip(tokenize_words(text), own.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )
