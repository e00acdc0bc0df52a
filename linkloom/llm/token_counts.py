"""Exact SentencePiece BPE token counts for every prefix of a text, computed with dynamic programming.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded
in isolation, yields the same two pieces. Of all the pieces that a prefix ends with, exactly one
can therefore follow the last piece of the remaining, shorter prefix. The token count is that
shorter prefix's count plus the count for this piece.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, element_at, size, transform, when
from sentencepiece import SentencePieceProcessor

from linkloom.llm.arrays import lengths_to_offsets, rebatch, gather_lists
from linkloom.llm.tables import select_texts

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Any SentencePiece normalisation rule would change this text.
NORMALISATION_PROBE = "  \N{LATIN SMALL LIGATURE FI}\tA\n "
BATCH_BYTES = 1 << 23
PAIR_CACHE_SIZE = 1 << 18


def prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for every row.

    ``prefix_tokens[i]`` is the token count of the first i code points encoded in isolation,
    excluding BOS and EOS tokens. It can decrease as i grows. ``model_path`` must be a local file
    containing a BPE model with byte fallback and no normalisation.

    Null and empty texts produce ``[0]``. Texts and words of any length are processed in linear
    time without truncation. Ties between merges go to the leftmost. Null and duplicate ids are
    passed through, other columns are ignored, and empty input produces empty output.
    """
    count_partition = partial(_count_prefixes, scores=load_piece_scores(model_path))
    return select_texts(docs).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, prefix_tokens array<int>"
    )


def total_tokens(prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return element_at(prefix_tokens, -1).cast("bigint")


def longest_prefix(
    budget: int, prefix_tokens: Column | str = "prefix_tokens"
) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    max_length = array_max(
        transform(prefix_tokens, lambda tokens, length: when(tokens <= budget, length))
    )
    return when(
        total_tokens(prefix_tokens) <= budget, size(prefix_tokens) - 1
    ).otherwise(max_length)


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the merge priority of each non-special piece, replacing word-start markers with spaces."""
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id).replace(WORD_START, " "): model.get_score(piece_id)
        for piece_id in regular_ids
    }
    preserves_text = model.normalize(
        NORMALISATION_PROBE
    ) == f" {NORMALISATION_PROBE}".replace(" ", WORD_START)
    spans_words = any(" " in piece.lstrip(" ") for piece in scores)
    if (
        spans_words
        or not preserves_text
        or not model.is_byte(model.piece_to_id("<0x00>"))
    ):
        raise ValueError(
            f"{model_path} must have byte fallback, no normalisation and no pieces that span words"
        )
    return scores


class PrefixTable:
    """Dynamic programming table of the last piece and token count for every prefix of a word."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def steps(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token count delta per character, reusing the prefix shared with the previous word."""
        scores = self._scores
        is_valid_pair = self._may_follow
        prev_word = ""
        last_pieces = [""]
        counts = [0]
        word_deltas = array("h")
        deltas = array("h")
        for word in words.to_pylist():
            common_length = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                common_length += 1
            del (
                last_pieces[common_length + 1 :],
                counts[common_length + 1 :],
                word_deltas[common_length:],
            )
            for end in range(common_length + 1, len(word) + 1):
                start, piece = end - 1, word[end - 1]
                while not (
                    (piece in scores or start == end - 1)
                    and is_valid_pair(last_pieces[start], piece)
                ):
                    start -= 1
                    piece = word[start:end]
                count = counts[start] + (1 if piece in scores else len(piece.encode()))
                word_deltas.append(count - counts[-1])
                last_pieces.append(piece)
                counts.append(count)
            deltas += word_deltas
            prev_word = word
        return pa.ListArray.from_arrays(
            lengths_to_offsets(pc.utf8_length(words)), np.frombuffer(deltas, np.int16)
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        pieces, scores = list(left + right), self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(pieces))
            if a + b in scores
        ]:
            _, index = min(merges)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
        return pieces == ([left, right] if left else [right])


def _words(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode the words of ``texts``, returning each text's word ids and the sorted vocabulary.

    A space is prepended to each text, and words include their leading spaces.
    """
    prefixed_texts = [
        f" {text}".replace(WORD_START, " ").encode() for text in texts.to_pylist()
    ]
    content = b"".join(prefixed_texts)
    text_starts = lengths_to_offsets([len(text) for text in prefixed_texts])
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_start = np.concatenate([[True], is_space[1:] > is_space[:-1], [True]])
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
    )
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    word_ids = pc.sort_indices(order).take(encoded.indices)
    return pa.ListArray.from_arrays(
        starts.searchsorted(text_starts), word_ids
    ), encoded.dictionary.take(order)


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], scores: dict[str, float]
) -> Iterator[pa.RecordBatch]:
    table = PrefixTable(scores)
    for batch in rebatch(batches, BATCH_BYTES):
        word_ids, vocabulary = _words(batch["text"])
        with_deltas = batch.append_column(
            "steps", gather_lists(word_ids, table.steps(vocabulary))
        )
        for chunk in rebatch([with_deltas]):
            offsets = chunk["steps"].offsets.to_numpy()
            prefix_sums = np.cumulative_sum(
                chunk["steps"].values.to_numpy(), dtype=np.int32, include_initial=True
            )
            counts = prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(
                np.diff(offsets)
            )
            # Reuse the prepended space's slot for the empty prefix.
            counts[offsets[:-1]] = 0
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "prefix_tokens": pa.ListArray.from_arrays(offsets, counts),
                }
            )
