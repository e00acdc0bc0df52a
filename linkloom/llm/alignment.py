"""Executor-side banded alignment (Ukkonen), vectorized over pairs of word sequences."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from linkloom.llm.arrays import hash_with_occurrence, lengths_to_offsets

INITIAL_BAND_WIDTH = 32
BAND_GROWTH = 4
BITS_PER_WORD = 8
WORDS_PER_BATCH = 1 << 19
EARLY_EXIT_CHECK_INTERVAL = 16


def word_bitmap(words: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash each (word, occurrence number) pair into a bitmap packed as 64-bit integers.

    Each bit that differs between two bitmaps implies a word occurrence present in only one of the texts.
    """
    bitmap = np.zeros(max(num_bits, 64), bool)
    bitmap[hash_with_occurrence(words.astype(np.uint64)) % len(bitmap)] = True
    return np.packbits(bitmap).view(np.uint64)


class Aligner:
    """Checks which pairs of ``texts`` have an edit distance of at most ``tolerance`` times the longer text's length."""

    def __init__(self, texts: Sequence[np.ndarray], tolerance: float):
        self._texts, self._tolerance = texts, tolerance
        self._lengths = np.array([len(text) for text in texts])
        self._words, self._offsets = np.concatenate(
            [*texts, np.zeros(1, np.uint32)]
        ), lengths_to_offsets(self._lengths)
        self._bitmaps: dict[tuple[int, int], np.ndarray] = {}

    def are_linked(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs within the edit distance threshold.

        Narrow bands are tried first. Alignment rejects a pair only once the band covers every path within the threshold.
        """
        max_lengths = np.maximum(self._lengths[left_ids], self._lengths[right_ids])
        length_diff = self._lengths[right_ids] - self._lengths[left_ids]
        max_edits = (self._tolerance * max_lengths).astype(np.int64)
        abs_length_diff = np.abs(length_diff)
        is_match = np.zeros(len(left_ids), bool)
        is_pending = abs_length_diff <= max_edits
        required_band = (max_edits + abs_length_diff) // 2
        band = INITIAL_BAND_WIDTH
        for pairs, length_bound in _batch_pairs_by_length(
            np.flatnonzero(is_pending), max_lengths
        ):
            bitmap_diff = self._bitmaps_of(
                left_ids[pairs], length_bound
            ) ^ self._bitmaps_of(right_ids[pairs], length_bound)
            is_pending[pairs] = (
                np.bitwise_count(bitmap_diff).sum(axis=1) + abs_length_diff[pairs]
                <= 2 * max_edits[pairs]
            )
        while is_pending.any():
            for pairs, _ in _batch_pairs_by_length(
                np.flatnonzero(is_pending & (abs_length_diff <= band)), max_lengths
            ):
                width = min(band, int(required_band[pairs].max()))
                num_rows = int(self._lengths[left_ids[pairs]].max())
                left_words = self._side_by_side(left_ids[pairs], 0, num_rows)
                right_words = self._side_by_side(
                    right_ids[pairs], -width, num_rows + width
                )
                is_match[pairs] = _align_banded(
                    left_words, right_words, length_diff[pairs], max_edits[pairs]
                )
            is_pending &= ~is_match & (required_band > band)
            band *= BAND_GROWTH
        return is_match

    def _bitmaps_of(self, text_ids: np.ndarray, length_bound: int) -> np.ndarray:
        unique_ids, inverse = np.unique(text_ids, return_inverse=True)
        for text_id in unique_ids.tolist():
            if (text_id, length_bound) not in self._bitmaps:
                self._bitmaps[text_id, length_bound] = word_bitmap(
                    self._texts[text_id], BITS_PER_WORD * length_bound
                )
        return np.array(
            [self._bitmaps[text_id, length_bound] for text_id in unique_ids.tolist()]
        )[inverse]

    def _side_by_side(self, text_ids: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Stack each text's words from ``start`` to ``stop`` as a matrix column, padding out-of-range positions."""
        unique_ids, inverse = np.unique(text_ids, return_inverse=True)
        positions = np.arange(start, stop)[:, None]
        in_bounds = (positions >= 0) & (positions < self._lengths[unique_ids])
        return self._words[
            np.where(in_bounds, self._offsets[unique_ids] + positions, -1)
        ].take(inverse, axis=1)


def _batch_pairs_by_length(
    pairs: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Bucket pairs by length and yield bounded batches, each with its exclusive power-of-two length bound."""
    exponents = np.frexp(lengths[pairs])[1]
    for exponent in np.unique(exponents).tolist():
        bucket, batch_size = pairs[exponents == exponent], max(
            1, WORDS_PER_BATCH >> exponent
        )
        yield from (
            (bucket[start : start + batch_size], 1 << exponent)
            for start in range(0, len(bucket), batch_size)
        )


def _align_banded(
    left_words: np.ndarray,
    right_words: np.ndarray,
    length_diff: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Check whether each pair's banded edit distance is at most ``max_edits``.

    Fills the band row by row, with one column per pair. Both texts end in the same padding, which adds no cost.
    """
    band = (len(right_words) - len(left_words)) // 2
    cost_dtype = np.min_scalar_type(-3 * len(right_words) - 2).type
    diagonals = np.arange(-band, band + 1)[:, None]
    costs = np.where(
        diagonals < 0, np.minimum(max_edits, len(right_words)) + 1, diagonals
    ).astype(cost_dtype)
    for row, word in enumerate(left_words):
        deletion_costs = costs[1:] + 1
        costs += right_words[row : row + 2 * band + 1] != word
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for insertions in (1 << power for power in range((2 * band).bit_length())):
            np.minimum(
                costs[insertions:],
                costs[:-insertions] + insertions,
                out=costs[insertions:],
            )
        if row % EARLY_EXIT_CHECK_INTERVAL == 0 and np.all(
            costs.min(axis=0) > max_edits
        ):
            break
    return costs[band + length_diff, np.arange(len(max_edits))] <= max_edits
