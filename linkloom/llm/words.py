"""Turns a batch of texts into hashed words, inside a task."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from linkloom.llm.arrays import RollingHash, mix64, lengths_to_offsets, concat_ranges

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


def build_symbol_table(
    characters: str = WORD_CHARACTERS, capitals: str = r"\p{Lu}\p{Lt}"
) -> np.ndarray:
    """By code point: 0 outside the class ``characters``, else the code point plus one, with ``capitals`` lowered."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    everything = points.tobytes().decode("utf-32-le", "surrogatepass")
    symbols = np.zeros_like(points)
    for run in regex.finditer(f"[{characters}]+", everything):
        symbols[run.start() : run.end()] = points[run.start() : run.end()] + 1
    for capital in regex.findall(f"[{capitals}]", everything):
        symbols[ord(capital)] = symbols[ord(capital.lower()[0])]
    return symbols


def encode_symbols(
    texts: pa.Array, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all ``texts`` with a blank before, between and after them, and where those blanks are."""
    strings = texts.to_pylist()
    points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    return symbols.take(points), lengths_to_offsets(
        [len(string) + 1 for string in strings]
    )


@dataclass(frozen=True)
class Terms:
    """The 64-bit hashes of the terms of some texts, in order. ``offsets`` tells where each text's terms start."""

    hashes: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.offsets[1:-1])

    def shingles(self, size: int) -> Terms:
        """Each run of ``size`` terms of a text as a term."""
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return Terms(
            RollingHash(self.hashes)(starts, starts + size), lengths_to_offsets(counts)
        )


class Words:
    """The longest runs of an alphabet's characters in a batch of texts."""

    def __init__(self, texts: pa.Array, symbols: np.ndarray):
        spelling, blanks = encode_symbols(texts, symbols)
        self._starts, self._ends = (
            np.flatnonzero(np.diff(spelling != 0)).reshape(-1, 2).T + 1
        )
        self._offsets = self._starts.searchsorted(blanks)
        self._hash = RollingHash(spelling)

    def whole(self) -> Terms:
        return Terms(self._hash(self._starts, self._ends), self._offsets)

    def stems(self, letters: int) -> Terms:
        """The first ``letters`` of each word, hashed apart from whole words and stems of other lengths."""
        hashes = self._hash(
            self._starts, np.minimum(self._ends, self._starts + letters)
        )
        return Terms(mix64(hashes + letters), self._offsets)
