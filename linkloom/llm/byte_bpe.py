"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from linkloom.llm.arrays import lengths_to_offsets, rebatch, gather_lists
from linkloom.llm.tables import select_texts

# Pre-tokenization pattern of common byte-level vocabularies. Merges never cross the resulting word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 1 << 23
QUERY_BYTES = 1 << 20
WINDOW_STEP = 96
WINDOWS_PER_BATCH = 256

# Each row holds one token of a word, plus the next position and token. Each iteration finds every word's
# leftmost lowest-rank pair, bit-packed as rank, position and width, and merges its two rows into one.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, place, token, next_place, next_token, is_final) AS (
    SELECT word, place, token, place + 1, next_token, false FROM single_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(merged::BIGINT << 40 | (place::BIGINT << 10) | (next_place - place)) AS pair
            FROM tokens JOIN merges ON halves = (token::BIGINT << 32 | next_token)
            WHERE NOT is_final
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 40)::INT AS merged, (pair >> 10 & 1073741823)::INT AS left_place,
                left_place + (pair & 1023)::INT AS right_place
            FROM lowest
        )
        SELECT word,
            CASE WHEN place = right_place THEN left_place ELSE place END,
            CASE WHEN place = right_place THEN merged ELSE token END,
            next_place,
            CASE WHEN next_place = left_place THEN merged ELSE next_token END,
            merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT is_final AND place IS DISTINCT FROM left_place
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY place
"""

DECODE_TOKENS_SQL = """
SELECT text_number, CASE WHEN count(hex) = count(*) THEN unhex(string_agg(hex, '' ORDER BY place)) END AS decoded
FROM text_tokens LEFT JOIN spellings USING (token)
GROUP BY text_number
"""


class Vocabulary:
    """A BPE vocabulary loaded from a rank file, with a table of all valid pair merges."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        entries = map(
            bytes.split, filter(None, Path(ranks_path).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in entries}
        if max(ranks.values()) >= 1 << 23 or max(map(len, ranks)) >= 1 << 10:
            raise ValueError(f"{ranks_path} has too many or too long tokens")
        merges = {
            ranks[token_bytes[:split_at]] << 32 | ranks[token_bytes[split_at:]]: rank
            for token_bytes, rank in ranks.items()
            for split_at in range(1, len(token_bytes))
            if token_bytes[:split_at] in ranks and token_bytes[split_at:] in ranks
        }
        self.pattern = pattern
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.tokens = pa.record_batch(
            {"spelling": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
        )
        self.merges = pa.table(
            {"halves": list(merges), "merged": pa.array(merges.values(), pa.int32())}
        )
        self.widths = np.zeros(max(ranks.values()) + 1, np.int16)
        self.widths[list(ranks.values())] = [len(token_bytes) for token_bytes in ranks]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, with the ids packed as little-endian uint32 binary.

    Each match of the vocabulary's pattern is encoded independently, with no special tokens.
    Rank ties are broken by merging the leftmost pair first. Null and empty texts produce no tokens.
    Texts and words are never truncated. Null and duplicate document ids are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    return _map_with_codec(
        select_texts(docs), vocabulary, Codec.encode, "token_ids binary"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the output of ``encode``, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes.

    Null ``token_ids`` are treated as empty and decode to empty bytes. ``decoded`` is null if a token
    id is out of vocabulary or the last one is truncated.
    """
    ids = encoded.select(
        col("doc_id").cast("bigint"), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return _map_with_codec(
        ids, vocabulary, Codec.decode, "token_ids binary, decoded binary"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of ``encode`` then ``decode``, using one Python worker per task instead of two."""
    return _map_with_codec(
        select_texts(docs),
        vocabulary,
        Codec.round_trip,
        "token_ids binary, decoded binary",
    )


class LongWordEncoder:
    """Encodes a long word in windows to avoid the quadratic cost of one merge per iteration.

    A token sequence is a valid encoding if and only if every adjacent pair is. Overlapping windows can
    therefore be encoded independently and spliced where they share a token at the same position.
    """

    def __init__(self, word: bytes, widths: np.ndarray):
        self._word, self._widths = word, widths
        self._by_end: dict[int, int] = {}
        self._origin = 0
        self._furthest = 0
        self._step = WINDOW_STEP

    @property
    def tokens(self) -> list[int]:
        return list(self._by_end.values())

    @property
    def is_finished(self) -> bool:
        return len(self._word) in self._by_end

    def next_windows(self) -> dict[int, bytes]:
        starts = range(
            self._origin,
            max(self._origin + 1, len(self._word) - self._step),
            self._step,
        )
        return {
            start: self._word[start : start + 2 * self._step]
            for start in starts[:WINDOWS_PER_BATCH]
        }

    def splice(self, tokens_by_window: dict[bytes, list[int]]) -> None:
        """Append pending windows until one has no splice point, then position the next batch of windows."""
        for start, window in self.next_windows().items():
            tokens_by_end = dict(
                zip(
                    (self._widths[tokens_by_window[window]].cumsum() + start).tolist(),
                    tokens_by_window[window],
                )
            )
            splice_at = next(
                (
                    end
                    for end, token in tokens_by_end.items()
                    if self._by_end.get(end) == token
                ),
                0,
            )
            if start and not splice_at:
                break
            while self._by_end and next(reversed(self._by_end)) > splice_at:
                self._by_end.popitem()
            self._by_end.update(
                (end, token) for end, token in tokens_by_end.items() if end > splice_at
            )
        # In repetitive text, windows align only if they start on token boundaries. Widen them if that is not enough.
        self._origin = self._boundary(start)
        if self._origin > self._furthest:
            self._furthest = self._origin
            self._step = max(
                WINDOW_STEP, self._origin - self._boundary(self._origin - WINDOW_STEP)
            )
        else:
            self._origin, self._step = (
                self._boundary(self._origin - self._step),
                2 * self._step,
            )

    def _boundary(self, limit: int) -> int:
        return next((end for end in reversed(self._by_end) if end <= limit), 0)


class Codec:
    """A per-task BPE codec backed by DuckDB tables of merges and token bytes."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        self._vocabulary = vocabulary
        database.from_arrow(vocabulary.merges).create("merges")
        database.from_arrow(pa.table(vocabulary.tokens)).select(
            "token, hex(spelling) AS hex"
        ).create("spellings")

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode texts, tokenizing each distinct word only once per batch."""
        for batch in rebatch(batches, BATCH_BYTES):
            word_indices, distinct_words = self._split(batch)
            pa.default_memory_pool().release_unused()
            tokens = self._word_tokens(distinct_words)
            for chunk in rebatch([batch.append_column("words", word_indices)]):
                ids = [
                    doc_tokens.values.to_numpy().astype("<u4").tobytes()
                    for doc_tokens in gather_lists(chunk["words"], tokens)
                ]
                yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": ids})

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, QUERY_BYTES, "token_ids"):
            packed = batch["token_ids"].to_pylist()
            counts = [len(ids) // 4 for ids in packed]
            tokens = np.concatenate(
                [np.frombuffer(ids, "<i4", count) for ids, count in zip(packed, counts)]
            )
            text_indices = np.arange(len(batch), dtype=np.int32)
            positions = np.arange(len(tokens), dtype=np.int32)
            token_table = pa.table(
                {
                    "text_number": text_indices.repeat(counts),
                    "place": positions,
                    "token": tokens,
                }
            )
            decoded_by_index = dict(
                zip(
                    *self._query(DECODE_TOKENS_SQL, "text_tokens", token_table)
                    .to_pydict()
                    .values()
                )
            )
            decoded = [
                None if len(ids) % 4 else decoded_by_index.get(index, b"")
                for index, ids in enumerate(packed)
            ]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    def round_trip(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self.decode(self.encode(batches))

    def _split(self, batch: pa.RecordBatch) -> tuple[pa.ListArray, pa.BinaryArray]:
        """Pre-tokenize and dictionary-encode texts, returning each text's word indices and the distinct words."""
        pattern = regex.compile(self._vocabulary.pattern)
        matches = (
            map(pattern.findall, chunk["text"].to_pylist())
            for chunk in rebatch([batch])
        )
        words = pa.concat_arrays(
            pa.array(chunk_matches, pa.list_(pa.binary())) for chunk_matches in matches
        )
        dict_encoded = words.values.dictionary_encode()
        return (
            pa.ListArray.from_arrays(words.offsets, dict_encoded.indices),
            dict_encoded.dictionary,
        )

    def _word_tokens(self, words: pa.BinaryArray) -> pa.ListArray:
        """Tokenize words, using a direct lookup for in-vocabulary words and windowed merging for long ones."""
        exact_matches = self._vocabulary.tokens["token"].take(
            pc.index_in(words, self._vocabulary.tokens["spelling"])
        )
        is_long = pc.binary_length(words).to_numpy() > 4 * WINDOW_STEP
        strategies = np.where(exact_matches.is_valid(), 0, 1 + is_long)
        tokens_by_strategy = [
            pa.ListArray.from_arrays(
                np.arange(np.sum(strategies == 0) + 1), exact_matches.drop_null()
            ),
            self._contract(words.filter(strategies == 1)),
            pa.array(
                self._contract_in_windows(words.filter(strategies == 2).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(tokens_by_strategy).take(
            strategies.argsort(kind="stable").argsort()
        )

    def _contract(self, words: pa.BinaryArray) -> pa.ListArray:
        merged = [pa.array([], pa.list_(pa.int32()))]
        for batch in rebatch([pa.record_batch({"text": words})], QUERY_BYTES):
            lengths = pc.binary_length(batch["text"]).to_numpy()
            tokens = self._vocabulary.byte_tokens[
                np.frombuffer(b"".join(batch["text"].to_pylist()), np.uint8)
            ]
            word_indices = np.arange(len(batch), dtype=np.int32).repeat(lengths)
            next_tokens = np.where(
                np.diff(word_indices, append=-1) == 0, np.roll(tokens, -1), -1
            )
            positions = np.arange(len(tokens), dtype=np.int32)
            token_table = pa.table(
                {
                    "word": word_indices,
                    "place": positions,
                    "token": tokens,
                    "next_token": next_tokens,
                }
            )
            result = self._query(MERGE_PAIRS_SQL, "single_bytes", token_table)
            offsets = lengths_to_offsets(
                np.bincount(result["word"], minlength=len(batch))
            )
            merged.append(pa.ListArray.from_arrays(offsets, result["token"].to_numpy()))
        return pa.concat_arrays(merged)

    def _contract_in_windows(self, words: list[bytes]) -> list[list[int]]:
        encoders = [LongWordEncoder(word, self._vocabulary.widths) for word in words]
        while pending := [encoder for encoder in encoders if not encoder.is_finished]:
            windows = list(
                {
                    window
                    for encoder in pending
                    for window in encoder.next_windows().values()
                }
            )
            tokens_by_window = dict(
                zip(windows, self._contract(pa.array(windows)).to_pylist())
            )
            for encoder in pending:
                encoder.splice(tokens_by_window)
        return [encoder.tokens for encoder in encoders]

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        return self._database.register(view_name, table).sql(sql).to_arrow_table()


def _map_with_codec(
    df: DataFrame, vocabulary: Vocabulary, step: Callable, output_fields: str
) -> DataFrame:
    return df.mapInArrow(
        partial(_with_codec, vocabulary=vocabulary, step=step),
        f"doc_id bigint, {output_fields}",
    )


def _with_codec(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, step: Callable
) -> Iterator[pa.RecordBatch]:
    with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
        # The joins already put the smaller (build) side last. DuckDB cannot infer it for recursive or Arrow tables.
        database.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        yield from step(Codec(database, vocabulary), batches)
