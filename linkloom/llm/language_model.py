"""Score texts with an n-gram model of the corpus, implemented as a weighted backoff automaton.

The full model is as large as the corpus, so it is never loaded into a single task. The corpus is
split into batches, and each batch's distinct n-grams and partial counts are shuffled to shards for
aggregation. Each batch then uses the global counts to build only the part of the automaton that
its texts can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from linkloom.llm.arrays import (
    HASH_BASE,
    mix64,
    lengths_to_offsets,
    compress_ints,
    rebatch,
    run_starts,
    unpack,
)
from linkloom.llm.tables import keep, select_texts
from linkloom.llm.words import Words, build_symbol_table
from linkloom.session import MAX_PARTITIONS
from linkloom.sources.scratch import StoredTable, checkpoint

NON_WHITESPACE = r"^\x20\x09-\x0D"
END_TOKEN = 0
ROOT_STATE = 0
SHARD_TOKENS = 1_500_000
LANE_TOKENS = 128
BATCH_SCHEMA = "batch bigint, doc_ids array<bigint>, learn array<boolean>, words binary, tokens binary"
SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities."""

    order: int
    strength: float
    train_tokens: int
    train_types: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.train_tokens + 0.5 * (self.train_types + 1))


def score_texts(
    docs: DataFrame,
    learn: Column | bool = True,
    order: int = 3,
    strength: float = 100.0,
    batch_bytes: int = 6 << 20,
) -> DataFrame:
    """Score every row with an n-gram model of the given ``order``, trained on the rows where ``learn`` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
    The base model gives a token with count c the probability (c + 0.5) / (N + 0.5 (V + 1)), for N
    training tokens and vocabulary size V. Given a history h, the probability of w is
    (c(hw) + s P(w | h without its first token)) / (c(h) + s), where s is ``strength`` (MacKay and
    Peto). N-grams are identified by 64-bit hashes and are not pruned.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens with c > 0), the log10 probabilities
    ``base_score`` and ``score``, and ``train_tokens`` (N).

    A null text is treated as empty and has only the end token. A null ``learn`` is treated as false,
    and all scores are 0 if there are no training rows. Texts are never truncated. Duplicate rows are
    counted and scored each time, null ids are passed through, other columns are ignored, and empty
    input produces empty output. ``batch_bytes`` does not affect the result.
    """
    if order < 1 or strength <= 0:
        raise ValueError("order and strength must be positive")
    texts = select_texts(docs, coalesce(lit(learn), lit(False)).alias("learn"))
    batches = keep(
        texts.mapInArrow(
            partial(_tokenize, batch_bytes=batch_bytes),
            f"{BATCH_SCHEMA}, size bigint, learned bigint",
        ),
        tokens=F.sum("size"),
        learned=F.sum("learned"),
    )
    totals = [_corpus_counts(batches, length) for length in range(1, order + 1)]
    smoothing = Smoothing(
        order,
        strength,
        batches.metrics["learned"] or 0,
        totals[0].metrics["types"] or 0,
    )

    combined = batches.frame.drop("size", "learned")
    for counts in totals:
        combined = combined.unionByName(
            counts.frame.drop("types"), allowMissingColumns=True
        )
    by_batch = combined.repartition(_tasks(batches.rows), "batch").groupBy("batch")
    scores = by_batch.applyInArrow(
        lambda rows: _score_batch(rows, smoothing), SCORE_SCHEMA
    )
    return scores.withColumn("train_tokens", lit(smoothing.train_tokens).cast("bigint"))


@dataclass(frozen=True)
class NGrams:
    """A batch's distinct n-grams of one length. State ids start at 1 and span all lengths, shortest first."""

    states: slice
    arcs: np.ndarray
    """Sorted arc keys, encoded as prefix state * vocabulary size + last token."""
    suffixes: np.ndarray
    """The state of the n-gram without its first token."""
    hashes: np.ndarray
    counts: np.ndarray


class TokenBatch:
    """Texts as a flat array of token ids. The end token surrounds each text, so it also serves as the start state."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids = row["doc_ids"][0].values
        self.words = unpack(row["words"][0], np.uint64)
        self.tokens = unpack(row["tokens"][0], np.int32)
        self.ends = np.flatnonzero(self.tokens == END_TOKEN)
        self._learned = np.append(
            False, np.repeat(row["learn"][0].as_py(), np.diff(self.ends))
        )

    def grams(self) -> Iterator[NGrams]:
        """Yield the n-grams of length 1, 2 and so on. N-grams never cross a text boundary."""
        vocab_size = len(self.words)
        positions = np.arange(len(self.tokens) - 1)
        state_ids = self.tokens + np.int64(1)
        counts = np.bincount(self.tokens[self._learned], minlength=vocab_size)
        ngrams = NGrams(
            slice(1, vocab_size + 1),
            np.arange(vocab_size),
            np.full(vocab_size, ROOT_STATE),
            self.words,
            counts,
        )
        while True:
            yield ngrams
            arcs, inverse = np.unique(
                state_ids[positions] * vocab_size + self.tokens[positions + 1],
                return_inverse=True,
            )
            positions += 1
            suffixes = np.empty(len(arcs), np.int32)
            suffixes[inverse] = state_ids[positions]
            state_ids[positions] = ngrams.states.stop + inverse
            hashes = mix64(
                mix64(
                    ngrams.hashes[arcs // vocab_size - ngrams.states.start] + HASH_BASE
                )
                + self.words[arcs % vocab_size]
            )
            counts = np.bincount(inverse[self._learned[positions]], minlength=len(arcs))
            ngrams = NGrams(
                slice(ngrams.states.stop, ngrams.states.stop + len(arcs)),
                arcs,
                suffixes,
                hashes,
                counts,
            )
            positions = positions[self.tokens[positions] != END_TOKEN]


class BackoffAutomaton:
    """A weighted automaton with a state per history, an arc per training n-gram, and failure arcs for backoff."""

    def __init__(
        self, batch: TokenBatch, totals: list[np.ndarray], smoothing: Smoothing
    ):
        self._size = len(batch.words)
        self._order = smoothing.order
        num_states = 1 + sum(map(len, totals))
        self.counts = np.zeros(num_states)
        probabilities = np.ones(num_states)
        self._failures = np.zeros(num_states, np.int32)
        targets = np.arange(num_states, dtype=np.int32)
        arcs = np.full(num_states, -1)
        for length, (counts_by_hash, ngrams) in enumerate(
            zip(totals, batch.grams()), 1
        ):
            counts = self.counts[ngrams.states]
            counts[ngrams.hashes.argsort()] = counts_by_hash
            self._failures[ngrams.states] = ngrams.suffixes
            arcs[ngrams.states] = np.where(
                (counts > 0) | (length == 1), ngrams.arcs, -1
            )
            prior = smoothing.strength * probabilities[ngrams.suffixes]
            smoothed = (counts + prior) / (
                self.counts[ngrams.arcs // self._size] + smoothing.strength
            )
            probabilities[ngrams.states] = (
                smoothing.base(counts) if length == 1 else smoothed
            )
            is_history = (length < self._order) & (
                (length == 1) | (ngrams.arcs % self._size != END_TOKEN)
            )
            targets[ngrams.states] = np.where(
                is_history, targets[ngrams.states], targets[ngrams.suffixes]
            )
        has_arc = arcs >= 0
        self._arcs = arcs[has_arc]
        self._targets = targets[has_arc]
        self._weights = np.log10(probabilities[has_arc])
        self._failure_weights = np.log10(
            smoothing.strength / (self.counts + smoothing.strength)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The array is split into lanes for vectorized traversal. A state depends only on the last
        order - 1 tokens, so each lane warms up on that many earlier tokens to reach the correct state.
        """
        num_lanes = math.ceil(len(tokens) / LANE_TOKENS)
        warmup = self._order - 1
        padded = np.pad(tokens, (warmup, LANE_TOKENS), constant_values=END_TOKEN)
        states = np.full(num_lanes, ROOT_STATE)
        weights = [
            self._advance(states, padded[step::LANE_TOKENS][:num_lanes])
            for step in range(warmup + LANE_TOKENS)
        ]
        return np.stack(weights[warmup:], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by one token, following failure arcs as needed, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_keys = states[pending] * self._size + tokens[pending]
            arc_indices = self._arcs.searchsorted(arc_keys, "right") - 1
            matched = self._arcs[arc_indices] == arc_keys
            weights[pending[matched]] += self._weights[arc_indices[matched]]
            states[pending[matched]] = self._targets[arc_indices[matched]]
            pending = pending[~matched]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failures[states[pending]]
        return weights


def _tokenize(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table(NON_WHITESPACE, capitals="A-Z")
    for batch_index, batch in enumerate(rebatch(batches, batch_bytes)):
        tokenized = (
            Words(chunk["text"], symbol_table).whole() for chunk in rebatch([batch])
        )
        hashes = np.concatenate(
            [
                np.uint64([END_TOKEN]),
                *(
                    np.insert(chunk.hashes, chunk.offsets[1:], END_TOKEN)
                    for chunk in tokenized
                ),
            ]
        )
        words, tokens, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        # Assign small ids to frequent words for better compression. The end token keeps id 0.
        frequency_order = np.append(
            END_TOKEN, 1 + np.argsort(-counts[1:], kind="stable")
        )
        train_mask = batch["learn"].to_pylist()
        yield pa.record_batch(
            {
                "batch": [TaskContext.get().partitionId() << 32 | batch_index],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "learn": [train_mask],
                "words": [compress_ints(words[frequency_order])],
                "tokens": [compress_ints(frequency_order.argsort()[tokens])],
                "size": [len(tokens)],
                "learned": [
                    np.diff(np.flatnonzero(tokens == END_TOKEN))[train_mask].sum()
                ],
            }
        )


def _corpus_counts(batches: StoredTable, length: int) -> StoredTable:
    """Return the global training counts of the n-grams of one length, per batch and shard, ordered by hash.

    Counts are pre-aggregated within each batch, so frequent n-grams do not skew the shards.
    """
    num_shards = math.ceil((batches.metrics["tokens"] or 1) / SHARD_TOKENS)

    def emit_partial_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch[index : index + 1] for batch in rows for index in range(len(batch))
        ):
            ngrams = next(islice(TokenBatch(row).grams(), length - 1, None))
            hash_order = ngrams.hashes.argsort()
            hashes, counts = ngrams.hashes[hash_order], ngrams.counts[hash_order]
            shard_ids = (hashes >> 32) * num_shards >> 32
            if not len(starts := run_starts(shard_ids)):
                continue
            yield pa.record_batch(
                {
                    "batch": pa.repeat(row["batch"][0], len(starts)),
                    "shard": shard_ids[starts].astype(np.int64),
                    "gaps": [
                        compress_ints(np.diff(chunk, prepend=np.uint64(0)))
                        for chunk in np.split(hashes, starts)[1:]
                    ],
                    "counts": [
                        compress_ints(chunk) for chunk in np.split(counts, starts)[1:]
                    ],
                }
            )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        hashes = [unpack(deltas, np.uint64).cumsum() for deltas in shard["gaps"]]
        _, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(
            inverse, np.concatenate(list(map(unpack, shard["counts"])))
        ).astype(np.int64)
        batch_totals = [
            compress_ints(totals[inverse[start:end]])
            for start, end in pairwise(lengths_to_offsets(list(map(len, hashes))))
        ]
        num_types = np.pad([np.count_nonzero(totals)], (0, len(batch_totals) - 1))
        return pa.table(
            {
                "batch": shard["batch"],
                "shard": shard["shard"],
                "counts": batch_totals,
                "types": num_types,
            }
        )

    partial_counts = batches.frame.mapInArrow(
        emit_partial_counts, "batch bigint, shard bigint, gaps binary, counts binary"
    )
    by_shard = partial_counts.repartition(_tasks(num_shards), "shard").groupBy("shard")
    global_counts = by_shard.applyInArrow(
        aggregate_shard, "batch bigint, shard bigint, counts binary, types bigint"
    )
    return checkpoint(
        global_counts.withColumn("length", lit(length)),
        free_shuffles=True,
        types=F.sum("types"),
    )


def _score_batch(rows: pa.Table, smoothing: Smoothing) -> pa.Table:
    batch = TokenBatch(rows.filter(rows["tokens"].is_valid()))
    shard_counts = (
        rows.select(["length", "shard", "counts"]).drop_null().sort_by("shard")
    )
    by_length = (
        shard_counts["counts"].filter(shard_counts["length"].to_numpy() == n + 1)
        for n in range(smoothing.order)
    )
    totals = [
        np.concatenate([np.empty(0, np.int64), *map(unpack, counts)])
        for counts in by_length
    ]
    automaton = BackoffAutomaton(batch, totals, smoothing)
    counts = automaton.counts[batch.tokens + 1]

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, batch.ends[:-1] + 1)

    return pa.table(
        {
            "doc_id": batch.doc_ids,
            "n_tokens": np.diff(batch.ends),
            "n_known": sum_by_text(counts > 0),
            "base_score": sum_by_text(np.log10(smoothing.base(counts))),
            "score": sum_by_text(automaton.traverse(batch.tokens)),
        }
    )


def _tasks(num_groups: int) -> int:
    return min(max(num_groups, 1), MAX_PARTITIONS)
