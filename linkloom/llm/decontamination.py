"""Detects benchmark contamination in a corpus, including reordered passages, using greedy string tiling (Wise)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, struct

from linkloom.llm.arrays import RollingHash, list_array, rebatch, run_starts
from linkloom.llm.tables import (
    DOCUMENT_KEY_FIELD,
    keep,
    select_keyed_texts,
    skew_safe_join,
    with_join_hint,
    join_decisions,
)
from linkloom.llm.words import Words, build_symbol_table
from linkloom.operators.skew import fanout_join
from linkloom.session import partitions_for
from linkloom.sources.scratch import StoredTable, discard

FINDINGS_SCHEMA = (
    f"{DOCUMENT_KEY_FIELD}, item_id bigint, coverage double, n_tiles bigint"
)
GAP_TOKEN = 0
MAX_FILTER_WORDS = 1 << 22
FILTER_WORDS_PER_SEED = 16
ROWS_PER_TILING = 200


@dataclass(frozen=True)
class TilingOptions:
    """Thresholds for deciding whether a document contains a benchmark item."""

    min_match: int = 4
    """Minimum tile length in words. Shorter items never match."""
    min_coverage: float = 0.5
    """Minimum fraction of the item's words that tiles must cover."""
    long_match: int = 13
    """Length in words at which a single tile counts as a match, regardless of coverage."""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, options: TilingOptions = TilingOptions()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and benchmark match details for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared as lowercased runs of letters,
    marks and digits. ``n_items`` counts the matched items. ``item_id``, ``coverage`` and ``n_tiles``
    describe the match with the highest coverage (lowest id on ties) and are null if there is none.
    Matches of equal length are tiled in order of position in the item, then in the document.

    Null and empty texts never match on either side. Texts are never truncated. Duplicate rows and
    null ids are preserved, duplicate items count once, and other columns are ignored.
    An empty benchmark flags no rows, and empty input produces empty output.
    """
    excerpts, contamination = _compute_contamination(docs, benchmark, options)
    return excerpts.frame.join(
        with_join_hint(contamination), "document", "left"
    ).select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "coverage",
        "n_tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: TilingOptions = TilingOptions()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns."""
    excerpts, contamination = _compute_contamination(docs, benchmark, options)
    discard(excerpts)
    return join_decisions(docs, contamination, "left_anti").select("row.*")


def greedy_tile_lengths(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[int]:
    """Repeatedly mark the longest match of unmarked words as a tile, and return the tile lengths.

    Matches of at least the search length are found by comparing Karp-Rabin hashes of unmarked windows
    of that length. The search length starts at the item's length and is halved down to ``min_match``.
    """
    item_hash = RollingHash(item)
    text_hash = RollingHash(text)
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = text != GAP_TOKEN
    tile_lengths, search_length = [], len(item)
    while item_unmarked.sum() >= min_match:
        windows = _unmarked_windows(
            item_hash, item_unmarked, search_length
        ), _unmarked_windows(text_hash, text_unmarked, search_length)
        matches = _maximal_matches(*windows, search_length)
        heapq.heapify(matches)
        while matches and len(item) - sum(tile_lengths) >= search_length:
            neg_length, item_start, text_start = heapq.heappop(matches)
            item_span = slice(item_start, item_start - neg_length)
            text_span = slice(text_start, text_start - neg_length)
            is_tileable = (
                item_unmarked[item_span]
                & text_unmarked[text_span]
                & (item[item_span] == text[text_span])
            )
            if is_tileable.all():
                item_unmarked[item_span] = text_unmarked[text_span] = False
                tile_lengths.append(-neg_length)
                continue
            for start, end in pairwise(
                [*run_starts(is_tileable).tolist(), len(is_tileable)]
            ):
                if is_tileable[start] and end - start >= search_length:
                    heapq.heappush(
                        matches, (start - end, item_start + start, text_start + start)
                    )
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tile_lengths


def _unmarked_windows(
    rolling_hash: RollingHash, is_unmarked: np.ndarray, size: int
) -> Iterator[tuple[int, int]]:
    """Return the start index and hash of each window of ``size`` unmarked words."""
    prefix_counts = np.cumulative_sum(is_unmarked, include_initial=True)
    starts = np.flatnonzero(prefix_counts[size:] - prefix_counts[:-size] == size)
    return zip(starts.tolist(), rolling_hash(starts, starts + size).tolist())


def _maximal_matches(
    item: Iterator[tuple[int, int]], text: Iterator[tuple[int, int]], size: int
) -> list[tuple]:
    """Merge consecutive matching windows on each diagonal into (negated length, item start, text start) tuples."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in item:
        starts_by_hash[window_hash].append(start)
    matches, latest_by_diagonal = [], {}
    for text_start, window_hash in text:
        for item_start in starts_by_hash.get(window_hash, ()):
            match = latest_by_diagonal.get(text_start - item_start)
            if match and match[2] - match[0] == text_start + size - 1:
                match[0] -= 1
            else:
                latest_by_diagonal[text_start - item_start] = [
                    -size,
                    item_start,
                    text_start,
                ]
                matches.append(latest_by_diagonal[text_start - item_start])
    return list(map(tuple, matches))


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, options: TilingOptions
) -> tuple[StoredTable, StoredTable]:
    """Return an excerpt for every row and a match summary for each contaminated document."""
    if options.min_match < 1 or options.min_coverage <= 0:
        raise ValueError("min_match and min_coverage must be positive")
    item_texts = select_keyed_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    schema = f"{DOCUMENT_KEY_FIELD}, words array<bigint>, seeds array<bigint>"
    tokenized = item_texts.mapInArrow(
        partial(_tokenize_benchmark_items, min_match=options.min_match), schema
    )
    items = keep(
        tokenized.toDF("item", "item_words", "item_seeds"),
        seeds=F.sum(F.size("item_seeds")),
        payload=F.sum(16 * F.size("item_words")),
    )
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bloom_filter(items)
    )
    extract_fn = partial(
        _extract_excerpts, seed_filter=seed_filter, min_match=options.min_match
    )
    excerpts = keep(select_keyed_texts(docs).mapInArrow(extract_fn, schema))

    candidates = _find_candidate_pairs(excerpts, items, options)
    with_items = skew_safe_join(candidates.frame, items, "item")
    candidate_excerpts = (
        excerpts.frame.drop("seeds")
        .join(with_join_hint(candidates), "document", "left_semi")
        .distinct()
    )
    pairs = with_items.join(candidate_excerpts, "document").select(
        "document", "item", "words", "item_words"
    )
    pairs = pairs.repartition(
        partitions_for(docs.sparkSession, candidates.rows * ROWS_PER_TILING)
    )
    matches = pairs.mapInArrow(
        partial(_verify_candidates, options=options), FINDINGS_SCHEMA
    )
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "n_tiles"))
    match_columns = (
        best_match[name].alias(name) for name in ("item_id", "coverage", "n_tiles")
    )
    contamination = keep(
        matches.groupBy("document").agg(count("*").alias("n_items"), *match_columns),
        candidates.rows,
    )
    discard(items, candidates)
    seed_filter.destroy()
    return excerpts, contamination


def _tokenize_benchmark_items(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    symbols = build_symbol_table()
    for batch in rebatch(batches):
        words = Words(batch["text"], symbols).whole()
        seeds = list_array(words.shingles(min_match).by_text())
        yield pa.record_batch(
            {
                "document": batch["document"],
                "words": list_array(words.by_text()),
                "seeds": seeds,
            }
        )


def _build_seed_bloom_filter(items: StoredTable) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB. Each seed sets two bits in one word; false positives only cost time."""
    size = min(
        MAX_FILTER_WORDS,
        1 << (FILTER_WORDS_PER_SEED * (items.metrics["seeds"] or 0)).bit_length(),
    )
    seeds = items.frame.select(explode("item_seeds").alias("seed"))
    mask_expr = "shiftleft(1L, int(shiftright(seed, 58) & 63)) | shiftleft(1L, int(shiftright(seed, 52) & 63))"
    word_masks = seeds.groupBy(col("seed").bitwiseAND(size - 1)).agg(
        expr(f"bit_or({mask_expr})")
    )
    num_partitions = partitions_for(seeds.sparkSession, size / FILTER_WORDS_PER_SEED)
    indices, masks = word_masks.coalesce(num_partitions).toArrow().columns
    bloom = np.zeros(size, np.int64)
    bloom[indices.to_numpy()] = masks.to_numpy()
    return bloom.view(np.uint64)


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], seed_filter: Broadcast, min_match: int
) -> Iterator[pa.RecordBatch]:
    """Extract each text's seeds that pass the Bloom filter and the words they cover, with gap tokens between spans.

    Every word in a tile is covered by a shared seed, so an excerpt yields the same tiles as the full text.
    """
    symbols = build_symbol_table()
    bloom = seed_filter.value
    for batch in rebatch(batches):
        words = Words(batch["text"], symbols).whole()
        seeds = words.shingles(min_match)
        bits = bloom[seeds.hashes & len(bloom) - 1]
        hits = np.flatnonzero(
            bits >> (seeds.hashes >> 58) & bits >> (seeds.hashes >> 52 & 63) & 1
        )
        excerpts, matched_seeds = [], []
        for text_index, text_hits in enumerate(
            np.split(hits, hits.searchsorted(seeds.offsets[1:-1]))
        ):
            starts = text_hits - seeds.offsets[text_index] + words.offsets[text_index]
            covered = np.unique(starts[:, None] + np.arange(min_match))
            excerpts.append(
                np.insert(
                    words.hashes[covered],
                    np.flatnonzero(np.diff(covered) > 1) + 1,
                    GAP_TOKEN,
                )
            )
            matched_seeds.append(np.unique(seeds.hashes[text_hits]))
        yield pa.record_batch(
            [batch["document"], *map(list_array, (excerpts, matched_seeds))],
            ["document", "words", "seeds"],
        )


def _find_candidate_pairs(
    excerpts: StoredTable, items: StoredTable, options: TilingOptions
) -> StoredTable:
    """Return the (document, item) pairs that share enough seeds to potentially meet a tiling threshold."""
    doc_seeds = excerpts.frame.select("document", explode("seeds").alias("seed"))
    item_seeds = items.frame.select(
        "item", F.size("item_words").alias("size"), explode("item_seeds").alias("seed")
    )
    shared_counts = (
        fanout_join(doc_seeds, item_seeds, "seed")
        .groupBy("document", "item", "size")
        .count()
    )
    may_meet_coverage = (
        col("count") * options.min_match / col("size") >= options.min_coverage
    )
    may_have_long_match = col("count") + options.min_match > options.long_match
    return keep(
        shared_counts.where(may_meet_coverage | may_have_long_match).select(
            "document", "item"
        )
    )


def _to_word_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return [words.values.to_numpy().view(np.uint64) for words in lists]


def _verify_candidates(
    pairs: Iterator[pa.RecordBatch], options: TilingOptions
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        items, texts = _to_word_arrays(batch["item_words"]), _to_word_arrays(
            batch["words"]
        )
        tilings = [
            greedy_tile_lengths(item, text, options.min_match)
            for item, text in zip(items, texts)
        ]
        coverage = np.array(
            [
                sum(tile_lengths) / len(item)
                for tile_lengths, item in zip(tilings, items)
            ]
        )
        max_tile_length = np.array(
            [max(tile_lengths, default=0) for tile_lengths in tilings]
        )
        findings = {
            "item_id": batch["item"].field("doc_id"),
            "coverage": coverage,
            "n_tiles": list(map(len, tilings)),
        }
        is_match = (coverage >= options.min_coverage) | (
            max_tile_length >= options.long_match
        )
        yield pa.record_batch({"document": batch["document"], **findings}).filter(
            is_match
        )
