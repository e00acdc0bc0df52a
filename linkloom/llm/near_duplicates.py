"""Near-duplicate detection using Order MinHash (Marçais, DeBlasio, Pandey and Kingsford) and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    nullif,
    octet_length,
    size,
)

from linkloom.llm.alignment import Aligner, word_bitmap
from linkloom.llm.arrays import (
    HASH_BASE,
    list_array,
    mix64,
    hash_with_occurrence,
    rebatch,
)
from linkloom.llm.groups import (
    TILE_KEY,
    cluster_linked_items,
    join_candidate_pairs,
    with_contents,
)
from linkloom.llm.tables import (
    DOCUMENT_KEY_FIELD,
    keep,
    select_keyed_texts,
    skew_safe_join,
    with_join_hint,
    rename_columns,
    join_decisions,
)
from linkloom.llm.words import Words, build_symbol_table
from linkloom.operators.skew import find_hot_keys
from linkloom.sources.scratch import StoredTable, discard

BITMAP_WORDS = 16
RANK_BATCH_SIZE = 1 << 16
ALIGN_BATCH_BYTES = 1 << 23
ALIGN_BATCH_ROWS = 64
WORDS_PER_LOAD = 2048
ROWS_PER_TEXT = 100
EPSILON = 1e-9
LINK_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Settings for near-duplicate detection."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    """Similarity threshold, where similarity is 1 - word-level edit distance / length of the longer text."""
    samples: int = 2
    """Number of lowest-hash shingles per signature, combined in text order."""
    signatures: int = 64
    """Number of signatures per document. Documents that share any signature are candidates for alignment."""


def near_duplicate_classes(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Assign each row to a duplicate class, returning ``doc_id``, ``class_id``, ``class_size`` and ``is_first``.

    Texts are tokenized into lowercased runs of letters, marks and digits. Two texts are linked if
    their words are identical, or if they share a signature and meet the similarity threshold.
    Classes are the connected components of these links, and ``class_size`` is their row count.
    ``class_id`` is the id of the canonical document, flagged by ``is_first``: the one with the
    lowest ``doc_id`` (nulls first), with ties broken by the lowest text hash.

    A text shorter than one shingle matches only texts with identical words. A text with no words
    matches only identical text, with null treated as empty. Texts are never truncated. Rows with
    the same id and text are each returned, with the same result. Other columns are ignored, and
    empty input produces empty output.
    """
    digests, classes = _compute_duplicate_classes(docs, options)
    canonical = coalesce("first", "document")
    return skew_safe_join(digests.frame, classes, "digest", "left").select(
        "document.doc_id",
        canonical["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (col("document") == canonical).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Deduplicate ``docs`` to one canonical row per class of ``near_duplicate_classes``, keeping all columns."""
    digests, classes = _compute_duplicate_classes(docs, options)
    row_counts = (
        skew_safe_join(digests.frame, classes, "digest")
        .groupBy("document", expr("document = first AS is_first"))
        .count()
    )
    duplicates = keep(
        row_counts.where("NOT is_first OR count > 1"),
        digests.rows,
        repeated=count_if("is_first"),
    )
    discard(digests, classes)
    unique_docs = join_decisions(docs, duplicates, "left_anti").select("row.*")
    if not duplicates.metrics["repeated"]:
        return unique_docs
    deduplicated = (
        join_decisions(docs, duplicates, "inner")
        .where("is_first")
        .dropDuplicates(["document"])
    )
    return unique_docs.union(deduplicated.select("row.*"))


def signatures(shingles: np.ndarray, options: NearDuplicateOptions) -> np.ndarray:
    """Compute Order MinHash signatures.

    For each permutation, the lowest-ranked occurrence-labelled shingles are hashed in text order.
    """
    labelled = hash_with_occurrence(shingles)
    multipliers = (
        mix64(np.arange(1, options.signatures + 1, dtype=np.uint64) * HASH_BASE) | 1
    )
    positions = np.empty((options.signatures, options.samples), np.int64)
    step = max(1, RANK_BATCH_SIZE // len(labelled))
    for start in range(0, options.signatures, step):
        ranks = multipliers[start : start + step, None] * labelled
        for sample in range(options.samples):
            min_positions = positions[start : start + step, sample] = ranks.argmin(
                axis=1
            )
            ranks[np.arange(len(ranks)), min_positions] = np.iinfo(np.uint64).max
    hashes = multipliers
    for sampled in labelled[np.sort(positions, axis=1)].T:
        hashes = mix64(hashes + sampled)
    return hashes


def _compute_duplicate_classes(
    docs: DataFrame, options: NearDuplicateOptions
) -> tuple[StoredTable, StoredTable]:
    """Return two tables: each row's word ``digest``, and ``first`` and ``class_size`` per digest in multi-row classes."""
    texts = select_keyed_texts(docs)
    compute_signatures = partial(_compute_signatures, options=options)
    hashed = keep(
        texts.mapInArrow(
            compute_signatures,
            f"{DOCUMENT_KEY_FIELD}, digest binary, signatures array<bigint>",
        )
    )
    digests = keep(hashed.frame.select("document", "digest"), hashed.rows)
    by_digest = hashed.frame.groupBy("digest", "signatures")
    distinct_texts = by_digest.agg(
        F.min("document").alias("document"), count("*").alias("copies")
    )
    nodes = keep(
        distinct_texts.withColumn("node", monotonically_increasing_id()),
        options.signatures * hashed.rows,
    )
    discard(hashed)
    labels = _cluster_similar_nodes(texts, nodes, options)

    labelled = nodes.frame.join(with_join_hint(labels), "node", "left").where(
        "copies > 1 OR label IS NOT NULL"
    )
    members = keep(
        labelled.selectExpr(
            "digest", "document", "copies", "coalesce(label, node) AS label"
        ),
        nodes.rows,
    )
    aggregations = F.min("document").alias("first"), F.sum("copies").alias("class_size")
    class_stats = keep(members.frame.groupBy("label").agg(*aggregations), members.rows)
    classes = keep(
        skew_safe_join(members.frame, class_stats, "label").select(
            "digest", "first", "class_size"
        ),
        members.rows,
    )
    discard(nodes, labels, members, class_stats)
    return digests, classes


def _cluster_similar_nodes(
    texts: DataFrame, nodes: StoredTable, options: NearDuplicateOptions
) -> StoredTable:
    """Return the cluster ``label`` of each distinct text that is linked to another."""
    tolerance = 1 - options.min_similarity + EPSILON
    may_align = partial(_may_align, tolerance=tolerance)
    items = _described(texts, nodes, _find_candidate_nodes(nodes))
    sketch_metrics = {"rows": items.rows, "payload": 8 * BITMAP_WORDS * items.rows}
    sketches = StoredTable(items.frame.select("node", "sketch"), sketch_metrics)
    leader_pairs = items.frame.select(
        explode("leaders").alias("a"), col("node").alias("b")
    )
    for side in "ab":
        leader_pairs = skew_safe_join(
            leader_pairs, rename_columns(sketches, side, f"sketch_{side}"), side
        )
    candidate_pairs = keep(
        leader_pairs.where(may_align(col("sketch_a"), col("sketch_b"))).select(
            "a", "b"
        ),
        items.rows,
    )
    known_links = with_contents(candidate_pairs, items).mapInArrow(
        partial(_verify_pairs, tolerance=tolerance), LINK_SCHEMA
    )

    def find_links(tiles: DataFrame) -> DataFrame:
        candidates = keep(
            join_candidate_pairs(tiles, may_align, "left_semi").drop("sketch")
        )
        candidate_ids = keep(
            candidates.frame.select("node").distinct(), candidates.rows
        )
        node_signatures, node_contents = (
            table.frame.join(with_join_hint(candidate_ids), "node", "left_semi")
            for table in (nodes, items)
        )
        features = node_signatures.select("node", "signatures").join(
            node_contents.select("node", "content"), "node"
        )
        by_tile = features.join(with_join_hint(candidates), "node").groupBy(TILE_KEY)
        return by_tile.applyInArrow(
            lambda tile: _verify_tile(tile, tolerance), LINK_SCHEMA
        ).distinct()

    labels = cluster_linked_items(items, known_links, find_links)
    discard(items, candidate_pairs)
    return labels


def _find_candidate_nodes(nodes: StoredTable) -> DataFrame:
    """Return the nodes that share a signature, with their shared ``buckets`` and up to two likely matches (``leaders``).

    A bucket's leader is its minimum node id. A node's most frequent leader is probably its closest
    match, and its minimum leader helps connect large classes.
    """
    entries = nodes.frame.select(explode("signatures").alias("bucket"), "node")
    hot_entries, cold_entries = find_hot_keys(entries, "bucket").split(
        entries, "bucket"
    )
    window = Window.partitionBy("bucket")
    with_stats = cold_entries.withColumns(
        {"leader": F.min("node").over(window), "size": count("*").over(window)}
    )
    # Safe to broadcast: there are at most ``MAX_HOT_KEYS`` hot buckets.
    hot_leaders = broadcast(
        hot_entries.groupBy("bucket").agg(F.min("node").alias("leader"))
    )
    members = (
        with_stats.where("size > 1")
        .drop("size")
        .union(hot_entries.join(hot_leaders, "bucket"))
    )
    other_leader = nullif("leader", "node")
    leaders = array_distinct(
        array_compact(
            array(mode(other_leader, deterministic=True), F.min(other_leader))
        )
    )
    by_node = members.repartition("node").groupBy("node")
    return by_node.agg(
        array_sort(collect_list("bucket")).alias("buckets"), leaders.alias("leaders")
    )


def _described(
    texts: DataFrame, nodes: StoredTable, candidate_nodes: DataFrame
) -> StoredTable:
    """Add ``load``, ``sketch`` and ``content`` to each candidate node, computed from its canonical document."""
    candidates = keep(candidate_nodes, payload=F.sum(8 * size("buckets")))
    doc_keys = keep(
        nodes.frame.join(with_join_hint(candidates), "node", "left_semi").select(
            "document", "node"
        ),
        nodes.rows,
    )
    node_texts = texts.join(with_join_hint(doc_keys), "document").select("node", "text")
    sketches = node_texts.mapInArrow(
        _compute_sketches,
        "node bigint, load bigint, sketch array<bigint>, content binary",
    )
    metrics = {
        "members": F.sum(size("buckets")),
        "payload": F.sum(octet_length("content")),
    }
    items = keep(
        sketches.distinct().join(with_join_hint(candidates), "node"),
        ROWS_PER_TEXT * doc_keys.rows,
        **metrics,
    )
    discard(candidates, doc_keys)
    return items


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], options: NearDuplicateOptions
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table()
    for batch in rebatch(batches):
        words = Words(batch["text"], symbol_table).whole()
        texts, shingles = (
            words.by_text(),
            words.shingles(options.shingle_words).by_text(),
        )
        contents = (
            hashes if len(hashes) else raw_text.as_buffer()
            for hashes, raw_text in zip(texts, batch["text"])
        )
        digests = list(map(xxhash.xxh3_128_digest, contents))
        text_signatures = list_array(
            [
                signatures(hashes, options) if len(hashes) else hashes
                for hashes in shingles
            ]
        )
        yield pa.record_batch(
            {
                "document": batch["document"],
                "digest": digests,
                "signatures": text_signatures,
            }
        )


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each text as 32-bit word hashes and compute its sketch: a word bitmap followed by the word count."""
    symbol_table = build_symbol_table()
    for batch in rebatch(batches):
        texts = Words(batch["text"], symbol_table).whole().by_text()
        sketches = [
            np.append(word_bitmap(words, 64 * BITMAP_WORDS), np.uint64(len(words)))
            for words in texts
        ]
        contents = [words.astype(np.uint32).tobytes() for words in texts]
        loads = [len(words) // WORDS_PER_LOAD + 1 for words in texts]
        columns = {"load": loads, "sketch": list_array(sketches), "content": contents}
        yield pa.record_batch({"node": batch["node"], **columns})


def _may_align(one: Column, other: Column, tolerance: float) -> Column:
    """Check whether the edit distance lower bound given by two sketches is within the tolerance."""
    lengths = one[BITMAP_WORDS], other[BITMAP_WORDS]
    hamming_distance = sum(
        bit_count(one[i].bitwiseXOR(other[i])) for i in range(BITMAP_WORDS)
    )
    length_diff = F.abs(lengths[0] - lengths[1])
    max_edits = tolerance * greatest(*lengths)
    return (length_diff <= max_edits) & (
        hamming_distance + length_diff <= 2 * max_edits
    )


def _to_word_arrays(contents: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(content, np.uint32) for content in contents.to_pylist()]


def _verify_pairs(
    pairs: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(pairs, ALIGN_BATCH_BYTES, "content_a"):
        texts = _to_word_arrays(batch["content_a"]) + _to_word_arrays(
            batch["content_b"]
        )
        indices = np.arange(len(batch))
        yield batch.select(["a", "b"]).filter(
            Aligner(texts, tolerance).are_linked(indices, indices + len(batch))
        )


def _verify_tile(tile: pa.Table, tolerance: float) -> pa.Table:
    """Return a spanning forest of the verified links between a tile's groups.

    A pair is aligned only in the bucket of its first shared signature, and is skipped if already connected.
    """
    bucket, low, high = (tile[name][0].as_py() for name in TILE_KEY)
    parts = tile["part"].to_numpy()
    signature_matrix = np.stack(tile["signatures"].to_numpy(), axis=1)
    earlier_signatures = signature_matrix[
        : np.all(signature_matrix == bucket, axis=1).argmax()
    ]
    labels, groups = np.unique(tile["label"], return_inverse=True)
    aligner = Aligner(_to_word_arrays(tile["content"]), tolerance)
    roots = np.arange(len(labels))
    for start in range(0, len(tile), ALIGN_BATCH_ROWS):
        rows = np.s_[start : start + ALIGN_BATCH_ROWS, None]
        cols = np.s_[start:]
        is_candidate = np.triu(
            (parts[rows] + parts[cols] == low + high)
            & (roots[groups[rows]] != roots[groups[cols]])
        )
        for signature in earlier_signatures:
            is_candidate &= signature[rows] != signature[cols]
        pairs = np.argwhere(is_candidate) + start
        for left, right in groups[pairs[aligner.are_linked(*pairs.T)]].tolist():
            if roots[left] != roots[right]:
                roots[roots == roots[right]] = roots[left]
    return pa.table({"a": labels[roots], "b": labels}).filter(labels[roots] != labels)
