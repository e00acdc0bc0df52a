"""Exact BM25 top-k search over a sharded inverted index, with block-max WAND pruning (Ding and Suel)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from linkloom.llm.arrays import (
    list_array,
    lengths_to_offsets,
    compress_ints,
    rebatch,
    concat_ranges,
    run_starts,
    unpack,
)
from linkloom.llm.tables import (
    DOCUMENT_KEY_FIELD,
    keep,
    select_keyed_texts,
    skew_safe_join,
    with_join_hint,
    select_texts,
)
from linkloom.llm.words import Words, build_symbol_table
from linkloom.sources.scratch import StoredTable, discard

# A posting list has one entry for each block of documents in which its term occurs.
SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>, term_docs array<bigint>, "
    "block_entries binary, entry_terms binary, entry_docs binary, postings binary, frequencies binary"
)
BLOCK_DOCS = 256
# Approximate cost of one sparse (gather/scatter) multiplication relative to one in a dense matrix product.
DENSE_SPEEDUP = 200
NULL_ID = np.iinfo(np.int64).min
DROPPED_BITS = 16
# Upper bounds and scores are summed in different orders, so relax the threshold to allow for rounding error.
ROUNDING_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class InvertedIndex:
    """An index stored as one row per shard, with corpus totals in the ``documents`` and ``words`` metrics."""

    shards: StoredTable


def build_index(docs: DataFrame, shard_bytes: int = 20 << 20) -> InvertedIndex:
    """Build an inverted index without a shuffle, in shards of about ``shard_bytes`` of text.

    Terms are 64-bit hashes of lowercased runs of letters, marks and digits. Null or empty text is
    indexed as a document of length 0, and long texts are not truncated. Every row counts as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    shards = select_texts(docs).mapInArrow(
        partial(_build_shards, shard_bytes=shard_bytes), SHARD_SCHEMA
    )
    total_words = expr("sum(aggregate(lengths, 0L, (total, length) -> total + length))")
    return InvertedIndex(
        keep(shards, documents=F.sum(size("lengths")), words=total_words)
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 300_000,
) -> DataFrame:
    """Return the exact top ``k`` documents for each row of ``queries`` (``query_id``, ``text``).

    Each occurrence of a term in the query adds ln(1 + (N - df + 0.5) / (df + 0.5)) times
    tf (k1 + 1) / (tf + k1 (1 - b + b length / mean length)), with N, df and the mean computed over
    all shards. Queries are cross-joined with the shards in blocks of about ``block_terms`` terms.

    Returns ``query_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Scores are rounded to eleven
    significant digits to mask summation order, and ties are broken by ``doc_id``, nulls first.
    Only documents that share a term with the query match, so a null or empty query, an empty
    index or an empty ``queries`` produces no rows. Queries are not truncated. Duplicate queries
    are evaluated once, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_docs = index.shards.metrics["documents"] or 0
    mean_length = (index.shards.metrics["words"] or 1) / max(num_docs, 1)
    query_blocks = _query_blocks(index, queries, num_docs, block_terms)
    search_partition = partial(_search_shards, k=k, k1=k1, b=b, mean_length=mean_length)
    # Every query block must be searched against every shard. Rows on both sides are bounded in size.
    shard_query_pairs = index.shards.frame.crossJoin(
        query_blocks.frame.hint("shuffle_replicate_nl")
    )
    hits = shard_query_pairs.mapInArrow(
        search_partition,
        "query_id bigint, text_hash bigint, doc_id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "text_hash").orderBy(desc("score"), "doc_id")
    )
    return (
        hits.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select("query_id", "rank", "doc_id", "score")
    )


class TopK:
    """The running top-k documents for each query in a block. Empty slots have a score of 0."""

    def __init__(self, queries: int, k: int):
        self.doc_ids = np.zeros((queries, k), np.int64)
        self.scores = np.zeros((queries, k))

    def thresholds(self) -> np.ndarray:
        """Return each query's pruning threshold, below which a document cannot enter the top k."""
        return np.maximum(self.scores[:, -1] * ROUNDING_FACTOR, np.finfo(float).tiny)

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge ``scores``, a ``queries`` by ``doc_ids`` matrix, into the top k."""
        k = self.scores.shape[1]
        rows, columns = np.nonzero(scores >= self.thresholds()[queries, None])
        updated_queries = queries[rows[run_starts(rows)]]
        query_indices = np.append(updated_queries.repeat(k), queries[rows])
        doc_ids = np.append(self.doc_ids[updated_queries], doc_ids[columns])
        scores = np.append(
            self.scores[updated_queries], _round_scores(scores[rows, columns])
        )
        order = np.lexsort((doc_ids, -scores, query_indices))
        top_indices = order[
            query_indices[order].searchsorted(updated_queries)[:, None] + np.arange(k)
        ]
        self.doc_ids[updated_queries], self.scores[updated_queries] = (
            doc_ids[top_indices],
            scores[top_indices],
        )


@dataclass(frozen=True)
class QueryTerms:
    """Parallel arrays of query index, term index and term weight, ordered by query."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> QueryTerms:
        selection = slice(None) if mask.all() else np.flatnonzero(mask)
        return QueryTerms(
            self.queries[selection], self.terms[selection], self.weights[selection]
        )


class PostingBlock:
    """The posting list entries for a block of consecutive documents, with each entry's maximum impact."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        sizes: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        self.doc_ids, self.terms = doc_ids, terms
        self._sizes = sizes
        self._docs = docs
        self._impacts = impacts
        self.maxima = np.maximum.reduceat(impacts, lengths_to_offsets(sizes)[:-1])

    def scores(self, query_terms: QueryTerms, queries: int) -> np.ndarray:
        """Compute the query-by-document score matrix. Terms are given as indices into this block's entries.

        Entries shared by many queries and many documents use dense matrix multiplication.
        """
        starts = lengths_to_offsets(self._sizes)
        num_docs = len(self.doc_ids)
        query_counts = np.bincount(query_terms.terms, minlength=len(self.terms))
        is_dense = (
            query_counts * self._sizes * DENSE_SPEEDUP
            > max(queries, BLOCK_DOCS) * BLOCK_DOCS
        )
        dense = query_terms.where(is_dense[query_terms.terms])
        sparse = query_terms.where(~is_dense[query_terms.terms])

        entries = np.flatnonzero(is_dense)
        postings = concat_ranges(starts[entries], self._sizes[entries])
        weights = np.zeros((queries, len(entries)))
        impacts = np.zeros((len(entries), num_docs))
        weights[dense.queries, is_dense.cumsum()[dense.terms] - 1] = dense.weights
        impacts[
            np.arange(len(entries)).repeat(self._sizes[entries]), self._docs[postings]
        ] = self._impacts[postings]

        sizes = self._sizes[sparse.terms]
        postings = concat_ranges(starts[sparse.terms], sizes)
        flat_indices = (sparse.queries * num_docs).repeat(sizes) + self._docs[postings]
        sparse_scores = np.bincount(
            flat_indices,
            sparse.weights.repeat(sizes) * self._impacts[postings],
            queries * num_docs,
        )
        return weights @ impacts + sparse_scores.reshape(queries, num_docs)


class Shard:
    """A decoded index shard, with term frequencies converted to BM25 impacts."""

    def __init__(self, row: pa.RecordBatch, k1: float, b: float, mean_length: float):
        doc_ids = row["doc_ids"][0].values.fill_null(NULL_ID).to_numpy()
        length_norms = k1 * (
            1 - b + b * row["lengths"][0].values.to_numpy() / mean_length
        )
        self._terms = row["terms"][0].values.to_numpy()
        terms, sizes, docs, frequencies = (
            unpack(row[name][0], np.int32)
            for name in ("entry_terms", "entry_docs", "postings", "frequencies")
        )
        self._blocks, self._list_maxima, postings = (
            [],
            np.zeros(len(self._terms)),
            slice(0, 0),
        )
        for block_index, entries in enumerate(
            starmap(
                slice, pairwise(lengths_to_offsets(unpack(row["block_entries"][0])))
            )
        ):
            doc_slice = slice(block_index * BLOCK_DOCS, (block_index + 1) * BLOCK_DOCS)
            postings = slice(postings.stop, postings.stop + sizes[entries].sum())
            impacts = (
                frequencies[postings]
                * (k1 + 1)
                / (frequencies[postings] + length_norms[doc_slice][docs[postings]])
            )
            block = PostingBlock(
                doc_ids[doc_slice],
                terms[entries],
                sizes[entries],
                docs[postings],
                impacts,
            )
            self._list_maxima[block.terms] = np.maximum(
                self._list_maxima[block.terms], block.maxima
            )
            self._blocks.append(block)

    def search(self, terms: pa.ListArray, weights: pa.ListArray, top_k: TopK) -> int:
        """Update ``top_k`` with this shard's candidates and return the number of (query, block) pairs scored.

        All queries scan the blocks together, so each posting list needs only one cursor. A block is
        scored for a query if its block-max upper bound reaches the query's threshold. Otherwise the
        query skips to its pivot: the first block at which the summed maxima of the posting lists
        with a cursor at or before that block reach the threshold.
        """
        hashes = terms.flatten().to_numpy()
        num_queries = len(terms)
        num_blocks = len(self._blocks)
        term_indices = (
            pc.index_in(hashes, pa.array(self._terms))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        query_indices = np.arange(num_queries).repeat(terms.value_lengths())
        query_terms = QueryTerms(
            query_indices, term_indices, weights.flatten().to_numpy()
        ).where(term_indices >= 0)
        pivots = np.zeros(num_queries, np.int64)
        num_scored = 0
        for block_index, (block, entries, next_blocks) in enumerate(self._cursors()):
            is_active = pivots <= block_index
            thresholds = top_k.thresholds()
            active = query_terms.where(is_active[query_terms.queries])
            matched = replace(active, terms=entries[active.terms])
            matched = matched.where(matched.terms >= 0)
            should_score = (
                np.bincount(
                    matched.queries,
                    matched.weights * block.maxima[matched.terms],
                    num_queries,
                )
                >= thresholds
            )

            queries_to_score = np.flatnonzero(should_score)
            matched = matched.where(should_score[matched.queries])
            matched = replace(
                matched, queries=(should_score.cumsum() - 1)[matched.queries]
            )
            top_k.offer(
                queries_to_score,
                block.doc_ids,
                block.scores(matched, len(queries_to_score)),
            )
            num_scored += len(queries_to_score)

            is_pruned = is_active & ~should_score
            pruned = active.where(is_pruned[active.queries])
            flat_indices = pruned.queries * (num_blocks + 1) + next_blocks[pruned.terms]
            bounds = np.bincount(
                flat_indices,
                pruned.weights * self._list_maxima[pruned.terms],
                num_queries * (num_blocks + 1),
            )
            below_threshold = (
                bounds.reshape(num_queries, num_blocks + 1).cumsum(axis=1)
                < thresholds[:, None]
            )
            pivots[is_pruned] = below_threshold.sum(axis=1)[is_pruned]
        return num_scored

    def _cursors(self) -> Iterator[tuple[PostingBlock, np.ndarray, np.ndarray]]:
        """Yield each block with every term's entry index (-1 if absent) and the next block containing the term."""
        next_blocks = np.full(len(self._terms), len(self._blocks), np.int32)
        successors = []
        for block_index, block in reversed(list(enumerate(self._blocks))):
            successors.append(next_blocks[block.terms])
            next_blocks[block.terms] = block_index
        for block in self._blocks:
            entries = np.full(len(self._terms), -1)
            entries[block.terms], next_blocks[block.terms] = (
                np.arange(len(block.terms)),
                successors.pop(),
            )
            yield block, entries, next_blocks


def _round_scores(scores: np.ndarray) -> np.ndarray:
    step = 1 << DROPPED_BITS
    return ((scores.view(np.int64) + step // 2) // step * step).view(float)


def _term_counts(
    batch: pa.RecordBatch, symbols: np.ndarray
) -> tuple[tuple[np.ndarray, ...], ...]:
    """Return the distinct terms and term frequencies of each text."""
    tokenized_texts = (
        words
        for chunk in rebatch([batch])
        for words in Words(chunk["text"], symbols).whole().by_text()
    )
    return tuple(
        zip(
            *(
                np.unique(words.view(np.int64), return_counts=True)
                for words in tokenized_texts
            )
        )
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    symbols = build_symbol_table()
    for batch in rebatch(batches, shard_bytes):
        terms, counts = _term_counts(batch, symbols)
        lengths = np.array([tf.sum() for tf in counts])
        # Cluster documents by most frequent term, then by length, to keep the block-max bounds tight.
        order = np.lexsort(
            (
                -lengths,
                [
                    doc_terms[tf.argmax()] if len(doc_terms) else 0
                    for doc_terms, tf in zip(terms, counts)
                ],
            )
        )
        docs_by_block = (
            order[start : start + BLOCK_DOCS]
            for start in range(0, len(order), BLOCK_DOCS)
        )
        blocks = (
            _invert_block([terms[i] for i in docs], [counts[i] for i in docs])
            for docs in docs_by_block
        )
        block_entries, entry_hashes, entry_docs, postings, frequencies = map(
            np.concatenate, zip(*blocks)
        )
        hashes, entry_terms = np.unique(entry_hashes, return_inverse=True)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(batch)], batch["doc_id"].take(order)
                ),
                "lengths": list_array([lengths[order]]),
                "terms": list_array([hashes]),
                "term_docs": list_array(
                    [np.bincount(entry_terms, entry_docs).astype(np.int64)]
                ),
                "block_entries": [compress_ints(block_entries)],
                "entry_terms": [compress_ints(entry_terms)],
                "entry_docs": [compress_ints(entry_docs)],
                "postings": [compress_ints(postings)],
                "frequencies": [compress_ints(frequencies)],
            }
        )


def _invert_block(terms: list[np.ndarray], counts: list[np.ndarray]) -> tuple:
    docs = np.arange(len(terms), dtype=np.int16).repeat(
        [len(doc_terms) for doc_terms in terms]
    )
    hashes = np.concatenate(terms)
    frequencies = np.concatenate(counts, dtype=np.int32)
    term_order = hashes.argsort()
    starts = run_starts(hashes[term_order])
    sizes = np.diff(starts, append=len(docs))
    return (
        [len(starts)],
        hashes[term_order[starts]],
        sizes,
        docs[term_order],
        frequencies[term_order],
    )


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = build_symbol_table()
    for batch in rebatch(batches):
        terms, counts = _term_counts(batch, symbols)
        query_keys = batch["document"].take(
            np.arange(len(batch)).repeat([len(query_terms) for query_terms in terms])
        )
        yield pa.record_batch(
            {
                "document": query_keys,
                "term": np.concatenate(terms),
                "count": np.concatenate(counts),
            }
        )


def _query_blocks(
    index: InvertedIndex, queries: DataFrame, num_docs: int, block_terms: int
) -> StoredTable:
    """Group queries into one row per block, with their terms sorted and weighted by index-wide IDF."""
    texts = select_keyed_texts(
        queries.select(col("query_id").alias("doc_id"), "text")
    ).distinct()
    terms = keep(
        texts.mapInArrow(
            _query_terms, f"{DOCUMENT_KEY_FIELD}, term bigint, count bigint"
        )
    )
    distinct_terms = keep(terms.frame.select("term").distinct(), terms.rows)
    shard_terms = index.shards.frame.select(
        inline(arrays_zip("terms", "term_docs")).alias("term", "docs")
    )
    doc_freq = F.sum("docs")
    idf = log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    idf_table = keep(
        shard_terms.join(with_join_hint(distinct_terms), "term", "left_semi")
        .groupBy("term")
        .agg(idf)
    )

    weighted_terms = sort_array(
        collect_list(struct("term", expr("count * idf AS weight")))
    ).alias("terms")
    weighted_queries = (
        skew_safe_join(terms.frame, idf_table, "term")
        .groupBy("document")
        .agg(weighted_terms)
    )
    block_id = pmod(xxhash64("document"), lit(terms.rows // block_terms + 1)).alias(
        "block"
    )
    query = struct(
        "document.doc_id", "document.text_hash", "terms.term", "terms.weight"
    )
    blocks = keep(
        weighted_queries.groupBy(block_id).agg(collect_list(query).alias("queries")),
        terms.rows,
    )
    discard(terms, distinct_terms, idf_table)
    return blocks


def _search_shards(
    meetings: Iterator[pa.RecordBatch], k: int, k1: float, b: float, mean_length: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k over this task's (shard, query block) pairs, reusing thresholds across shards."""
    results_by_block: dict[int, tuple[pa.RecordBatch, TopK]] = {}
    for row in (
        batch[index : index + 1] for batch in meetings for index in range(len(batch))
    ):
        query_ids, text_hashes, terms, weights = row["queries"][0].values.flatten()
        if (block_id := row["block"][0].as_py()) not in results_by_block:
            query_keys = pa.record_batch(
                {"query_id": query_ids, "text_hash": text_hashes}
            ).take(np.arange(len(terms)))
            results_by_block[block_id] = query_keys, TopK(len(terms), k)
        Shard(row, k1, b, mean_length).search(
            terms, weights, results_by_block[block_id][1]
        )
    for query_keys, top_k in results_by_block.values():
        hits = np.nonzero(top_k.scores)
        doc_ids = pa.array(top_k.doc_ids[hits], mask=top_k.doc_ids[hits] == NULL_ID)
        yield query_keys.take(hits[0]).append_column("doc_id", doc_ids).append_column(
            "score", pa.array(top_k.scores[hits])
        )
