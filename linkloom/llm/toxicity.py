"""Toxicity scoring with a factorization machine (Rendle) over hashed terms.

Each term has a linear weight and a short latent vector, and every pair of terms in a text
contributes the dot product of their vectors. This lets the model learn interactions, such as
an insult that matters only when the text also mentions a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    xxhash64,
)

from linkloom.llm.arrays import list_array, rebatch, run_starts
from linkloom.llm.tables import keep, text, select_texts
from linkloom.llm.words import Words, build_symbol_table
from linkloom.sources.scratch import StoredTable, discard

BUCKET_BITS = 31
STEM_LENGTHS = (4, 6)
# A term that occurs at least twice, and at least once per this many words, also emits a repeated-term feature.
INSISTENT_WORDS = 300
THRESHOLD = 0.5
# G-test critical values: p = 1e-3 for single terms and p = 1e-6 for pairs.
MIN_EVIDENCE = 10.8
MIN_PAIR_EVIDENCE = 24.0
MIN_PAIR_ERROR = 0.3
MIN_TERMS = 16
BATCH_ROWS = 256


@dataclass(frozen=True)
class TrainingOptions:
    """Training hyperparameters. The vocabulary size is not limited."""

    max_examples: int = 20_000
    """Maximum number of labelled documents to train on, sampled by a hash of their ids."""
    factors: int = 8
    steps: int = 1200
    learning_rate: float = 0.1
    weight_penalty: float = 0.5
    factor_penalty: float = 4.0
    max_dropout: float = 0.7
    """Maximum term dropout rate per example and step, so that each informative term must be predictive on its own."""


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in CSR format. The nonzero columns of row n are ``columns[offsets[n] : offsets[n + 1]]``."""

    offsets: np.ndarray
    columns: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: np.ndarray) -> SparseBinaryMatrix:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        offsets = np.append(0, sizes.cumsum())
        return SparseBinaryMatrix(
            offsets,
            self.columns[
                (self.offsets[rows] - offsets[:-1]).repeat(sizes)
                + np.arange(offsets[-1])
            ],
        )

    def nonzero(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the nonzero entries."""
        return np.arange(len(self)).repeat(np.diff(self.offsets)), self.columns

    def where(self, mask: np.ndarray) -> SparseBinaryMatrix:
        """Return a matrix containing only the nonzero entries selected by ``mask``."""
        return SparseBinaryMatrix(
            np.flatnonzero(mask).searchsorted(self.offsets), self.columns[mask]
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A bias, plus a weight and a row of ``factors`` for each of the sorted ``terms``. Unknown terms contribute zero."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseBinaryMatrix | np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of a term presence matrix."""
        return self.evaluate(features)[0]

    def evaluate(
        self, features: SparseBinaryMatrix | np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and, for each latent factor, its sum over each row's terms."""
        rows, columns = features.nonzero()
        factors = self.factors[columns]
        adjusted_weights = (
            self.weights[columns] - np.einsum("ij,ij->i", factors, factors) / 2
        )
        factor_sums = [np.bincount(rows, factor, len(features)) for factor in factors.T]
        logits = (
            self.bias
            + np.bincount(rows, adjusted_weights, len(features))
            + sum(total**2 for total in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def train(
    docs: DataFrame, labels: DataFrame, options: TrainingOptions = TrainingOptions()
) -> FactorizationMachine:
    """Train a model to predict ``labels.toxic`` from the full texts of ``docs``, joined on ``doc_id``.

    Terms are the distinct lowercased words of a text and their four- and six-letter prefixes, plus
    an extra feature for each frequently repeated term. Labels with a null id or value are ignored,
    an id with multiple labels is toxic if any of them is, and examples are deduplicated. With no
    examples or only one class, all texts get the same score, which exceeds 0.5 only if the sample
    is entirely toxic.

    Every term and pair of terms is tested against the labels. The first fit uses all terms
    significantly associated with toxicity. Terms whose texts the model still mispredicts,
    individually or in a pair, are then added and the model is refitted until none remain.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        options.max_examples
    )
    featurized = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .mapInArrow(_featurize_examples, "toxic boolean, terms array<int>")
    )
    examples = keep(featurized.distinct(), toxic=count_if("toxic"))

    terms = _select_informative_terms(examples)
    while True:
        model = _fit(terms, *_collect_training_data(examples, terms), options)
        missing_terms = _find_missing_terms(examples, model)
        if not len(missing_terms):
            break
        terms = np.union1d(terms, missing_terms)
    discard(examples)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id`` and a ``score`` between 0 and 1 for every row, based only on that row's text.

    Null and empty texts get the same score as any text with no known terms, and long texts are
    not truncated. Null and duplicate ids are passed through, other columns are ignored, and empty
    input produces empty output.
    """
    return select_texts(docs).select(
        "doc_id", _score_column(model, col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(_score_column(model, text()) < threshold)


def _score_column(model: FactorizationMachine, texts: Column) -> Column:
    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbols = build_symbol_table()
        for batch in rebatch(pa.record_batch({"text": batch}) for batch in batches):
            yield pa.array(
                model.probabilities(
                    _build_presence_matrix(_terms(batch["text"], symbols), model.terms)
                )
            )

    return score_batches(texts)


def _terms(texts: pa.Array, symbols: np.ndarray) -> list[np.ndarray]:
    """Return each text's hash buckets. A repeated-term feature uses its term's bucket with the lowest bit flipped."""
    words = Words(texts, symbols)
    full_words = words.whole()
    hashes = np.stack(
        [full_words.hashes, *(words.stems(length).hashes for length in STEM_LENGTHS)]
    )
    base_keys = np.arange(len(texts), dtype=np.uint64) << BUCKET_BITS
    keys = base_keys.repeat(np.diff(full_words.offsets)) | hashes >> 64 - BUCKET_BITS
    keys = np.sort(keys, axis=None)
    starts = run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys))
    is_frequent = (counts > 1) & (
        counts * INSISTENT_WORDS >= np.diff(full_words.offsets)[keys >> BUCKET_BITS]
    )
    keys = np.insert(keys, np.flatnonzero(is_frequent), keys[is_frequent] ^ 1)
    return np.split(
        (keys % (1 << BUCKET_BITS)).view(np.int64), keys.searchsorted(base_keys[1:])
    )


def _build_presence_matrix(
    term_lists: Sequence[np.ndarray], terms: np.ndarray
) -> SparseBinaryMatrix:
    flat_terms = np.concatenate(term_lists)
    columns = terms.searchsorted(flat_terms)
    return SparseBinaryMatrix(np.cumsum([0, *map(len, term_lists)]), columns).where(
        np.append(terms, -1)[columns] == flat_terms
    )


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = build_symbol_table()
    for batch in rebatch(batches):
        terms = list_array(_terms(batch["text"], symbols)).cast(pa.list_(pa.int32()))
        yield pa.record_batch({"toxic": batch["toxic"], "terms": terms})


def _select_informative_terms(examples: StoredTable) -> np.ndarray:
    """Select terms whose toxic rate is significantly above the base rate, or at least the top ``MIN_TERMS`` above it."""
    if not 0 < examples.metrics["toxic"] < examples.rows:
        return np.empty(0, np.int64)
    base_rate = examples.metrics["toxic"] / examples.rows
    by_term = examples.frame.select(explode("terms").alias("term"), "toxic").groupBy(
        "term"
    )
    counts = by_term.agg(count_if("toxic").alias("toxic"), count("*").alias("uses"))

    def g_component(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            2 * observed * log(observed / (col("uses") * expected_rate)), lit(0.0)
        )

    g_statistic = g_component(col("toxic"), base_rate) + g_component(
        col("uses") - col("toxic"), 1 - base_rate
    )
    scored_terms = keep(
        counts.where(col("toxic") > col("uses") * base_rate).select(
            "term", g_statistic.alias("evidence")
        )
    )
    top_terms = scored_terms.frame.orderBy(desc("evidence"), "term").limit(MIN_TERMS)
    terms = _collect_sorted_terms(
        scored_terms.frame.where(col("evidence") >= MIN_EVIDENCE).union(top_terms)
    )
    discard(scored_terms)
    return terms


def _collect_sorted_terms(frame: DataFrame) -> np.ndarray:
    return np.unique(frame.select("term").toArrow()["term"].to_numpy()).astype(np.int64)


def _batch_presence_matrix(
    batch: pa.RecordBatch, terms: np.ndarray
) -> SparseBinaryMatrix:
    return _build_presence_matrix(
        [doc_terms.values.to_numpy() for doc_terms in batch["terms"]], terms
    )


def _collect_training_data(
    examples: StoredTable, terms: np.ndarray
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    """Collect the presence matrix for ``terms`` and the labels, in an order independent of partitioning."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, column="terms"):
            features = _batch_presence_matrix(batch, terms)
            columns = pa.ListArray.from_arrays(
                features.offsets.astype(np.int32), features.columns.astype(np.int32)
            )
            yield batch.select(["position", "toxic"]).append_column("columns", columns)

    with_sort_key = examples.frame.withColumn("position", xxhash64("terms", "toxic"))
    table = with_sort_key.mapInArrow(
        encode_batches, "position bigint, toxic boolean, columns array<int>"
    ).toArrow()
    table = table.sort_by("position")
    column_lists = table["columns"].combine_chunks()
    offsets = np.append(0, column_lists.value_lengths().to_numpy().cumsum())
    return SparseBinaryMatrix(offsets, column_lists.flatten().to_numpy()), table[
        "toxic"
    ].to_numpy().astype(float)


def _fit(
    terms: np.ndarray,
    features: SparseBinaryMatrix,
    labels: np.ndarray,
    options: TrainingOptions,
) -> FactorizationMachine:
    """Minimize log loss with Adam, using an L1 penalty on the weights and an L2 penalty on the factors."""
    rng = np.random.default_rng(0)
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    params = np.concatenate(
        [
            [prior],
            np.zeros(len(terms)),
            rng.normal(0, 0.01, len(terms) * options.factors),
        ]
    )

    def build_model() -> FactorizationMachine:
        weights, factors = np.split(params[1:], [len(terms)])
        return FactorizationMachine(
            terms,
            float(params[0]),
            weights,
            factors.reshape(len(terms), options.factors),
        )

    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, options.steps + 1 if len(terms) else 0):
        rows = rng.choice(len(labels), min(len(labels), BATCH_ROWS), replace=False)
        minibatch = features[rows]
        dropout = rng.uniform(0, options.max_dropout, len(rows))
        minibatch = minibatch.where(
            rng.random(len(minibatch.columns))
            >= dropout.repeat(np.diff(minibatch.offsets))
        )
        model, (row_indices, columns) = build_model(), minibatch.nonzero()
        scores, factor_sums = model.evaluate(minibatch)
        errors = (scores - labels[rows]) * len(labels) / len(rows)
        row_grads = [errors, *(errors * total for total in factor_sums)]
        term_grads = np.array(
            [np.bincount(columns, grad[row_indices], len(terms)) for grad in row_grads],
            float,
        )
        term_errors = term_grads[0]
        factor_grad = term_grads[1:].T
        weight_grad = term_errors + options.weight_penalty * np.sign(model.weights)
        factor_grad += (options.factor_penalty - term_errors)[:, None] * model.factors
        gradient = np.concatenate([[errors.sum()], weight_grad, factor_grad.ravel()])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= options.learning_rate * (1 - step / options.steps) * direction
    return build_model()


def _find_missing_terms(
    examples: StoredTable, model: FactorizationMachine
) -> np.ndarray:
    """Find out-of-vocabulary terms in pairs whose texts the model mispredicts. A term can pair with itself."""

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, column="terms"):
            scores = model.probabilities(_batch_presence_matrix(batch, model.terms))
            losses = _penalized_loss(
                batch["toxic"].to_numpy(zero_copy_only=False) - scores
            )
            yield batch.select(["terms"]).append_column(
                "blame", pa.array(losses)
            ).filter(pa.array(losses > 0))

    example_losses = examples.frame.mapInArrow(
        compute_losses, "terms array<int>, blame double"
    )
    term_losses = (
        example_losses.select(explode("terms").alias("term"), "blame")
        .groupBy("term")
        .agg(F.sum("blame").alias("blame"))
    )
    terms = np.union1d(
        model.terms,
        _collect_sorted_terms(term_losses.where(2 * col("blame") >= MIN_PAIR_EVIDENCE)),
    )
    is_known = np.isin(terms, model.terms)
    if is_known.all():
        return terms[:0]
    features, labels = _collect_training_data(examples, terms)
    known_features = features.where(is_known[features.columns])
    scores = model.probabilities(
        SparseBinaryMatrix(
            known_features.offsets,
            model.terms.searchsorted(terms)[known_features.columns],
        )
    )
    return terms[_find_interacting_terms(features, labels, scores, is_known)]


def _penalized_loss(errors: np.ndarray) -> np.ndarray:
    """Return log loss plus absolute error minus ``MIN_PAIR_ERROR``, clipped to zero for well-predicted examples.

    Summed over the texts of a pair that passes the test, this is at least half the pair's G statistic
    and at least ``MIN_PAIR_ERROR`` per text. Terms and pairs with a lower total can therefore be pruned.
    """
    abs_errors = np.abs(errors)
    return np.maximum(
        abs_errors - MIN_PAIR_ERROR - np.log(np.maximum(1 - abs_errors, 1e-12)), 0
    )


def _find_interacting_terms(
    features: SparseBinaryMatrix,
    labels: np.ndarray,
    scores: np.ndarray,
    is_known: np.ndarray,
) -> np.ndarray:
    """Return a mask of the unknown terms that belong to a pair with a large, statistically significant prediction bias."""
    losses = _penalized_loss(labels - scores)
    is_selected = np.zeros(len(is_known), bool)
    # One bitmap per term, with one bit per example.
    bitmaps = np.zeros((len(is_known), -(-len(labels) // 64) * 8), np.uint8)
    for row, columns in enumerate(np.split(features.columns, features.offsets[1:-1])):
        bitmaps[columns, row // 8] |= 128 >> row % 8
    bitmaps_u64 = bitmaps.view(np.uint64)
    for term in np.flatnonzero(~is_known):
        rows = np.flatnonzero(np.unpackbits(bitmaps[term]))
        error_rows = rows[losses[rows] > 0]
        row_indices, columns = features[error_rows].nonzero()
        pair_losses = np.bincount(columns, losses[error_rows][row_indices])
        candidates = np.flatnonzero(2 * pair_losses >= MIN_PAIR_EVIDENCE)
        for start in range(0, len(candidates), BATCH_ROWS):
            paired_terms = candidates[start : start + BATCH_ROWS]
            pair_counts = np.bitwise_count(
                bitmaps_u64[paired_terms] & bitmaps_u64[term]
            ).sum(axis=1)
            paired_terms = paired_terms[
                pair_losses[paired_terms] >= MIN_PAIR_ERROR * pair_counts
            ]
            has_pair = bitmaps[paired_terms[:, None], rows // 8] & (128 >> rows % 8) > 0
            if _is_mispredicted(
                has_pair.sum(axis=1), has_pair @ labels[rows], has_pair @ scores[rows]
            ).any():
                is_selected[term] = True
                break
    return is_selected


def _is_mispredicted(
    num_texts: np.ndarray, num_toxic: np.ndarray, expected_toxic: np.ndarray
) -> np.ndarray:
    """Return whether the observed toxic count differs from the expected count significantly (G-test) and by a large margin."""
    cells = (num_toxic, expected_toxic), (
        num_texts - num_toxic,
        num_texts - expected_toxic,
    )
    g_statistic = sum(
        2 * observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-12))
        for observed, expected in cells
    )
    return (g_statistic >= MIN_PAIR_EVIDENCE) & (
        np.abs(num_toxic - expected_toxic) > MIN_PAIR_ERROR * num_texts
    )
