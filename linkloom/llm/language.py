"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from linkloom.llm.arrays import rebatch, run_starts
from linkloom.llm.tables import select_texts
from linkloom.llm.words import build_symbol_table, encode_symbols

UNDETERMINED = "und"
LETTERS = r"\p{L}"
MAX_PROFILE_GRAMS = 1_000_000
COUNT_BATCH_BYTES = 1 << 23
SYMBOL_BITS = 21
WORD_BOUNDARY = 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` top n-grams per language, in descending order of frequency."""

    grams: Mapping[str, Sequence[int]]
    size: int


def fit_language_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang``, without truncating texts.

    N-grams are one to three characters long, taken from lowercased letter sequences padded with word
    boundary markers. Ties are broken by length, then by code points. Rows with a null ``lang`` or
    no letters are ignored. Duplicate rows are counted each time.
    """
    labelled = select_texts(
        docs.where(col("lang").isNotNull()), col("lang").cast("string")
    )
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram bigint, count bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked = counts.withColumn("rank", rank).where(col("rank") <= size)
    profiles = ranked.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "gram")))["gram"]
    )
    profile_rows = profiles.take(MAX_PROFILE_GRAMS // size + 1)
    if len(profile_rows) * size > MAX_PROFILE_GRAMS:
        raise ValueError(
            f"The profiles of all languages may hold at most {MAX_PROFILE_GRAMS} n-grams"
        )
    return LanguageProfiles(dict(sorted(profile_rows)), size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    Each text's profile is compared with every language profile by out-of-place distance: an n-gram
    contributes its rank difference, or the profile size if it is missing from the language profile.
    The nearest language is chosen, with ties broken by name. ``score`` is one minus the ratio of
    that distance to the maximum possible distance.

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` is empty.
    Texts are never truncated. Null and duplicate ids are passed through, other columns are ignored,
    and empty input produces empty output.
    """
    identify = partial(_identify_batches, profiles=profiles)
    return select_texts(docs).mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double"
    )


def _extract_ngrams(
    texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-free codes for the 1- to 3-grams at each position (0 if none), and the text start offsets."""
    encoded, text_offsets = encode_symbols(texts, symbol_table)
    is_letter = np.append(encoded != 0, False)
    symbols = np.append(encoded, 0).clip(WORD_BOUNDARY).astype(np.int64)
    bigrams = symbols[:-2] << SYMBOL_BITS | symbols[1:-1]
    trigrams = bigrams << SYMBOL_BITS | symbols[2:]
    first_mask = is_letter[:-2]
    second_mask = is_letter[1:-1]
    return (
        np.stack(
            [
                symbols[:-2] * first_mask,
                bigrams * (first_mask | second_mask),
                trigrams * second_mask,
            ]
        ),
        text_offsets,
    )


def _count_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_ngrams = np.sort(ngrams, axis=None)
    sorted_ngrams = sorted_ngrams[sorted_ngrams.searchsorted(1) :]
    starts = run_starts(sorted_ngrams)
    return sorted_ngrams[starts], np.diff(starts, append=len(sorted_ngrams))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table(LETTERS)
    for batch in rebatch(batches, COUNT_BATCH_BYTES):
        for lang in batch["lang"].unique():
            texts = batch.filter(pc.equal(batch["lang"], lang))
            chunk_counts = [
                _count_ngrams(_extract_ngrams(chunk["text"], symbol_table)[0])
                for chunk in rebatch([texts])
            ]
            ngrams, counts = map(np.concatenate, zip(*chunk_counts))
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(inverse, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_ngrams)),
                    "gram": unique_ngrams,
                    "count": totals,
                }
            )


def _identify_batches(
    batches: Iterator[pa.RecordBatch], profiles: LanguageProfiles
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table(LETTERS)
    languages = sorted(profiles.grams)
    vocabulary = np.unique(np.concatenate([[0], *profiles.grams.values()]))
    # Row 0 is for out-of-vocabulary n-grams. The fill value ensures that missing n-grams get the maximum penalty.
    ranks = np.full((len(vocabulary), len(languages)), 2 * profiles.size, np.int32)
    for column, lang in enumerate(languages):
        ranks[vocabulary.searchsorted(profiles.grams[lang]), column] = np.arange(
            len(profiles.grams[lang])
        )

    def predict_language(ngrams: np.ndarray) -> tuple[str, float]:
        unique_ngrams, counts = _count_ngrams(ngrams)
        text_profile = unique_ngrams[
            np.argsort(-counts, kind="stable")[: profiles.size]
        ]
        if not len(text_profile) or not languages:
            return UNDETERMINED, 0.0
        indices = vocabulary.searchsorted(text_profile, "right") - 1
        rank_diffs = np.abs(
            ranks[indices * (vocabulary[indices] == text_profile)].T
            - np.arange(len(text_profile))
        )
        distances = np.minimum(rank_diffs, profiles.size).sum(axis=1)
        return languages[distances.argmin()], 1 - distances.min() / (
            len(text_profile) * profiles.size
        )

    for batch in rebatch(batches):
        ngrams, text_offsets = _extract_ngrams(batch["text"], symbol_table)
        predictions, scores = zip(
            *(
                predict_language(ngrams[:, start:end])
                for start, end in pairwise(text_offsets)
            )
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
        )
