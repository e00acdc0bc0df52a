"""Test language identification against reference n-gram counts and on held-out documents."""

from collections import Counter

import regex
from pyspark.sql.functions import expr

from linkloom.llm import queries
from linkloom.llm.language import identify_languages, fit_language_profiles
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def build_ngram_profile(text: str | None, profile_size: int) -> dict[str, int]:
    padded_words = (
        f" {word} " for word in regex.findall(r"\p{L}+", (text or "").lower())
    )
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    ranked_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:profile_size])}


def test_predictions_and_scores_match_reference(spark):
    english_text = "This is the text that another row has, and all that comes with it."
    profile_size = 50
    training_rows = [
        (english_text, "en"),
        (english_text, "en twin"),
        *[(generate_text(1, 200), "invented")] * 2,
    ]
    training_rows += [("zzz", None), (None, "mute")]
    profiles = {
        lang: build_ngram_profile(
            " ".join(t for t, label in training_rows if label == lang), profile_size
        )
        for lang in ("en", "invented")
    }
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        doc_profile = build_ngram_profile(text, profile_size)
        distance, lang = min(
            (
                sum(
                    (
                        abs(rank - lang_profile[ngram])
                        if ngram in lang_profile
                        else profile_size
                    )
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, lang_profile in profiles.items()
        )
        expected.append(
            (doc_id, lang, 1 - distance / len(doc_profile) / profile_size)
            if doc_profile
            else (doc_id, "und", 0.0)
        )
    fitted_profiles = fit_language_profiles(
        create_literal_df(
            spark, [(None, *row) for row in training_rows], LABELLED_DOCS_SCHEMA
        ),
        profile_size,
    )
    assert_same_rows(
        identify_languages(make_documents_df(spark, EDGE_CASE_ROWS), fitted_profiles),
        expected,
    )


def test_held_out_accuracy_meets_threshold(spark, medium_tables):
    labelled_df = queries.load_table(spark, medium_tables, "documents")
    predictions_df = (
        queries.predicted_languages(spark, medium_tables)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    assert predictions_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] >= 0.97


def test_empty_tables(spark):
    empty_profiles = fit_language_profiles(
        create_literal_df(spark, [], LABELLED_DOCS_SCHEMA)
    )
    assert_same_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_profiles),
        [(1, "und", 0.0)],
    )
    assert identify_languages(make_documents_df(spark, []), empty_profiles).isEmpty()
