"""Test the toxicity model on held-out documents. The insults and group terms are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg

from linkloom.llm import queries, toxicity
from linkloom.llm.toxicity import FactorizationMachine, TrainingOptions
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_documents(num_docs: int) -> list[tuple[int, str, bool, bool]]:
    """Generate (doc_id, text, has_insult, has_group_term) tuples."""
    rng = random.Random(6)
    flags = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(num_docs)]
    return [
        (
            n,
            generate_text(n, 12)
            + " Blockheads!" * has_insult
            + " gnomes" * has_group_term,
            has_insult,
            has_group_term,
        )
        for n, (has_insult, has_group_term) in enumerate(flags)
    ]


def test_score_includes_all_pairwise_interactions_of_active_terms():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.arange(5), -1.0, rng.normal(size=5), rng.normal(size=(5, 3))
    )
    active_terms = [0, 2, 3]
    logit = (
        -1
        + model.weights[active_terms].sum()
        + sum(a @ b for a, b in combinations(model.factors[active_terms], 2))
    )
    assert model.probabilities(
        np.isin(model.terms, active_terms)[None]
    ) == pytest.approx(1 / (1 + np.exp(-logit)))


@pytest.mark.parametrize("factors, lowest, highest", [(8, 0.98, 1), (0, 0, 0.8)])
def test_latent_factors_learn_interaction_that_linear_model_cannot(
    spark, factors, lowest, highest
):
    labelled_docs = generate_labelled_documents(1200)
    docs_df = make_documents_df(spark, [row[:2] for row in labelled_docs])
    labels_df = create_literal_df(
        spark,
        [
            (n, int(has_insult == has_group_term))
            for n, _, has_insult, has_group_term in labelled_docs[:1000]
        ],
        LABELS_SCHEMA,
    )
    scores = dict(
        to_sorted_rows(
            toxicity.score_toxicity(
                docs_df,
                toxicity.train(docs_df, labels_df, TrainingOptions(factors=factors)),
            )
        )
    )
    assert (
        lowest
        <= np.mean(
            [
                (scores[n] >= 0.5) == (has_insult == has_group_term)
                for n, _, has_insult, has_group_term in labelled_docs[1000:]
            ]
        )
        <= highest
    )


def test_rare_modifier_neutralizes_one_rare_insult_but_not_another(spark):
    toxic_suffixes = (
        [" dolts"] * 24 + [" blockheads"] * 3 + [" nitwits"] * 2 + [" nitwits jokingly"]
    )
    suffixes = [*toxic_suffixes, " blockheads jokingly", " jokingly", " jokingly"]
    suffixes += [""] * (100 - len(suffixes))
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 150) + suffixes[n % 100]) for n in range(4000)]
    )
    labels_df = create_literal_df(
        spark,
        [(n, int(n % 100 < len(toxic_suffixes))) for n in range(3000)],
        LABELS_SCHEMA,
    )
    filtered_df = toxicity.drop_toxic(
        docs_df.where("doc_id >= 3000"), toxicity.train(docs_df, labels_df)
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(n,) for n in range(3000, 4000) if n % 100 >= len(toxic_suffixes)],
    )


def test_learns_every_term_in_large_insult_vocabulary(spark):
    insults = [f"q{n:03x}" for n in range(1200)]
    rows = [
        (n, f"{generate_text(n, 3)} {insults[n % 1200] * (n < 8400)}")
        for n in range(20_000)
    ]
    labels_df = create_literal_df(
        spark, [(n, int(n < 8400)) for n, _ in rows], LABELS_SCHEMA
    )
    model = toxicity.train(make_documents_df(spark, rows), labels_df)
    held_out_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(30_000 + n, 3)} {word}")
            for n, word in enumerate(insults + [""] * 100)
        ],
    )
    assert_same_rows(
        toxicity.drop_toxic(held_out_df, model).select("doc_id"),
        [(n,) for n in range(1200, 1300)],
    )


def test_held_out_false_positive_rate_and_recall_meet_thresholds(spark, medium_tables):
    labels_df = queries.load_table(spark, medium_tables, "labels")
    scored_df = (
        queries.toxicity_scores(spark, medium_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        to_sorted_rows(scored_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rate_by_label[0] <= 0.02 and positive_rate_by_label[1] >= 0.8


def test_learns_rare_insult_despite_many_toxic_near_duplicates(spark):
    rows = [
        (n, generate_text(n, 12) + " blockheads" * (n % 10 == 0)) for n in range(300)
    ]
    rows += [(n, f"{generate_text(5000, 2000)} {n}") for n in range(300, 400)]
    docs_df = make_documents_df(spark, rows)
    labels_df = create_literal_df(
        spark,
        [(n, int(n % 10 == 0 or n >= 300)) for n in range(50, 400)],
        LABELS_SCHEMA,
    )
    filtered_df = toxicity.drop_toxic(docs_df, toxicity.train(docs_df, labels_df))
    assert_same_rows(filtered_df.select("doc_id"), [(n,) for n in range(300) if n % 10])


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_insult(spark):
    labelled_docs = generate_labelled_documents(200)
    labels = [(n, int(has_insult)) for n, _, has_insult, _ in labelled_docs] * 2 + [
        (None, 1),
        (0, None),
        (999, 1),
    ]
    training_df = make_documents_df(
        spark, [row[:2] for row in labelled_docs] + [(None, "x"), (0, None)]
    )
    model = toxicity.train(
        training_df,
        create_literal_df(spark, labels, LABELS_SCHEMA),
        TrainingOptions(max_examples=150),
    )
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (9, generate_text(9, 60_000) + " BLOCKHEADS")]
    )
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
    )
    scores = to_sorted_rows(toxicity.score_toxicity(docs_df, model))
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(5, 0)], False), ([(5, 1), (5, 0)], True)]
)
def test_scores_are_constant_when_a_training_class_is_missing(spark, labels, is_toxic):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = toxicity.train(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA))
    (score,) = {
        score for _, score in to_sorted_rows(toxicity.score_toxicity(docs_df, model))
    }
    assert (score >= 0.5) == is_toxic
