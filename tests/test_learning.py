"""Models outperform their baselines on held-out data excluded from training."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, pmod

from linkloom.learning.embeddings import link_embeddings
from linkloom.learning.ratings import RatingPredictor
from linkloom.queries.graphs_sql import SELECT_EDGES, TWO_STEP_RECOMMENDATIONS
from linkloom.sources import schemas
from linkloom.sources.readers import load_table
from linkloom.sources.scratch import create_literal_df


def test_rating_model_beats_baseline_with_small_training_set(spark):
    ids = [f"{i}x" for i in range(19)] + [f"{i}0" for i in range(120)]
    nodes = [
        (asin, None, f"maker{n % 2}", None, 1.0 + n % 2 * 4, None)
        for n, asin in enumerate(ids)
    ]
    predictor = RatingPredictor(
        create_literal_df(spark, nodes, schemas.NODES),
        create_literal_df(spark, [], schemas.EDGES),
    )
    metrics = predictor.evaluate(predictor.predict()).first()
    assert (metrics.held_out, metrics.examples) == (
        120,
        19,
    ) and metrics.model_rmse < 0.1 < 2 <= metrics.baseline_rmse


def test_embeddings_score_held_out_links_above_random_pairs(spark, medium_tables):
    matrix_df = load_table(spark, medium_tables, "weight_matrix")
    is_held_out = (
        pmod(F.hash(least("row_id", "col_id"), greatest("row_id", "col_id")), lit(10))
        == 0
    )
    vectors = {
        asin: np.array(vector)
        for asin, vector in link_embeddings(matrix_df.where(~is_held_out)).collect()
    }
    held_out_links = (
        matrix_df.where(is_held_out).where("row_id != col_id AND val > 0").collect()
    )
    link_scores = np.array(
        [
            vectors[a] @ vectors[b]
            for a, b, _ in held_out_links
            if a in vectors and b in vectors
        ]
    )
    embedding_matrix = np.array([vectors[asin] for asin in sorted(vectors)])
    random_scores = (
        embedding_matrix * np.random.default_rng(0).permutation(embedding_matrix)
    ).sum(axis=1)

    assert np.linalg.norm(embedding_matrix, axis=1) == pytest.approx(1)
    assert (link_scores[:, None] > random_scores).mean() > 0.85
