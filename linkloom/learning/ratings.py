"""Predict a product's rating with a linear model over the ratings of its neighbours and its maker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sqrt,
    when,
)

from linkloom.functions.numeric import is_finite
from linkloom.learning.training import fit_linear, is_held_out
from linkloom.operators.graph import Graph, symmetrize
from linkloom.operators.skew import lookup_join
from linkloom.sources.scratch import materialize

MIN_STARS = 1.0
MAX_STARS = 5.0

# Mean deviations from the global mean rating, shrunk towards 0 when there is little supporting data.
FEATURES = (
    "near_sum / (near_weight + 0.05)",
    "near_sum / (near_weight + 1)",
    "far_sum / (far_weight + 0.02)",
    "far_sum / (far_weight + 1)",
    "maker_sum / (maker_count + 1)",
    "maker_sum / (maker_count + 10)",
)


class RatingPredictor:
    """Linear rating model trained on the rated products outside the holdout set."""

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self._edges = edges
        rating = avg(when(is_finite(col("rating")), col("rating"))).alias("rating")
        products = (
            nodes.dropna(subset="asin")
            .groupBy("asin")
            .agg(rating, F.min("maker").alias("maker"))
        )
        role = (
            when(isnull("rating"), "unrated")
            .when(is_held_out("asin"), "held_out")
            .otherwise("training")
        )
        training_rating = when(col("role") == "training", col("rating"))
        self._products = materialize(
            products.withColumn("role", role),
            examples=count(training_rating),
            mean=avg(training_rating),
        )
        mean = self._products.metrics["mean"]
        self._mean = (MIN_STARS + MAX_STARS) / 2 if mean is None else mean

    def predict(self) -> DataFrame:
        """Return ``asin``, ``role`` and the ``predicted`` rating for each held-out or unrated product.

        Falls back to the midpoint of the rating scale if the training set is empty.
        """
        features = self._described()
        deviation = fit_linear(
            features.where("role = 'training'"), FEATURES, "deviation"
        ).prediction
        clipped_rating = least(
            greatest(deviation + self._mean, lit(MIN_STARS)), lit(MAX_STARS)
        )
        return features.where("role != 'training'").select(
            "asin", "role", F.round(clipped_rating, 6).alias("predicted")
        )

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the holdout RMSE of the model and of a baseline that predicts the training mean.

        ``held_out`` and ``examples`` are the sizes of the holdout and training sets.
        """
        held_out = self._products.frame.where("role = 'held_out'").join(
            predictions.drop("role"), "asin"
        )
        rmse_cols = [
            sqrt(avg((col("rating") - prediction) ** 2)).alias(f"{name}_rmse")
            for name, prediction in (
                ("model", col("predicted")),
                ("baseline", lit(self._mean)),
            )
        ]
        training_count = (
            lit(self._products.metrics["examples"]).cast("bigint").alias("examples")
        )
        return held_out.agg(count("*").alias("held_out"), *rmse_cols, training_count)

    def _described(self) -> DataFrame:
        """Build each product's features from the training ratings of its maker and its one- and two-hop neighbours.

        Neighbours are weighted by inverse degree. A product's own rating is subtracted from every sum
        (leave-one-out) to avoid target leakage and keep training and prediction features consistent.
        """
        is_training = col("role") == "training"
        products = self._products.frame.select(
            "asin",
            "maker",
            "role",
            when(is_training, col("rating") - self._mean)
            .otherwise(0.0)
            .alias("deviation"),
            is_training.cast("double").alias("known"),
        )
        graph = Graph.of(materialize(symmetrize(self._edges)).frame)
        initial_state = graph.vertices.join(products, "asin", "left").selectExpr(
            "asin",
            "out_degree AS degree",
            "deviation AS near_sum",
            "known AS near_weight",
            "1D AS echo",
        )
        with graph.coded.cached(graph.coded.transition_matrix()) as transitions:
            one_hop = transitions.times(
                graph.codes.encode(initial_state.fillna(0), "asin"),
                ["near_sum", "near_weight", "echo"],
            )
            two_hop_input = one_hop.selectExpr(
                "*", "near_sum AS far_sum", "near_weight AS far_weight"
            )
            neighbour_stats = materialize(
                graph.codes.decode(
                    transitions.times(two_hop_input, ["far_sum", "far_weight"]), "asin"
                )
            ).frame
        maker_stats = (
            products.groupBy("maker")
            .sum("deviation", "known")
            .toDF("maker", "maker_sum", "maker_count")
        )
        leave_one_out_cols = {
            "far_sum": expr("far_sum - deviation * echo / degree"),
            "far_weight": expr("far_weight - known * echo / degree"),
            "maker_sum": expr("maker_sum - deviation"),
            "maker_count": expr("maker_count - known"),
        }
        features = lookup_join(products, maker_stats, "maker", "left").join(
            neighbour_stats, "asin", "left"
        )
        return materialize(features.withColumns(leave_one_out_cols).fillna(0)).frame
