"""Validate and impute product categories using embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearshelf.defaults import DIM, TOP_K
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.operators.clustering import Centroids, assign_nearest_lists
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.similarity_join import top_matches
from nearshelf.operators.vectors import (
    extract_nonzero_vectors,
    extract_vectors,
    mean_unit_vectors,
)


def find_category_outliers(
    products: DataFrame, k: int = TOP_K, dim: int = DIM
) -> DataFrame:
    """Return the ``k`` products per category least similar to its centroid, which may be miscategorised."""
    vectors = extract_nonzero_vectors(
        products.where("category IS NOT NULL"), "category", dim=dim
    )
    # The vectors farthest from a centroid are the nearest neighbours of its negation.
    negated_centroids = mean_unit_vectors(vectors, "category").selectExpr(
        "members", "array(category) AS probes", "transform(vector, x -> -x) AS vector"
    )
    hits = top_matches(
        negated_centroids, vectors, MatchCriteria(k, within="category"), by="category"
    )
    return hits.selectExpr(
        "category", "rank", "row_id", "0 - similarity AS similarity", "members"
    )


def build_labelled_vectors(
    products: DataFrame, hold_out_every: int = 5, dim: int = DIM
) -> DataFrame:
    """Return product vectors with the normalised category as ``label`` and a ``held_out`` test-set flag."""
    labelled_vectors = extract_nonzero_vectors(
        products, expr("nullif(lower(trim(category)), '') AS label"), dim=dim
    )
    return labelled_vectors.withColumn(
        "held_out", expr(f"label IS NOT NULL AND row_id % {hold_out_every} = 0")
    )


def train_category_model(labelled_vectors: DataFrame) -> DataFrame:
    """Train a nearest-centroid classifier by computing the mean unit ``vector`` of each label's training rows."""
    return mean_unit_vectors(
        labelled_vectors.where("label IS NOT NULL AND NOT held_out"), "label"
    )


def predict_categories(
    vectors: DataFrame, model: DataFrame, dim: int = DIM
) -> DataFrame:
    """Replace ``vector`` with the ``predicted`` label, which is null only if the model has no classes."""
    passthrough_columns = vectors.drop("vector").columns
    classes = model.selectExpr(
        "xxhash64(label) AS list_id", "label AS predicted", "vector"
    )
    centroids = Centroids.of(classes, "vector", dim)
    if centroids.count == 0:
        return extract_vectors(
            vectors, "vector", *passthrough_columns, dim=dim
        ).selectExpr(*passthrough_columns, "string(NULL) AS predicted")
    return lookup_join(
        assign_nearest_lists(vectors, centroids), classes.drop("vector"), ["list_id"]
    ).select(*passthrough_columns, "predicted")


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout size, the number of correct predictions and the accuracy."""
    return predictions.where("held_out").selectExpr(
        "count(*) AS held_out",
        "count_if(predicted = label) AS correct",
        "try_divide(count_if(predicted = label), count(*)) AS accuracy",
    )
