"""Queries for product-to-product similarity and models trained on product embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.jobs import products as jobs
from nearshelf.operators import categories, compression, neighbours
from nearshelf.sources.storage import new_scratch_dir
from nearshelf.sources.tables import PRODUCTS, SAVED_QUERIES


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten similar products for each product."""
    return jobs.similar_products(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )["neighbours"]


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most similar cheaper alternative in the same category, if one exists."""
    return neighbours.cheaper_alternatives(PRODUCTS.load(spark, data_dir))


def variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate products that would be redundant in search results."""
    return neighbours.variant_pairs(PRODUCTS.load(spark, data_dir))


def variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a group of near-duplicate variants."""
    return jobs.variant_groups(spark, PRODUCTS.path(data_dir), new_scratch_dir(spark))[
        "groups"
    ]


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products in each category that are least similar to its centroid."""
    return categories.find_category_outliers(PRODUCTS.load(spark, data_dir))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its embedding and return it with the actual category."""
    return jobs.predict_category(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )["predictions"]


def quantized_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's ten nearest products using stored 8-bit quantized vectors."""
    quantized_vectors = jobs.quantize_vectors(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )["compact_vectors"]
    return compression.quantized_search(
        SAVED_QUERIES.load(spark, data_dir), quantized_vectors
    )


def train_vector_codebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train codebooks and return each product's vector as 48 one-byte codes, with its quantization error."""
    return jobs.train_vector_codebooks(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )["codes"]


def reduce_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's embedding onto the catalog's top 48 principal components."""
    return jobs.reduce_embeddings(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )["reduced"]
