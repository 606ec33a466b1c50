"""Jobs that derive tables and models from the catalog's embeddings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearshelf.defaults import DIM, SEED, TOP_K
from nearshelf.jobs import Results
from nearshelf.operators import categories, compression, neighbours
from nearshelf.operators.vectors import (
    extract_nonzero_vectors,
    repartition_small_scan,
    extract_product_vectors,
)
from nearshelf.sources.storage import cached, write_table, write_tables
from nearshelf.sources.tables import PRODUCTS


def similar_products(
    spark: SparkSession,
    products_path: str,
    out_dir: str,
    k: int = TOP_K,
    recall: float = 0.97,
    dim: int = DIM,
) -> Results:
    """Write the ``k`` nearest neighbours of each product."""
    products = PRODUCTS.read(spark, products_path)
    return write_tables(
        out_dir, neighbours=neighbours.similar_products(products, k, recall, dim)
    )


def variant_groups(
    spark: SparkSession,
    products_path: str,
    out_dir: str,
    min_similarity: float = neighbours.MIN_VARIANT_SIMILARITY,
    dim: int = DIM,
) -> Results:
    """Write the variant group of each product."""
    products = PRODUCTS.read(spark, products_path)
    return write_tables(
        out_dir,
        groups=neighbours.find_variant_groups(products, min_similarity, dim=dim),
    )


def quantize_vectors(
    spark: SparkSession, products_path: str, out_dir: str, dim: int = DIM
) -> Results:
    """Write the catalog's vectors quantized to one byte per component."""
    vectors = extract_product_vectors(PRODUCTS.read(spark, products_path), dim=dim)
    return write_tables(out_dir, compact_vectors=compression.quantize(vectors))


def train_vector_codebooks(
    spark: SparkSession,
    products_path: str,
    out_dir: str,
    slices: int = 48,
    seed: int = SEED,
    dim: int = DIM,
) -> Results:
    """Train product quantization codebooks and write them with each product's code (one byte per subvector)."""
    with cached(
        repartition_small_scan(
            extract_nonzero_vectors(PRODUCTS.read(spark, products_path), dim=dim)
        )
    ) as vectors:
        codebooks = compression.train_codebooks(vectors, slices, seed=seed, dim=dim)
        codes = compression.encode(
            vectors, compression.collect_codebooks(codebooks, slices, dim)
        )
        return write_tables(out_dir, codebooks=codebooks, codes=codes)


def reduce_embeddings(
    spark: SparkSession,
    products_path: str,
    out_dir: str,
    dimensions: int = 48,
    dim: int = DIM,
) -> Results:
    """Fit a dimensionality-reducing projection and write it with each product's reduced vector."""
    vectors = extract_nonzero_vectors(PRODUCTS.read(spark, products_path), dim=dim)
    projection = compression.fit_projection(vectors, dimensions, dim)
    return write_tables(
        out_dir, projection=projection, reduced=compression.project(vectors, projection)
    )


def predict_category(
    spark: SparkSession, products_path: str, out_dir: str, dim: int = DIM
) -> Results:
    """Train a category classifier and write the model, each product's prediction and the holdout accuracy."""
    labelled_vectors = categories.build_labelled_vectors(
        PRODUCTS.read(spark, products_path), dim=dim
    )
    model = write_table(
        categories.train_category_model(labelled_vectors), f"{out_dir}/model"
    )
    predictions = write_table(
        categories.predict_categories(labelled_vectors, model, dim),
        f"{out_dir}/predictions",
    )
    summary = write_table(
        categories.compute_holdout_accuracy(predictions), f"{out_dir}/summary"
    )
    return {"model": model, "predictions": predictions, "summary": summary}
