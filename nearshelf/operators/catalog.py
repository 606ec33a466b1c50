"""Generate, validate, profile and reshape a product catalog."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    expr,
    format_string,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from nearshelf import defaults
from nearshelf.defaults import DIM, MIN_PRICE, SEED
from nearshelf.functions.matrices import from_matrix, standard_normal
from nearshelf.functions.scalars import floor_divide, price_above
from nearshelf.functions.vectors import is_valid_vector
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ordering import add_row_numbers
from nearshelf.sources.storage import checkpoint_with_stats

DETAIL_COLUMNS = ("product_id", "name", "category", "price")

_COMPONENTS_PER_TASK = 16_000_000


def generate_catalog(
    spark: SparkSession,
    count: int = defaults.CATALOG_SIZE,
    dim: int = DIM,
    seed: int = SEED,
) -> DataFrame:
    """Generate a synthetic catalog with uniform categories and prices, and standard normal embeddings.

    Random values are derived from a hash of the seed and row id, so each row is deterministic
    regardless of catalog size, partitioning or task retries.
    """
    if count < 0 or dim < 1:
        raise ValueError("count must not be negative and dim must be at least 1")

    def seeded_hash(field: str) -> Column:
        return xxhash64(lit(seed).cast("bigint"), lit(field), "id")

    @arrow_udf("array<double>")
    def normal_vector(row_seeds: pa.Array) -> pa.Array:
        # Take the first dim outputs of SplitMix64 (Steele, Lea and Flood, 2014), seeded per row.
        steps = np.arange(1, dim + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = row_seeds.to_numpy().view(np.uint64)[:, None] + steps
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
        bits ^= bits >> 31
        return from_matrix(standard_normal(bits >> 32, bits & 0xFFFFFFFF))

    min_price, max_price = defaults.PRICE_RANGE
    n_partitions = max(
        spark.sparkContext.defaultParallelism, count * dim // _COMPONENTS_PER_TASK
    )
    return spark.range(count, numPartitions=n_partitions).select(
        col("id").alias("row_id"),
        format_string(defaults.PRODUCT_ID_FORMAT, "id").alias("product_id"),
        format_string(defaults.PRODUCT_NAME_FORMAT, "id").alias("name"),
        lit(list(defaults.CATEGORIES))[
            pmod(seeded_hash("category"), len(defaults.CATEGORIES))
        ].alias("category"),
        (
            min_price
            + (max_price - min_price)
            * shiftrightunsigned(seeded_hash("price"), 16)
            / 2**48
        ).alias("price"),
        normal_vector(seeded_hash("embedding")).alias("embedding"),
    )


def filter_min_price(df: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Keep the rows priced strictly above ``min_price``."""
    return df.where(price_above(min_price))


def profile_catalog(products: DataFrame, dim: int = DIM) -> DataFrame:
    """Return a one-row summary of product counts, embedding dimension range and logical size in MiB."""
    text_bytes_sql = " + ".join(
        f"coalesce(octet_length({name}), 0)"
        for name in ("product_id", "name", "category")
    )
    return products.select(
        is_valid_vector("embedding", dim).alias("usable"),
        array_size("embedding").alias("dim"),
        expr(f"8L + IF(price IS NULL, 0, 8) + {text_bytes_sql}").alias("detail_bytes"),
    ).selectExpr(
        "count(*) AS products",
        "count_if(usable) AS usable",
        "min(dim) AS min_dim",
        "max(dim) AS max_dim",
        "8 * coalesce(sum(dim), 0) / 1048576 AS vector_mib",
        "(8 * coalesce(sum(dim), 0) + coalesce(sum(detail_bytes), 0)) / 1048576 AS table_mib",
    )


def details_hash() -> Column:
    """Return a null-safe hash of a product's detail columns. NaN values hash as equal."""
    # xxhash64 skips nulls, so include a null flag for each column.
    return xxhash64(*DETAIL_COLUMNS, *map(isnull, DETAIL_COLUMNS))


def embedding_hash(dim: int = DIM) -> Column:
    """Return a hash of a product's embedding that also distinguishes null embeddings and null components."""
    return xxhash64(
        "embedding",
        when(~is_valid_vector("embedding", dim), to_json(struct("embedding"))),
    )


def product_hash(dim: int = DIM) -> Column:
    """Return a hash of all product columns for change detection."""
    return xxhash64("row_id", details_hash(), embedding_hash(dim))


def category_index(products: DataFrame, chunk_size: int = 4096) -> DataFrame:
    """Collect each category's sorted row ids, chunked into ranges of ``chunk_size`` ids to bound array size."""
    return products.groupBy(
        "category", floor_divide("row_id", chunk_size).alias("chunk")
    ).agg(
        F.count("*").alias("products"),
        sort_array(collect_list("row_id")).alias("row_ids"),
    )


@dataclass(frozen=True)
class ServingTables:
    """Tables loaded by an exact-search server at startup. ``position`` is the row index in its vector matrix."""

    vectors: DataFrame
    lookup: DataFrame
    category_index: DataFrame


def serving_tables(products: DataFrame, dim: int = DIM) -> ServingTables:
    """Build the serving tables, numbering searchable products from 0 both globally and per category.

    Only the ids are sorted; the positions are then joined back to the vectors and details.
    """
    searchable = products.where(is_valid_vector("embedding", dim)).select(
        "row_id", "category"
    )
    positions = checkpoint_with_stats(
        add_row_numbers(searchable, [], ["row_id"], "position", start=0)
    )
    indexed_products = lookup_join(products.drop("category"), positions, ["row_id"])
    category_positions = add_row_numbers(
        positions, ["category"], ["position"], "category_position", start=0
    )
    return ServingTables(
        vectors=indexed_products.select("position", "embedding"),
        lookup=indexed_products.select("position", "row_id", *DETAIL_COLUMNS),
        category_index=category_positions.select(
            "category", "category_position", "position"
        ),
    )


def category_folder(category_column: str = "category") -> Column:
    """Return a readable, filesystem-safe and unique folder name for each category.

    Partitioning by the raw category would merge null with the empty string and, on case-insensitive
    file systems, names that differ only in case.
    """
    slug_sql = f"left(regexp_replace(lower({category_column}), '[^a-z0-9]+', '_'), 40)"
    return expr(f"coalesce(concat({slug_sql}, '-', md5({category_column})), 'none')")
