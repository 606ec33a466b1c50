"""Queries that build, search, evaluate and maintain approximate nearest neighbour (ANN) indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from nearshelf.defaults import TOP_K
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.jobs import codes as code_jobs
from nearshelf.jobs import graph as graph_jobs
from nearshelf.jobs import index as jobs
from nearshelf.jobs import recommend as recommend_jobs
from nearshelf.operators import list_index, tuning, updates
from nearshelf.operators.clustering import Centroids
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.list_index import ListIndex
from nearshelf.operators.search import extract_query_vectors
from nearshelf.sources.storage import new_scratch_dir, write_table
from nearshelf.sources.tables import (
    LIST_CENTROIDS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SAVED_QUERIES,
    SEARCH_REQUESTS,
)


def _build_trained_index(spark: SparkSession, data_dir: str) -> ListIndex:
    return jobs.build_ann_index(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    ).load()


def _build_index_from_centroids(spark: SparkSession, data_dir: str) -> ListIndex:
    return list_index.build_list_index(
        PRODUCTS.load(spark, data_dir),
        Centroids.of(LIST_CENTROIDS.load(spark, data_dir)),
    )


def _get_product_and_centroid_paths(data_dir: str) -> tuple[str, str]:
    return PRODUCTS.path(data_dir), LIST_CENTROIDS.path(data_dir)


def build_ann_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store an IVF index, and return each searchable product's list assignment."""
    stored_index = jobs.build_ann_index(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )
    return stored_index.table("lists").select("row_id", "list_id", "similarity")


def ann_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest products for each saved query."""
    return list_index.ann_top_k(
        SAVED_QUERIES.load(spark, data_dir), _build_trained_index(spark, data_dir)
    )


def indexed_exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's exact top 10 products, pruning index lists that cannot contain a match."""
    output_dir = new_scratch_dir(spark)
    jobs.build_ann_index(spark, PRODUCTS.path(data_dir), f"{output_dir}/index")
    return jobs.search_index_exactly(
        spark, SAVED_QUERIES.path(data_dir), f"{output_dir}/index", output_dir
    )["hits"]


def indexed_radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with similarity of at least 0.6 to a saved query, pruning index lists out of range."""
    output_dir = new_scratch_dir(spark)
    jobs.build_ann_index(spark, PRODUCTS.path(data_dir), f"{output_dir}/index")
    return jobs.search_index_by_radius(
        spark, SAVED_QUERIES.path(data_dir), f"{output_dir}/index", output_dir
    )["hits"]


def indexed_prefiltered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's exact top products under its own minimum price and limit, with list pruning."""
    output_dir = new_scratch_dir(spark)
    jobs.build_ann_index(spark, PRODUCTS.path(data_dir), f"{output_dir}/index")
    return jobs.search_index_prefiltered(
        spark, SAVED_QUERIES.path(data_dir), f"{output_dir}/index", output_dir
    )["hits"]


def recommend_ann(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellable products among each text request's 20 approximate nearest neighbours."""
    output_dir = new_scratch_dir(spark)
    paths = SEARCH_REQUESTS.path(data_dir), PRODUCTS.path(data_dir)
    return recommend_jobs.recommend_ann(
        spark, *paths, f"{output_dir}/index", output_dir
    )["hits"]


def sync_ann_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits from three sync runs on one index directory, updating the catalog before the last run."""
    output_dir = new_scratch_dir(spark)
    products = PRODUCTS.load(spark, data_dir)

    def run_sync(run_no: int) -> DataFrame:
        outputs = jobs.sync_ann_index(
            spark,
            f"{output_dir}/catalog",
            SAVED_QUERIES.path(data_dir),
            f"{output_dir}/index",
        )
        run_cols = lit(run_no).alias("start_no"), lit(
            outputs["summary"].first().rebuilt
        ).alias("rebuilt")
        return outputs["hits"].select(
            *run_cols, "query_id", "rank", "row_id", "product_id", "price", "similarity"
        )

    write_table(products, f"{output_dir}/catalog")
    hits_before_update = run_sync(1).union(run_sync(2))
    merged = updates.merge_changes(
        updates.snapshot_to_changes(products), PRODUCT_UPDATES.load(spark, data_dir)
    )
    write_table(updates.live_products(merged), f"{output_dir}/catalog")
    return hits_before_update.union(run_sync(3))


def ann_filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's 10 approximate nearest products that match its category and price filters."""
    return list_index.ann_filtered_search(
        SAVED_QUERIES.load(spark, data_dir), _build_trained_index(spark, data_dir)
    )


def assign_index_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an index built from the given centroids and return each searchable product's list and its size."""
    lists = jobs.assign_index_lists(
        spark, *_get_product_and_centroid_paths(data_dir), new_scratch_dir(spark)
    ).table("lists")
    list_sizes = lists.groupBy("list_id").agg(count("*").alias("list_size"))
    return lookup_join(
        lists.select("row_id", "list_id", "similarity"), list_sizes, ["list_id"]
    )


def probe_index_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's top 10 products from its four nearest lists."""
    queries = extract_query_vectors(SAVED_QUERIES.load(spark, data_dir))
    hits = list_index.probe_lists(
        queries,
        _build_index_from_centroids(spark, data_dir),
        MatchCriteria(TOP_K),
        n_probe=4,
    )
    return hits.select("query_id", "rank", "row_id", "list_id", "similarity")


def recall_by_probe_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and search cost for each number of probed lists."""
    return tuning.recall_by_probe_count(
        SAVED_QUERIES.load(spark, data_dir),
        _build_index_from_centroids(spark, data_dir),
    )


def tune_ann_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and cost for each index configuration, and flag the cheapest that reaches 95% recall."""
    paths = PRODUCTS.path(data_dir), SAVED_QUERIES.path(data_dir)
    return jobs.tune_ann_index(spark, *paths, new_scratch_dir(spark))["trials"]


def update_index_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog updates to a stored index and count the products added to and removed from each list."""
    index_dir = new_scratch_dir(spark)
    jobs.assign_index_lists(
        spark, *_get_product_and_centroid_paths(data_dir), index_dir
    )
    return jobs.update_index_lists(spark, PRODUCT_UPDATES.path(data_dir), index_dir)[
        "churn"
    ]


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the given centroids with 10 k-means iterations over the catalog."""
    return jobs.refine_centroids(
        spark, *_get_product_and_centroid_paths(data_dir), new_scratch_dir(spark)
    )["centroids"]


def split_oversized_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lists into sublists no larger than the average list and return each searchable product's sublist."""
    lists = jobs.split_oversized_lists(
        spark, *_get_product_and_centroid_paths(data_dir), new_scratch_dir(spark)
    )["lists"]
    return lists.select("row_id", "list_id", "sublist")


def build_graph_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a layered neighbour graph over the catalog, and return its edges."""
    return graph_jobs.build_graph_index(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )["links"]


def _prepare_query_and_graph_paths(
    spark: SparkSession, data_dir: str
) -> tuple[str, str]:
    index_dir = new_scratch_dir(spark)
    graph_jobs.build_graph_index(spark, PRODUCTS.path(data_dir), index_dir)
    return SAVED_QUERIES.path(data_dir), index_dir


def search_graph_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 candidates per saved query from a stored graph index, ranking the top 10 sellable ones."""
    paths = _prepare_query_and_graph_paths(spark, data_dir)
    return graph_jobs.search_graph_index(spark, *paths, new_scratch_dir(spark))[
        "candidates"
    ]


def measure_graph_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure a stored graph index's recall@20 and search cost for each saved query."""
    return graph_jobs.measure_graph_recall(
        spark, *_prepare_query_and_graph_paths(spark, data_dir), new_scratch_dir(spark)
    )["recall"]


def tune_graph_beam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure graph search recall and cost at increasing beam widths, and flag the first that reaches 99% recall."""
    return graph_jobs.tune_graph_beam(
        spark, *_prepare_query_and_graph_paths(spark, data_dir), new_scratch_dir(spark)
    )["trials"]


def audit_graph_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each searchable product's edges in a stored graph index and its hop count from the entry points."""
    _, index_dir = _prepare_query_and_graph_paths(spark, data_dir)
    return graph_jobs.audit_graph_index(spark, index_dir, new_scratch_dir(spark))[
        "nodes"
    ]


def update_graph_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog updates to a stored graph index and report whether each of its products is reachable."""
    _, index_dir = _prepare_query_and_graph_paths(spark, data_dir)
    details = graph_jobs.update_graph_index(
        spark, PRODUCT_UPDATES.path(data_dir), index_dir
    )["lookup"]
    nodes = graph_jobs.audit_graph_index(spark, index_dir, new_scratch_dir(spark))[
        "nodes"
    ]
    joined = nodes.join(details.hint("merge"), "row_id")
    return joined.selectExpr(
        "row_id", "product_id", "price", "hops IS NOT NULL AS in_reach"
    )


def update_code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog updates to a stored code index and return each indexed or updated product's change type."""
    index_dir = new_scratch_dir(spark)
    code_jobs.build_code_index(spark, PRODUCTS.path(data_dir), index_dir)
    outputs = code_jobs.update_code_index(
        spark, PRODUCT_UPDATES.path(data_dir), index_dir
    )
    joined = outputs["codes"].join(outputs["changes"], "row_id", "full")
    return joined.selectExpr("row_id", "change", "octet_length(codes) AS code_bytes")


def search_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's top 10 products among candidates shortlisted by their stored 48-byte codes."""
    index_dir = new_scratch_dir(spark)
    code_jobs.build_code_index(spark, PRODUCTS.path(data_dir), index_dir)
    return code_jobs.search_vector_codes(
        spark, SAVED_QUERIES.path(data_dir), index_dir
    )["hits"]


def search_coded_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's top 10 products among candidates shortlisted by the codes in its nearest lists."""
    output_dir = new_scratch_dir(spark)
    jobs.build_ann_index(spark, PRODUCTS.path(data_dir), f"{output_dir}/lists")
    code_jobs.compress_index_lists(spark, f"{output_dir}/lists", f"{output_dir}/codes")
    return code_jobs.search_vector_codes(
        spark, SAVED_QUERIES.path(data_dir), f"{output_dir}/codes"
    )["hits"]
