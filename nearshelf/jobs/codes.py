"""Jobs that build, update and search an index of product quantization (PQ) codes and their full vectors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nearshelf.defaults import DIM, SEED, TOP_K
from nearshelf.functions.vectors import is_nonzero_vector
from nearshelf.jobs import Results
from nearshelf.jobs.code_store import StoredCodeIndex, write_codes
from nearshelf.jobs.index_store import StoredIndex
from nearshelf.operators.code_search import search_codes
from nearshelf.operators.compression import (
    collect_codebooks,
    pack_codes,
    train_codebooks,
)
from nearshelf.operators.list_index import ListIndex
from nearshelf.operators.vectors import extract_vectors, repartition_small_scan
from nearshelf.sources.keyed import BucketedTable
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.storage import cached_if_small, run_concurrently, write_new
from nearshelf.sources.tables import PRODUCT_UPDATES, PRODUCTS, SAVED_QUERIES


def _write_code_index(
    valid_vectors: DataFrame,
    index_dir: str,
    slices: int,
    seed: int,
    dim: int,
    lists: ListIndex | None = None,
) -> Results:
    versions = SnapshotTable(valid_vectors.sparkSession, index_dir)
    product_count = valid_vectors.where(is_nonzero_vector("vector")).count()
    with (
        cached_if_small(
            repartition_small_scan(valid_vectors).where(is_nonzero_vector("vector")),
            product_count,
        ) as nonzero_vectors,
        versions.next_step(slices=slices, dim=dim, products=product_count) as (
            version_dir,
            metadata,
        ),
    ):
        metadata["build"], vectors = versions.count(), nonzero_vectors.select(
            "row_id", "vector"
        )
        codebooks = train_codebooks(nonzero_vectors, slices, seed=seed, dim=dim)
        codes = pack_codes(nonzero_vectors, collect_codebooks(codebooks, slices, dim))
        if lists is not None:
            metadata["n_probe"] = lists.n_probe
            write_new(
                lists.centroids.table.selectExpr("list_id", "vector AS centroid"),
                f"{version_dir}/centroids",
            )
        return run_concurrently(
            valid_vectors.sparkSession,
            codebooks=lambda: write_new(codebooks, f"{version_dir}/codebooks"),
            codes=lambda: write_codes(codes, version_dir),
            vectors=lambda: BucketedTable.write(
                vectors, f"{version_dir}/vectors", metadata["products"]
            ).rows,
        )


def build_code_index(
    spark: SparkSession,
    products_path: str,
    index_dir: str,
    slices: int = 48,
    seed: int = SEED,
    dim: int = DIM,
) -> Results:
    """Write the codebooks, each product's PQ code (one byte per subvector) and the full vectors as a new version.

    Products with an invalid or zero vector are excluded.
    """
    valid_vectors = extract_vectors(
        PRODUCTS.read(spark, products_path), "embedding", "row_id", dim=dim
    )
    return _write_code_index(valid_vectors, index_dir, slices, seed, dim)


def compress_index_lists(
    spark: SparkSession,
    lists_dir: str,
    index_dir: str,
    slices: int = 48,
    seed: int = SEED,
) -> Results:
    """Compress an IVF index, including its stored changes, into a code index with the same lists and ``n_probe``.

    A search then reads only the codes of the probed lists, rather than all codes or those lists' full vectors.
    """
    stored_index = StoredIndex.open(spark, lists_dir)
    ivf_index = stored_index.load()
    dim = stored_index.notes["settings"]["dim"]
    return _write_code_index(
        ivf_index.members.select("row_id", "list_id", "vector"),
        index_dir,
        slices,
        seed,
        dim,
        ivf_index,
    )


def update_code_index(
    spark: SparkSession, updates_path: str, index_dir: str
) -> Results:
    """Merge a change feed of upserts and deletes into a new version of a code index, without reading the catalog.

    Only the feed's products are encoded and assigned to lists, using the stored codebooks and centroids.
    ``changes`` reports the ``squared_error`` of each new code; rebuild the index if it grows across feeds.
    Updates are written as a new layer on top of the larger layers, which are shared rather than rewritten.
    Feeds may overlap and arrive out of order; a feed with no new updates creates no version.
    """
    changes = StoredCodeIndex.open(spark, index_dir).merge(
        PRODUCT_UPDATES.read(spark, updates_path)
    )
    return StoredCodeIndex.open(spark, index_dir).tables | {"changes": changes}


def compact_code_index(spark: SparkSession, index_dir: str) -> Results:
    """Compact a code index into one layer, so that searches no longer have to filter out superseded codes."""
    StoredCodeIndex.open(spark, index_dir).compact()
    return StoredCodeIndex.open(spark, index_dir).tables


def search_vector_codes(
    spark: SparkSession,
    queries_path: str,
    index_dir: str,
    k: int = TOP_K,
    shortlist: int | None = None,
    out_dir: str | None = None,
    n_probe: int | None = None,
) -> Results:
    """Shortlist candidates for each precomputed query vector by their PQ codes, then rerank them by full vector.

    The shortlist size defaults to 1% of the scanned codes, with a minimum of 100. All codes are scanned
    unless the index has inverted lists, in which case ``n_probe`` lists are. If ``out_dir`` is given, the
    hits are written there; it must not contain previous hits.
    """
    index = StoredCodeIndex.open(spark, index_dir).load()
    index = index if n_probe is None else replace(index, n_probe=n_probe)
    hits = search_codes(SAVED_QUERIES.read(spark, queries_path), index, k, shortlist)
    hits = write_new(hits, f"{out_dir}/hits") if out_dir else hits
    summary = hits.selectExpr(
        "count(*) AS hits", "max(shortlist_rank) AS deepest_shortlist_rank"
    )
    return {"hits": hits, "summary": summary}
