"""Model a changing catalog as daily releases that share their unchanged rows.

The snapshot and the updates are converted to change records, each holding a product's state ``as_of``
a day or marking it as no longer ``listed``. A release consists of each product's latest change up to
its day, so storing all releases costs one catalog plus its changes. Days are counted from the Unix
epoch, and the sentinel ``SNAPSHOT_DAY`` sorts before all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    when,
    xxhash64,
)

from nearshelf.defaults import DIM
from nearshelf.functions.vectors import is_valid_vector
from nearshelf.operators.catalog import DETAIL_COLUMNS, details_hash, product_hash
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ordering import first_row_per_group
from nearshelf.operators.updates import IS_KNOWN_OP
from nearshelf.sources.manifest import checksum
from nearshelf.sources.storage import SizedCheckpoint, checkpoint_with_stats

SNAPSHOT_DAY = -(2**31)

_CHANGE_DAY_SQL = "unix_date(date(changed_at))"


def _to_change_records(df: DataFrame, is_listed: Column) -> DataFrame:
    content_cols = (
        when(col("listed"), col(name)).alias(name)
        for name in (*DETAIL_COLUMNS, "embedding")
    )
    changes = df.withColumn("listed", is_listed).select(
        "row_id", "as_of", "listed", *content_cols
    )
    # The hashes allow releases to be compared without reading the embeddings.
    return changes.withColumns(
        {"details_hash": details_hash(), "embedding_hash": xxhash64("embedding")}
    )


def build_catalog_changes(
    products: DataFrame, updates: DataFrame, dim: int = DIM
) -> DataFrame:
    """Build change records from the snapshot's searchable products and each product's last update per day.

    An update that leaves a product without a valid vector is treated as a delete.
    """
    has_valid_vector = is_valid_vector("embedding", dim)
    snapshot = products.where(has_valid_vector).withColumn("as_of", lit(SNAPSHOT_DAY))
    dated_updates = updates.where(IS_KNOWN_OP).withColumn(
        "as_of", expr(_CHANGE_DAY_SQL)
    )
    latest_updates = first_row_per_group(
        dated_updates, ["row_id", "as_of"], [desc("changed_at"), desc("update_id")]
    )
    return _to_change_records(snapshot, lit(True)).union(
        _to_change_records(latest_updates, has_valid_vector & (col("op") == "upsert"))
    )


def compute_daily_checksums(updates: DataFrame, dim: int = DIM) -> dict[int, int]:
    """Map each day with updates, in ascending order, to a checksum of its deduplicated updates."""
    content_hash = xxhash64("update_id", "op", "changed_at", product_hash(dim)).alias(
        "content"
    )
    distinct_hashes = (
        updates.where(IS_KNOWN_OP)
        .select(expr(_CHANGE_DAY_SQL).alias("day"), content_hash)
        .distinct()
    )
    return {
        day: int(total)
        for day, total in sorted(
            distinct_hashes.groupBy("day").agg(checksum(col("content"))).collect()
        )
    }


def get_latest_change_days(changes: DataFrame, first_day: int) -> SizedCheckpoint:
    """Return the ``latest`` change day of each product that changed after ``first_day``."""
    return checkpoint_with_stats(
        changes.where(col("as_of") > first_day)
        .groupBy("row_id")
        .agg(F.max("as_of").alias("latest"))
    )


def get_latest_changes(changes: DataFrame, latest_days: SizedCheckpoint) -> DataFrame:
    """Return each product's latest change. Avoids a shuffle unless ``latest_days`` is too large to broadcast."""
    return (
        lookup_join(changes, latest_days, ["row_id"], "left")
        .where("latest IS NULL OR as_of = latest")
        .drop("latest")
    )


def squash_changes(changes: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Compact the changes in an inclusive day range, dropping superseded ones and dating the rest ``last_day``."""
    changes_in_range = changes.where(col("as_of").between(first_day, last_day))
    earliest_day = changes_in_range.select(
        coalesce(F.min("as_of"), lit(first_day))
    ).first()[0]
    latest_changes = get_latest_changes(
        changes_in_range, get_latest_change_days(changes_in_range, earliest_day)
    ).withColumn("as_of", lit(last_day))
    return (
        latest_changes.where("listed") if first_day == SNAPSHOT_DAY else latest_changes
    )


def build_release_days(spark: SparkSession, days: Sequence[int]) -> DataFrame:
    """Map each ``release_no`` to its epoch day (``as_of``) and its date (``day``, null for the snapshot)."""
    releases = spark.sql(
        f"SELECT posexplode(array({', '.join(map(str, days))})) AS (release_no, as_of)"
    )
    return releases.withColumn(
        "day", expr("IF(release_no > 0, date_from_unix_date(as_of), NULL)")
    )


def build_product_versions(changes: DataFrame, release_days: DataFrame) -> DataFrame:
    """Return every listed version of each product with its range of releases, from ``since`` to ``until``.

    ``until`` is exclusive, and null for the current version. A version is ``added`` if the product is
    absent from the previous release, and otherwise may be ``reembedded`` or ``edited``. It is
    ``removed`` if the product is absent from release ``until``.
    """
    projected = changes.select(
        "row_id",
        "product_id",
        "category",
        "as_of",
        "listed",
        "details_hash",
        "embedding_hash",
    )
    with_release_no = projected.join(
        broadcast(release_days.selectExpr("as_of", "release_no AS since")), "as_of"
    )
    with_latest_day = lookup_join(
        with_release_no,
        get_latest_change_days(projected, SNAPSHOT_DAY),
        ["row_id"],
        "left",
    )

    # A product has at most one version per day, so its window partition fits in a task however often it changes.
    columns = ("row_id", "product_id", "category", "since")
    product_window = Window.partitionBy("row_id").orderBy("since")
    was_listed = lag("listed", 1, False).over(product_window)
    changed = with_latest_day.where("latest IS NOT NULL").select(
        *columns,
        lead("since").over(product_window).alias("until"),
        (~was_listed).alias("added"),
        (~lead("listed", 1, True).over(product_window)).alias("removed"),
        (
            was_listed
            & (lag("embedding_hash").over(product_window) != col("embedding_hash"))
        ).alias("reembedded"),
        (
            was_listed
            & (lag("details_hash").over(product_window) != col("details_hash"))
        ).alias("edited"),
        "listed",
    )
    unchanged = with_latest_day.where("latest IS NULL").selectExpr(
        *columns, "int(NULL)", "true", *["false"] * 3
    )
    return changed.where("listed").drop("listed").union(unchanged)


def _release_window() -> WindowSpec:
    """Return a single-partition window over releases, which stays small as there is at most one per day."""
    return Window.partitionBy(lit(0)).orderBy("release_no")


def describe_releases(versions: DataFrame, release_days: DataFrame) -> DataFrame:
    """Summarize each release: its size, category count and changes since the previous release."""
    version_starts = versions.selectExpr(
        "since AS release_no",
        "category",
        "1 AS growth",
        "added",
        "false AS removed",
        "reembedded",
        "edited",
    )
    version_ends = versions.where("until IS NOT NULL").selectExpr(
        "until", "category", "-1", "false", "removed", *["false"] * 2
    )
    change_types = ("added", "removed", "reembedded", "edited")
    category_size = F.sum("growth").over(
        Window.partitionBy("category").orderBy("release_no")
    )
    deltas = (
        version_starts.union(version_ends)
        .groupBy("category", "release_no")
        .agg(
            F.sum("growth").alias("growth"),
            *(count_if(change_type).alias(change_type) for change_type in change_types),
        )
        .withColumn(
            "new_categories",
            (category_size > 0).cast("int")
            - (category_size > col("growth")).cast("int"),
        )
        .groupBy("release_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("growth", "new_categories", *change_types)
            )
        )
    )
    cumulative_window = _release_window()
    running_totals = F.sum("growth").over(cumulative_window).alias("size"), F.sum(
        "new_categories"
    ).over(cumulative_window).alias("categories")
    return (
        release_days.join(deltas, "release_no", "left")
        .fillna(0)
        .select("release_no", "day", *running_totals, *change_types)
    )


def find_at_risk_versions(versions: DataFrame) -> DataFrame:
    """Return all versions of products that were ever removed. The rest are in the latest release, which never expires."""
    removed_ids = versions.where("removed").select("row_id").distinct()
    return lookup_join(
        versions.select("row_id", "product_id", "since", "until"),
        removed_ids,
        ["row_id"],
    )


def lost_products(
    at_risk_versions: DataFrame, retained_releases: Sequence[int]
) -> DataFrame:
    """Return products absent from all ``retained_releases``, with one row per ``release_no`` that contained them."""
    is_retained = expr(
        f"exists(array({', '.join(map(str, retained_releases))}), n -> since <= n AND (until IS NULL OR n < until))"
    )
    lost_versions = at_risk_versions.withColumn(
        "held", bool_or(is_retained).over(Window.partitionBy("row_id"))
    ).where("NOT held")
    return lost_versions.selectExpr(
        "explode(sequence(since, until - 1)) AS release_no", "row_id", "product_id"
    )
