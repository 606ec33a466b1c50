"""Extract a ``vector`` column from raw rows and run batched computations on it.

Checking every component is several times cheaper on an Arrow batch than in a Spark expression.
The catalog scan therefore validates only the embedding length, and rows with a null, NaN or
infinite component are dropped by the task that converts a batch to a matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from nearshelf.defaults import DIM
from nearshelf.functions.matrices import (
    finite_rows,
    from_matrix,
    coalesce_batches,
    to_matrix,
    unit_rows,
)
from nearshelf.functions.vectors import (
    is_nonzero_vector,
    is_valid_vector,
    l2_norm,
    vector_status,
)
from nearshelf.session import MAX_CACHED_ROWS

_FAN_IN = 8


def extract_vectors(
    df: DataFrame,
    column: str,
    *keep_cols: Column | str,
    dim: int = DIM,
    strict: bool = False,
) -> DataFrame:
    """Select ``keep_cols`` and ``vector`` from the rows that have a valid vector.

    Rows with a null, wrong-length or non-finite vector are dropped, or fail the job if ``strict`` is set.
    """
    vector = col(column).cast("array<double>")
    is_valid = is_valid_vector(column, dim)
    if strict:
        error_message = concat(lit(f"unusable {column}: "), vector_status(column, dim))
        return df.select(
            *keep_cols,
            when(is_valid, vector)
            .otherwise(raise_error(error_message))
            .alias("vector"),
        )
    return df.where(is_valid).select(*keep_cols, vector.alias("vector"))


def extract_product_vectors(
    products: DataFrame, *keep_cols: Column | str, dim: int = DIM
) -> DataFrame:
    """Select ``row_id``, ``keep_cols`` and ``vector`` for batch processing, validating only the length."""
    valid_length = products.where(f"array_size(embedding) = {dim}")
    return valid_length.select(
        "row_id", *keep_cols, expr("CAST(embedding AS array<double>) AS vector")
    )


def extract_nonzero_vectors(
    products: DataFrame, *keep_cols: Column | str, dim: int = DIM
) -> DataFrame:
    """Like ``extract_product_vectors``, but drop zero vectors, which are not similar to any vector."""
    return extract_product_vectors(products, *keep_cols, dim=dim).where(
        is_nonzero_vector("vector")
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use all cores.

    A large scan that already uses most cores is returned unchanged. It is not cached, so every pass
    would repeat the shuffle, with each task reading a full core's share of the data.
    """
    spark = df.sparkSession
    num_partitions = df.rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    if num_partitions >= num_cores or (
        2 * num_partitions > num_cores
        and df.count() > MAX_CACHED_ROWS.of(spark) * num_cores
    ):
        return df
    return df.repartition(num_cores, "row_id")


def _iter_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    return (
        (rows, matrix)
        for rows, matrix in map(finite_rows, coalesce_batches(batches))
        if len(matrix)
    )


def add_computed_columns(
    vectors: DataFrame, compute: Callable[..., tuple], output_ddl: str, *input_cols: str
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by calling ``compute`` on each batch's matrix and ``input_cols``.

    The Python worker returns only the new columns; the vectors and all other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(output_ddl)
    field_names = output_schema.names

    # Return one struct per finite row and none for the others. As a generator's input the UDF runs
    # once, whereas Spark would re-evaluate it for every downstream filter on a projected result.
    @arrow_udf(ArrayType(output_schema))
    def compute_batch(vector_array: pa.Array, *input_arrays: pa.Array) -> pa.Array:
        matrix = to_matrix(vector_array)
        is_finite = np.isfinite(matrix).all(axis=1)
        if not is_finite.any():
            return pa.nulls(len(vector_array))
        results = compute(
            matrix if is_finite.all() else matrix[is_finite],
            *(array.filter(is_finite) for array in input_arrays),
        )
        arrays = [
            from_matrix(values) if getattr(values, "ndim", 1) == 2 else pa.array(values)
            for values in results
        ]
        offsets = np.concatenate([[0], is_finite.cumsum()])
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(arrays, field_names)
        )

    return vectors.select("*", inline(compute_batch("vector", *input_cols)))


def unit_vectors(products: DataFrame, dim: int = DIM) -> DataFrame:
    """Return ``row_id``, ``norm`` and the L2-normalized embedding of each searchable product."""
    with_norm = extract_vectors(products, "embedding", "row_id", dim=dim).withColumn(
        "norm", l2_norm("vector")
    )
    return with_norm.selectExpr(
        "row_id",
        "norm",
        "IF(norm > 0, transform(vector, x -> x / norm), vector) AS unit",
    )


def mean_unit_vectors(vectors: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's row count as ``members`` and the mean of its unit vectors as ``vector``.

    Each task pre-aggregates its own rows, so large groups do not skew the shuffle.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, matrix in _iter_matrices(batches):
            unit_matrix = unit_rows(matrix)
            indexed_keys = keys.append_column(
                "row", pa.array(np.arange(len(unit_matrix)))
            )
            groups = indexed_keys.group_by(group_cols, use_threads=False).aggregate(
                [("row", "list")]
            )
            group_indices = [
                indices.values.to_numpy() for indices in groups["row_list"]
            ]
            group_counts = groups.select(group_cols).append_column(
                "members", pa.array(map(len, group_indices))
            )
            totals = from_matrix(
                np.array(
                    [unit_matrix[indices].sum(axis=0) for indices in group_indices]
                )
            )
            yield from group_counts.append_column("total", totals).to_batches()

    return (
        vectors.select(*group_cols, "vector")
        .mapInArrow(
            compute_partial_sums,
            f"{vectors.select(*group_cols).schema.toDDL()}, members bigint, total array<double>",
        )
        .selectExpr(*group_cols, "members", "posexplode(total)")
        .groupBy(*group_cols, "pos")
        .agg(expr("sum(members) AS members"), expr("sum(col) / sum(members) AS mean"))
        .groupBy(*group_cols)
        .agg(
            expr("max(members) AS members"),
            expr("sort_array(collect_list((pos, mean))).mean AS vector"),
        )
    )


def sum_vectors(
    vectors: DataFrame, key: str, scale: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> DataFrame:
    """Return the row count (``members``) and the sum of scaled vectors (``vector``) per ``key``, which must be non-null.

    Suited to keys with millions of distinct values. Each batch is pre-aggregated before the shuffle, so
    a hot key sends one row per batch. After the shuffle, the sorted rows are summed in a streaming pass.
    """
    schema = f"{vectors.select(key).schema.toNullable().toDDL()}, members bigint, vector array<double>"

    def sum_by_key(rows: pa.Table, matrix: np.ndarray) -> pa.RecordBatch:
        encoded_keys = rows[key].combine_chunks().dictionary_encode()
        order = np.argsort(encoded_keys.indices.to_numpy(), kind="stable")
        group_starts = np.searchsorted(
            encoded_keys.indices.to_numpy()[order],
            np.arange(len(encoded_keys.dictionary)),
        )
        counts = np.add.reduceat(rows["members"].to_numpy()[order], group_starts)
        totals = np.add.reduceat(matrix[order], group_starts, dtype=np.float64)
        return pa.record_batch(
            {
                key: encoded_keys.dictionary,
                "members": counts,
                "vector": from_matrix(totals),
            }
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            sum_by_key(rows, scale(matrix)) for rows, matrix in _iter_matrices(batches)
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for rows, matrix in _iter_matrices(batches):
            if pending is not None:
                pending_rows, pending_matrix = finite_rows(pending)
                rows = pa.concat_tables([pending_rows, rows])
                matrix = np.vstack([pending_matrix, matrix])
            sums = sum_by_key(rows, matrix)
            pending = sums[-1:]
            yield sums[:-1]
        if pending is not None:
            yield pending

    partial_sums = vectors.selectExpr(key, "1L AS members", "vector").mapInArrow(
        compute_partial_sums, schema
    )
    return (
        partial_sums.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(merge_partial_sums, schema)
    )


def sum_over_unit_vectors(
    vectors: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Sum ``statistic`` over all batches of unit vectors, or return ``None`` if there are no vectors."""
    return sum_over_tasks(
        vectors.select("vector"),
        lambda batches: sum(statistic(unit_matrix) for _, unit_matrix in batches),
    )


def sum_over_tasks(
    vectors: DataFrame,
    statistic: Callable[[Iterator[tuple[pa.Table, np.ndarray]]], np.ndarray],
) -> np.ndarray | None:
    """Apply ``statistic`` to each task's (other columns, unit vectors) batches and sum the results.

    This is one model training pass. Each task returns one array whose size is fixed by the model.
    The arrays are combined by tree aggregation, so only a few are held in one place at a time.
    """

    def sum_to_batch(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {
                    "shape": [list(total.shape)],
                    "total": from_matrix(total.reshape(1, -1)),
                }
            )

    def iter_batch_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            to_matrix(batch["total"]).sum(axis=0).reshape(batch["shape"][0].as_py())
            for batch in batches
        )

    def compute_statistic(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        yield statistic(
            (rows, unit_rows(matrix)) for rows, matrix in _iter_matrices(batches)
        )

    schema = "shape array<bigint>, total array<double>"
    # Keep one task per partition so that the input per task does not grow with the table.
    num_tasks = vectors.rdd.getNumPartitions()
    partial_sums = vectors.mapInArrow(
        lambda batches: sum_to_batch(compute_statistic(batches)), schema
    )
    while num_tasks > _FAN_IN:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        repartitioned = partial_sums.withColumn(
            "task", spark_partition_id()
        ).repartition(num_tasks, "task")
        partial_sums = repartitioned.mapInArrow(
            lambda batches: sum_to_batch(iter_batch_totals(batches)), schema
        )
    collected = partial_sums.toArrow()
    return (
        sum(iter_batch_totals(collected.combine_chunks().to_batches()))
        if len(collected)
        else None
    )
