"""Audit what each of up to five filters removes under every ordering, in a single pass over the filter results.

The documents that survive a subset of filters do not depend on filter order, so every ordering can be
derived from the survivor counts of the 32 subsets. Each document is encoded as a 32-bit mask with one bit
per subset that it survives, and survivors are counted with a positional popcount over the masks.
Carry-save adders count all bit positions at once (Klarqvist, Muła and Lemire, 2021). Only the counts
are shuffled.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from nearshelf.llm.vector_tiles import cumcount_sorted

MAX_FILTERS = 5

_WORD_BITS = 1 << MAX_FILTERS


def survival_bitmask(failures: Sequence[Column]) -> Column:
    """Build a bitmask where bit s is set if the row passes every filter in subset s. Null counts as a pass."""
    subsets = range(1 << len(failures))
    full_mask = lit((1 << len(subsets)) - 1).cast("bigint")
    failure_masks = (
        sum(1 << subset for subset in subsets if not subset >> idx & 1)
        for idx in range(len(failures))
    )
    filter_masks = (
        when(failed, mask).otherwise(full_mask)
        for failed, mask in zip(failures, failure_masks)
    )
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), filter_masks, full_mask)


def positional_popcounts(
    words: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """For each group and bit position, count the group's 32-bit words that have that bit set.

    A carry-save adder reduces three words of a group to a sum and a carry of twice the weight. This
    repeats until each group has one word per weight, so only those few words are unpacked into bits.
    """
    counts = np.zeros((n_groups, _WORD_BITS), np.int64)
    weight = 1
    while len(words):
        order = np.argsort(groups, kind="stable")
        words, groups = words[order], groups[order]
        carry_chunks = [(words[:0], groups[:0])]
        while (input_slots := cumcount_sorted(groups) % 3).any():
            is_first_input = input_slots == 0
            a, b, c = inputs = np.zeros((3, is_first_input.sum()), np.uint32)
            inputs[input_slots, is_first_input.cumsum() - 1] = words
            words = a ^ b ^ c
            carries = (a & b) | (c & (a ^ b))
            groups = groups[is_first_input]
            carry_chunks.append((carries[carries != 0], groups[carries != 0]))
        counts[groups] += weight * (words[:, None] >> np.arange(_WORD_BITS) & 1)
        words, groups = map(np.concatenate, zip(*carry_chunks))
        weight *= 2
    return counts


def count_subset_survivors(
    filter_results: DataFrame,
    filters: Sequence[str],
    part: str = "part",
    labels: Sequence[str] = (),
) -> DataFrame:
    """Count ``survivors`` per ``part`` and filter ``subset``, as an array of the total and one count per label.

    Bit n of ``subset`` represents the n-th filter. See ``audit_filters`` for the arguments.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"from 1 to {MAX_FILTERS} filters can be audited together, not {len(filters)}"
        )
    n_subsets = 1 << len(filters)
    count_cols = [f"tally_{idx}" for idx in range(len(labels) + 1)]

    def count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            bitmasks = batch["word"].to_numpy().astype(np.uint32)
            groups = parts.indices.to_numpy()
            n_groups = len(parts.dictionary)
            group_ids, subset_ids = np.indices((n_groups, n_subsets), np.int32).reshape(
                2, -1
            )
            columns = {"part": parts.dictionary.take(group_ids), "subset": subset_ids}
            for count_col in count_cols:
                selected = batch[count_col].to_numpy(zero_copy_only=False)
                columns[count_col] = positional_popcounts(
                    bitmasks[selected], groups[selected], n_groups
                )[:, :n_subsets].ravel()
            yield pa.record_batch(columns)

    count_conditions = [lit(True), *(col(label).eqNullSafe(True) for label in labels)]
    bitmask_df = filter_results.select(
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        survival_bitmask([col(name) for name in filters]).alias("word"),
        *(
            condition.alias(count_col)
            for condition, count_col in zip(count_conditions, count_cols)
        ),
    )
    partial_counts = bitmask_df.mapInArrow(
        count_survivors,
        ", ".join(
            ["part string, subset int", *(f"{name} bigint" for name in count_cols)]
        ),
    )
    return partial_counts.groupBy("part", "subset").agg(
        array(*map(F.sum, count_cols)).alias("survivors")
    )


def _collect_survivors_by_part(subset_counts: DataFrame) -> DataFrame:
    """Return one row per part, with ``survivors`` indexed by subset and then by count (total, then labels)."""
    return subset_counts.groupBy("part").agg(
        expr("sort_array(collect_list((subset, survivors))).survivors AS survivors")
    )


def _sum_survivor_counts(subset_counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    sums = (F.sum(col("survivors")[count_idx]) for count_idx in range(len(labels) + 1))
    return subset_counts.groupBy("part", "subset").agg(array(*sums).alias("survivors"))


def _enumerate_filter_steps(filters: Sequence[str], separator: str) -> Column:
    """List every step of every ordering, with its filter index (``number``), bit (``own``) and prior subset (``before``)."""
    steps = [
        {
            "filter_order": separator.join(filters[filter_idx] for filter_idx in order),
            "step": position + 1,
            "number": filter_idx,
            "own": 1 << filter_idx,
            "before": sum(1 << prior_idx for prior_idx in order[:position]),
        }
        for order in permutations(range(len(filters)))
        for position, filter_idx in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, number: int, own: int, before: int>>"
    return from_json(lit(json.dumps(steps)), schema)


def _count_removed(
    prior_subset: Column | int, filter_bit: Column | int, count_idx: int = 0
) -> Column:
    """Count the documents that survive ``prior_subset`` but fail the filter identified by ``filter_bit``."""
    return (
        col("survivors")[prior_subset][count_idx]
        - col("survivors")[prior_subset + filter_bit][count_idx]
    )


def _count_removed_across_orders(filter_bit: int, n_filters: int) -> Column:
    def count_orders(prior_subset: int) -> int:
        return factorial(prior_subset.bit_count()) * factorial(
            n_filters - 1 - prior_subset.bit_count()
        )

    prior_subsets = (
        subset for subset in range(1 << n_filters) if not subset & filter_bit
    )
    return reduce(
        operator.add,
        (
            count_orders(subset) * _count_removed(subset, filter_bit)
            for subset in prior_subsets
        ),
    )


def audit_filters(
    filter_results: DataFrame,
    filters: Sequence[str],
    part: str = "part",
    labels: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filter_results`` has one row per document. ``filters`` and ``labels`` name its Boolean columns, which
    are true where the document fails that filter or has that label. ``filter_order`` is the filter names
    joined by ``separator``. Each metric counts documents within the part:

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: fail the step's filter, but were removed by an earlier step;
    - ``unique_fails``: fail the step's filter and no other;
    - ``<label>_lost``: have the label and are removed by the step;
    - ``shapley``: the filter's ``removed`` summed over all orderings, i.e. its Shapley value times the number of orderings.

    A null filter result or label is treated as false, and a null part as the empty string. Duplicate rows
    are counted separately, other columns are ignored, and empty input gives empty output.
    """
    return _build_audit_report(
        _collect_survivors_by_part(
            count_subset_survivors(filter_results, filters, part, labels)
        ),
        filters,
        labels,
        separator,
    )


def audit_survivor_counts(
    survivor_counts: DataFrame,
    filters: Sequence[str],
    labels: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Build the ``audit_filters`` report from stored ``count_subset_survivors`` output.

    The counts must come from the same filters and labels, in the same order. Rows with the same part and
    subset are summed, so a growing corpus only needs its new shard evaluated. Other columns are ignored,
    and empty input gives empty output.
    """
    return _build_audit_report(
        _collect_survivors_by_part(_sum_survivor_counts(survivor_counts, labels)),
        filters,
        labels,
        separator,
    )


def _build_audit_report(
    survivors_by_part: DataFrame,
    filters: Sequence[str],
    labels: Sequence[str],
    separator: str,
) -> DataFrame:
    totals = array(
        *(
            _count_removed_across_orders(1 << idx, len(filters))
            for idx in range(len(filters))
        )
    )
    prior_subset = col("before")
    filter_bit = col("own")
    all_filters = (1 << len(filters)) - 1
    steps = survivors_by_part.withColumn("totals", totals).select(
        "*", inline(_enumerate_filter_steps(filters, separator))
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        col("survivors")[prior_subset + filter_bit][0].alias("kept"),
        _count_removed(prior_subset, filter_bit).alias("removed"),
        (
            _count_removed(0, filter_bit) - _count_removed(prior_subset, filter_bit)
        ).alias("redundant"),
        _count_removed(all_filters - filter_bit, filter_bit).alias("unique_fails"),
        *(
            _count_removed(prior_subset, filter_bit, count_idx).alias(f"{label}_lost")
            for count_idx, label in enumerate(labels, 1)
        ),
        col("totals")[col("number")].alias("shapley"),
    )


def rank_filter_orders_by_cost(
    filter_results: DataFrame,
    costs: Mapping[str, float],
    part: str = "part",
    separator: str = "",
) -> DataFrame:
    """Return the total ``cost`` and its ``rank``, cheapest first, per ``part`` and ``filter_order``.

    Every ordering keeps the same documents, but each filter only evaluates those that reach it. ``costs``
    maps each filter to its per-document cost, in any unit. Ties are broken by ``filter_order``. Nulls,
    duplicate rows, other columns and empty input are handled as in ``audit_filters``.
    """
    if not all(0 <= cost < inf for cost in costs.values()):
        raise ValueError(f"costs must be finite and not negative: {dict(costs)}")
    filters = list(costs)
    unit_costs = lit([float(cost) for cost in costs.values()])
    steps = _collect_survivors_by_part(
        count_subset_survivors(filter_results, filters, part)
    ).select("*", inline(_enumerate_filter_steps(filters, separator)))
    total_cost = F.sum(
        col("survivors")[col("before")][0] * unit_costs[col("number")]
    ).alias("cost")
    cost_window = Window.partitionBy("part").orderBy("cost", "filter_order")
    return (
        steps.groupBy("part", "filter_order")
        .agg(total_cost)
        .withColumn("rank", row_number().over(cost_window))
    )


def count_failure_patterns(
    survivor_counts: DataFrame,
    filters: Sequence[str],
    labels: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Count the documents that fail each combination of filters, per ``part``, including zero counts.

    ``failed`` is the combination's filter names, joined by ``separator``. ``exactly`` counts the documents
    that fail these filters and no other, ``<label>_exactly`` those among them with the label, and
    ``at_least`` those that fail these filters regardless of the others. A filter is redundant if no
    document fails it alone.

    All counts are derived by inclusion-exclusion from ``survivor_counts``, which is handled as in
    ``audit_survivor_counts``.
    """
    subsets = range(1 << len(filters))

    def build_inclusion_exclusion_sql(
        failed_mask: int, passed_mask: int, count_idx: int
    ) -> str:
        terms = (
            f"{'-' if subset.bit_count() % 2 else '+'} survivors[{subset | passed_mask}][{count_idx}]"
            for subset in subsets
            if subset & failed_mask == subset
        )
        return " ".join(terms)

    def build_pattern_struct(failed_mask: int) -> Column:
        name = separator.join(
            filters[n] for n in range(len(filters)) if failed_mask >> n & 1
        )
        passed_mask = subsets[-1] - failed_mask
        metric_args = {"exactly": (passed_mask, 0), "at_least": (0, 0)}
        metric_args |= {
            f"{label}_exactly": (passed_mask, count_idx)
            for count_idx, label in enumerate(labels, 1)
        }
        counts = (
            expr(build_inclusion_exclusion_sql(failed_mask, *args)).alias(column)
            for column, args in metric_args.items()
        )
        return struct(lit(name).alias("failed"), *counts)

    return _collect_survivors_by_part(
        _sum_survivor_counts(survivor_counts, labels)
    ).select("part", inline(array(*map(build_pattern_struct, subsets))))
