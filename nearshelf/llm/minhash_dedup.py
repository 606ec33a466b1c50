"""Near-duplicate detection using MinHash with bottom-k sketches.

Each distinct shingle set is sketched by its k smallest hashes, and an inverted index over those hashes
finds overlapping sets. Full shingle sets are recomputed only for these candidates. They are compared in
tasks of bounded size, prefiltered by the union sketch's estimate and verified by exact Jaccard similarity.

Four optimisations keep frequent hashes and large near-duplicate clusters cheap without losing a match:

- Matching sketches share most of their hashes, including some of their rarest, so only those are indexed.
- In short posting lists, overlaps are counted per pair, and pairs sharing only one or two hashes are pruned.
- Long posting lists are never expanded into pairs. Their sets are grouped under the most representative one.
- Each set is first compared with its most representative candidates, then only with sets in other components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline_outer,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from nearshelf.llm.batches import (
    SMALL_CHUNK_BYTES,
    lengths_to_offsets,
    slice_by_size,
    sanitize_text,
)
from nearshelf.llm.bottom_k import SketchConfig, find_spanning_edges
from nearshelf.llm.relational import (
    join_lookup,
    checkpoint_and_free_shuffle,
    with_group_min_max,
)
from nearshelf.llm.shingles import iter_shingle_hashes
from nearshelf.operators.components import connected_components
from nearshelf.operators.ordering import first_row_per_group
from nearshelf.session import get_task_count
from nearshelf.sources.storage import SizedCheckpoint, checkpoint, checkpoint_with_stats

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
SKETCH_SIZE = 128
FALSE_NEGATIVE_RATE = 1e-6

_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Enough of each sketch is indexed that two matching sets co-occur in this many posting lists.
_MIN_SHARED_POSTING_LISTS = 3
_SHORT_LIST = 32
# Target shingle count for each side of a tile, and the minimum weight of a set towards that target.
_TILE_SHINGLES, _LIGHTEST_SET = 1 << 19, 512


def _map_shingle_sets(
    words: int, fields: str, build_columns: Callable[[list[np.ndarray]], dict]
) -> Column:
    """Shingle each batch of ``text`` into sorted hash arrays and map them to columns with ``build_columns``."""

    @arrow_udf(f"array<struct<{fields}>>")
    def shingle_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch).to_numpy(), SMALL_CHUNK_BYTES
            ):
                rows = pa.record_batch(
                    build_columns(list(iter_shingle_hashes(batch[chunk], words)))
                ).to_struct_array()
                yield pa.ListArray.from_arrays(np.arange(len(rows) + 1), rows)

    return inline_outer(shingle_udf(sanitize_text("text")))


def _compute_sketches(texts: DataFrame, words: int, k: int) -> DataFrame:
    """Compute each document's ``set_id`` (a hash of its full shingle set), set ``size`` and ``sketch``."""

    def build_columns(sets: list[np.ndarray]) -> dict:
        sizes = np.fromiter(map(len, sets), np.int64)
        sketch_hashes = np.concatenate([shingles[:k] for shingles in sets]).view(
            np.int64
        )
        return {
            "set_id": np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(
                np.int64
            ),
            "size": sizes,
            "sketch": pa.ListArray.from_arrays(
                lengths_to_offsets(np.minimum(sizes, k)), sketch_hashes
            ),
        }

    return texts.select(
        *_DOCUMENT_KEY,
        _map_shingle_sets(
            words, "set_id: bigint, size: bigint, sketch: array<bigint>", build_columns
        ),
    )


def _compute_full_shingle_sets(
    texts: DataFrame, sketches: DataFrame, wanted: DataFrame, words: int
) -> DataFrame:
    """Return ``set_id`` and all ``shingles`` for the sets in ``wanted``, recomputed from one document per set."""

    def build_columns(sets: list[np.ndarray]) -> dict:
        return {
            "shingles": pa.array([shingles.tobytes() for shingles in sets], pa.binary())
        }

    source_keys = join_lookup(sketches.drop("sketch"), wanted, ["set_id"], "inner")
    source_texts = join_lookup(texts, source_keys, _DOCUMENT_KEY, "inner")
    return first_row_per_group(
        source_texts.select(
            "set_id", _map_shingle_sets(words, "shingles: binary", build_columns)
        ),
        ["set_id"],
        ["set_id"],
    )


def _build_postings(sketches: DataFrame, sketching: SketchConfig) -> DataFrame:
    """Build the inverted index: one row per set (``holder``) and each of its rarest shared hashes (``value``).

    Sets sort by the number of hashes unique to their sketch, so the first in a posting list is the most
    representative. A set with too many unique hashes cannot match any other and is not indexed.
    """
    sketch_hashes = sketches.selectExpr("set_id", "size", "explode(sketch) AS value")
    # Checkpointing forces a new shuffle of this side, which lets Spark split the skewed partition of a hot key.
    shared_hashes = checkpoint_and_free_shuffle(
        sketch_hashes.groupBy("value")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    set_window = Window.partitionBy("set_id")
    min_overlap = sketching.least_overlap("size")
    return (
        sketch_hashes.join(shared_hashes.hint("shuffle_hash"), "value")
        .withColumn(
            "commonness",
            row_number().over(set_window.orderBy(desc("holders"), "value")),
        )
        .withColumn("n_shared", count("*").over(set_window))
        .where(
            (col("n_shared") >= min_overlap)
            & (col("commonness") > min_overlap - _MIN_SHARED_POSTING_LISTS)
        )
        .selectExpr(
            "value",
            f"(least(size, {sketching.k}) - n_shared AS private, set_id, size) AS holder",
        )
    )


@dataclass(frozen=True)
class _Candidates:
    """Candidate sets to compare. Both tables have columns ``one`` (the more representative set) and ``other``.

    Two sets can match only if they form a row of ``pairs``, or both appear as ``other`` for the same ``one``
    in ``crowds``, which holds the groups built from long posting lists.
    """

    pairs: DataFrame
    crowds: DataFrame

    @classmethod
    def of(cls, postings: DataFrame, sketching: SketchConfig) -> _Candidates:
        # Count posting lists before collecting them, so a hot key shuffles only one partial aggregate per task.
        list_stats = postings.groupBy("value").agg(
            count("*").alias("length"), F.min("holder").alias("one")
        )
        with_representative = join_lookup(
            postings,
            list_stats.where(col("length") > _SHORT_LIST).drop("length"),
            ["value"],
        )
        overlaps = (
            with_representative.where("one IS NULL")
            .groupBy("value")
            .agg(expr("sort_array(collect_list(holder)) AS holders"))
            .selectExpr("holders", "posexplode(holders) AS (place, one)")
            .selectExpr(
                "one", f"explode(slice(holders, place + 2, {_SHORT_LIST})) AS other"
            )
            .where(
                f"100 * least(one.size, other.size) >= {sketching.percent} * greatest(one.size, other.size)"
            )
            .groupBy("one", "other")
            .count()
        )
        pairs = overlaps.where(
            col("count")
            >= least(
                lit(_MIN_SHARED_POSTING_LISTS), sketching.least_overlap("one.size")
            )
        )
        long_list_groups = (
            with_representative.where("one IS NOT NULL")
            .selectExpr("one", "holder AS other")
            .distinct()
        )
        return cls(
            checkpoint_and_free_shuffle(pairs.drop("count")),
            checkpoint_and_free_shuffle(long_list_groups),
        )

    def set_ids(self) -> DataFrame:
        return (
            self.pairs.union(self.crowds)
            .selectExpr("explode(array(one.set_id, other.set_id)) AS set_id")
            .distinct()
        )

    def first_meetings(self) -> DataFrame:
        """Return the first-pass candidate groups, which connect a near-duplicate cluster at linear cost.

        Each set is paired with its most representative candidate and the representatives of its long-list groups.
        """
        star_edges = first_row_per_group(self.pairs, ["other"], ["one"]).union(
            self.crowds.where("one != other")
        )
        return _pairs_to_candidate_groups(star_edges).withColumn(
            "component", col("set_id")
        )

    def remaining_meetings(self, labels: SizedCheckpoint) -> DataFrame:
        """Return the second-pass candidate groups, covering sets that are still in different components.

        In each long-list group, the sets outside its largest component are compared with all members.
        """
        labelled_pairs = _with_component(
            _with_component(self.pairs, labels, "one.set_id", "own"),
            labels,
            "other.set_id",
        )
        pair_groups = _with_component(
            _pairs_to_candidate_groups(labelled_pairs.where("own != component")), labels
        )

        members = self.crowds.selectExpr(
            "(one.set_id, true AS crowd) AS meeting", "other.set_id", "other.size"
        )
        members = _with_component(members, labels)
        disconnected_groups = (
            members.groupBy("meeting", "component")
            .count()
            .groupBy("meeting")
            .agg(
                expr("max((count, component)).component AS largest"),
                expr("count(*) AS components"),
            )
            .where("components > 1")
        )
        probe_flag_expr = (
            "explode(IF(component = largest, array(false), array(false, true))) AS asks"
        )
        long_list_groups = join_lookup(
            members, disconnected_groups, ["meeting"], "inner"
        ).selectExpr(*members.columns, probe_flag_expr)
        return pair_groups.unionByName(long_list_groups)


def _pairs_to_candidate_groups(pairs: DataFrame) -> DataFrame:
    """Convert pairs to candidate groups (``meeting``), each with one probe set (``asks``) and all its candidates."""
    unpivot_expr = "stack(2, one.set_id, one.size, true, other.set_id, other.size, false) AS (set_id, size, asks)"
    return pairs.selectExpr(
        "(one.set_id, false AS crowd) AS meeting", unpivot_expr
    ).distinct()


def _with_component(
    rows: DataFrame,
    labels: SizedCheckpoint,
    set_id: str = "set_id",
    name: str = "component",
) -> DataFrame:
    labelled = join_lookup(rows.withColumn("node", col(set_id)), labels, ["node"])
    return labelled.select(*rows.columns, coalesce("component", "node").alias(name))


def _links(meetings: DataFrame, sets: DataFrame, sketching: SketchConfig) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect each probe set to all matches in its candidate group.

    Each group is split into a grid of tiles based on its shingle count, so a large group spans many tasks.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids, first_indices, inverse_indices = np.unique(
            tile["set_id"].to_numpy(), return_index=True, return_inverse=True
        )
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].take(first_indices).to_pylist()
        ]
        edges = find_spanning_edges(
            shingle_sets,
            tile["component"].to_numpy()[first_indices],
            inverse_indices[tile["asks"].to_numpy()],
            sketching,
        )
        endpoints = ids[np.array(list(edges), np.int64).reshape(-1, 2)]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def count_tiles(filter_clause: str) -> Column:
        return expr(
            f"least(ceil(sum(greatest(size, {_LIGHTEST_SET})) {filter_clause} / {_TILE_SHINGLES}), count(*) {filter_clause})"
        )

    grid_sizes = meetings.groupBy("meeting").agg(
        count_tiles("FILTER (WHERE asks)").alias("height"),
        count_tiles("FILTER (WHERE NOT asks)").alias("width"),
    )
    grid_row = (
        "sequence(pmod(set_id, height) * width, (pmod(set_id, height) + 1) * width - 1)"
    )
    grid_column = "sequence(pmod(set_id, width), height * width - 1, width)"
    return (
        join_lookup(meetings, grid_sizes.where("height * width > 1"), ["meeting"])
        .fillna(1, ["height", "width"])
        .selectExpr(
            "meeting",
            f"explode(IF(asks, {grid_row}, {grid_column})) AS tile",
            "set_id",
            "component",
            "asks",
        )
        .join(sets.hint("merge"), "set_id")
        .repartition(get_task_count(sets.sparkSession), "meeting", "tile")
        .groupBy("meeting", "tile")
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def _compute_components(
    documents: DataFrame, words: int, sketching: SketchConfig
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``size`` and ``component_id`` for each input row."""
    if words < 1:
        raise ValueError(f"words must be at least 1, not {words}")
    texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    document_sketches = checkpoint(_compute_sketches(texts, words, sketching.k))
    distinct_sketches = checkpoint_and_free_shuffle(
        first_row_per_group(
            document_sketches.where("size > 0"), ["set_id"], _DOCUMENT_KEY
        )
    )
    candidates = _Candidates.of(
        checkpoint_and_free_shuffle(_build_postings(distinct_sketches, sketching)),
        sketching,
    )
    sets = checkpoint_and_free_shuffle(
        _compute_full_shingle_sets(
            texts, distinct_sketches, candidates.set_ids(), words
        )
    )

    labels = checkpoint_with_stats(
        connected_components(
            _links(
                checkpoint_and_free_shuffle(candidates.first_meetings()),
                sets,
                sketching,
            )
        )
    )
    remaining = checkpoint_with_stats(candidates.remaining_meetings(labels))
    if remaining.count:
        labels = checkpoint_with_stats(
            connected_components(
                _links(remaining.rows, sets, sketching).union(labels.rows)
            )
        )
    grouped = with_group_min_max(
        _with_component(document_sketches.drop("sketch"), labels),
        ["component"],
        "doc_id",
    )
    return grouped.selectExpr(
        *_DOCUMENT_KEY, "size", "IF(size = 0, doc_id, lowest) AS component_id"
    )


def compute_document_sketches(
    documents: DataFrame, words: int = SHINGLE_WORDS, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the shingle set ``size`` and its ``sketch`` for each input row.

    Shingling is the same as in ``find_minhash_components``, so a text that is null or has no words gets an
    empty sketch. No shuffle is needed. Duplicate rows are preserved and other columns are ignored.
    """
    if words < 1 or sketch_size < 1:
        raise ValueError("words and sketch_size must be at least 1")
    texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    return _compute_sketches(texts, words, sketch_size).drop("set_id")


def find_minhash_components(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    sketch_size: int = SKETCH_SIZE,
    miss_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    A document's shingle set holds the distinct ``words``-word shingles of its full, untruncated text.
    A text with fewer words becomes a single shingle. Words are split on ASCII whitespace and compared
    case-insensitively for A to Z. Two sets match if their Jaccard similarity is at least ``percent`` percent.

    Every match is verified on the full sets of 64-bit shingle hashes. The false negative probability is
    below ``miss_rate`` for a pair exactly at the threshold, far lower for more similar pairs, and zero for
    sets that fit entirely in their sketches.

    A text that is null or has no words matches nothing. Each row is evaluated on its own text, even if
    its ``doc_id`` is duplicated or null; null ids rank last. Other columns are ignored, and empty input
    produces empty output.
    """
    components = _compute_components(
        documents, words, SketchConfig.of(sketch_size, percent, miss_rate)
    )
    return components.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_minhash_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    sketch_size: int = SKETCH_SIZE,
    miss_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return the rows that ``find_minhash_components`` marks as kept, preserving all columns regardless of name.

    Rows with the same id and text are kept or dropped together.
    """
    components = _compute_components(
        documents, words, SketchConfig.of(sketch_size, percent, miss_rate)
    )
    duplicate_keys = (
        components.where("NOT doc_id <=> component_id")
        .select(*_DOCUMENT_KEY)
        .distinct()
    )
    keyed = documents.select(
        struct("*").alias("document"), "doc_id", xxhash64("text").alias("text_hash")
    )
    return join_lookup(keyed, duplicate_keys, _DOCUMENT_KEY, "anti").select(
        "document.*"
    )


def deduplicate_by_cost(
    documents: DataFrame,
    cost: Column | str,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    sketch_size: int = SKETCH_SIZE,
    miss_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Deduplicate like ``drop_minhash_duplicates``, but keep the lowest-``cost`` row of each component.

    ``cost`` can be any deterministic, orderable expression, such as a source rank or a negated quality
    score. Null costs rank last, and ties go to the smaller ``doc_id``. Rows with the same cost, id and
    text are kept or dropped together, and texts with no words are always kept.
    """
    cost = col(cost) if isinstance(cost, str) else cost
    doc_id = col("doc_id")
    # Each component keeps its smallest id, so substitute the sort key for the id.
    sort_key = struct(
        cost.isNull().alias("unrated"),
        cost.alias("cost"),
        doc_id.isNull().alias("unnamed"),
        doc_id,
    )
    keyed = documents.select(
        struct("*").alias("document"),
        sort_key.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        "text",
    )
    components = _compute_components(
        keyed, words, SketchConfig.of(sketch_size, percent, miss_rate)
    )
    duplicate_keys = (
        components.where("NOT doc_id <=> component_id")
        .select(*_DOCUMENT_KEY)
        .distinct()
    )
    return join_lookup(
        keyed.drop("text"), duplicate_keys, _DOCUMENT_KEY, "anti"
    ).select("document.*")
