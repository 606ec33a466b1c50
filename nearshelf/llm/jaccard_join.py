"""An exact Jaccard self-join of word n-gram sets by vertical partitioning (Rong et al., 2017).

The global n-gram order is split into fragments, and each set into one segment per fragment. The
overlap of two sets is counted per fragment and summed per pair, so no task needs two complete sets.
Candidate pairs are pruned with filters that never drop a true match:

- Identical sets are deduplicated up front.
- A set is pruned if the first fragments alone contain too many n-grams that no other set has.
- Prefix and positional filtering: matching sets must share one of their rarest n-grams, with enough
  n-grams remaining after it in both.

N-grams and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from nearshelf.llm.relational import (
    join_lookup,
    checkpoint_and_free_shuffle,
    with_group_min_max,
    with_salt,
)
from nearshelf.llm.shingles import NUM_FRAGMENTS, SIGNATURE_WORDS, compute_shingle_sets
from nearshelf.operators.components import connected_components
from nearshelf.operators.ordering import first_row_per_group
from nearshelf.sources.storage import checkpoint, checkpoint_with_stats

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80

_DOCUMENT_KEY = ["doc_id", "text_hash"]
# The prefilter scans this multiple of the fraction of n-grams in which matching sets may differ.
_PREFILTER_MARGIN = 1.4
_TILE_SETS = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a self-join. Two sets match if their Jaccard similarity is at least ``percent``.

    ``members`` has one row per document: ``doc_id``, ``text_hash``, ``set_id`` and ``size``. ``sets``
    holds the segments of the candidate sets, and ``prefixes`` holds their rarest shared n-grams.
    """

    members: DataFrame
    sets: DataFrame
    prefixes: DataFrame
    percent: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        words: int = SHINGLE_WORDS,
        percent: int = MIN_JACCARD_PERCENT,
    ) -> JaccardJoin:
        if words < 1 or not 0 < percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")
        texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        members = checkpoint(
            compute_shingle_sets(texts, words, fragments=0).select(
                *_DOCUMENT_KEY, "set_id", "size"
            )
        )
        candidates = join_lookup(
            texts,
            checkpoint_and_free_shuffle(
                _prefilter_candidates(texts, members, words, percent)
            ),
            _DOCUMENT_KEY,
            "inner",
        )
        sets = checkpoint_and_free_shuffle(
            compute_shingle_sets(candidates.select("text"), words).dropDuplicates(
                ["set_id"]
            )
        )
        return cls(
            members,
            sets,
            checkpoint_and_free_shuffle(_prefixes(sets, percent)),
            percent,
        )

    def links(self) -> DataFrame:
        """Return every matching pair of distinct sets, with ids ``a`` < ``b``, ``overlap`` and ``union``.

        A cluster of n near-duplicates produces O(n^2) pairs; ``components`` avoids computing most of them.
        """
        return self._count_overlaps(
            self._pairs_across(self.prefixes.withColumn("component", col("set_id")))
        )

    def components(self) -> DataFrame:
        """Return ``members`` with a ``component_id``, the smallest ``doc_id`` in the row's connected component.

        The sets containing each n-gram are first compared with a single leader, which connects a cluster
        of any size at linear cost. After that, only pairs still in different components need verifying.
        """
        leader_pairs = checkpoint_and_free_shuffle(self._pairs_with_leaders())
        labels = checkpoint(
            connected_components(
                checkpoint_and_free_shuffle(self._count_overlaps(leader_pairs))
            )
        )
        unverified_pairs = self._pairs_across(
            _with_component_labels(self.prefixes, labels)
        ).join(leader_pairs.hint("merge"), ["a", "b"], "anti")
        remaining = checkpoint_with_stats(unverified_pairs)
        if remaining.count:
            labels = connected_components(
                self._count_overlaps(remaining.rows).select("a", "b").union(labels)
            )
        return with_group_min_max(
            _with_component_labels(self.members, labels), ["component"], "doc_id"
        ).selectExpr(
            *self.members.columns, "IF(size = 0, doc_id, lowest) AS component_id"
        )

    def link_counts(self) -> DataFrame:
        """Return ``components`` with ``n_links``, the number of other rows that each row matches.

        Identical sets are counted without generating pairs, while distinct sets cost the same as in
        ``links``. A text with no words has no matches, and duplicate rows are counted separately.
        """
        copy_counts = checkpoint_with_stats(
            self.members.where("size > 0")
            .groupBy("set_id")
            .agg(count("*").alias("copies"))
        )
        directed_edges = self.links().selectExpr(
            "stack(2, a, b, b, a) AS (linked, set_id)"
        )
        match_counts = (
            join_lookup(directed_edges, copy_counts, ["set_id"], "inner")
            .selectExpr("linked AS set_id", "copies")
            .union(copy_counts.rows.selectExpr("set_id", "copies - 1"))
            .groupBy("set_id")
            .agg(F.sum("copies").alias("n_links"))
            .where("n_links > 0")
        )
        return join_lookup(self.components(), match_counts, ["set_id"]).fillna(
            0, "n_links"
        )

    def _may_link(self, left: str, right: str) -> Column:
        """Apply the positional filter: test whether two sets could match if this is their rarest shared n-gram."""
        max_overlap = least(f"{left}.remaining", f"{right}.remaining")
        return (100 + self.percent) * max_overlap >= self.percent * expr(
            f"{left}.size + {right}.size"
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set containing an n-gram with that n-gram's leader, the set with the fewest rarer n-grams."""
        postings = self.prefixes.selectExpr(
            "shingle", "(size - remaining AS rarer, set_id, size, remaining) AS holder"
        )
        with_leaders = with_group_min_max(postings, ["shingle"], "holder").where(
            "holder != lowest"
        )
        return _distinct_pairs(
            with_leaders.where(self._may_link("holder", "lowest")), "holder", "lowest"
        )

    def _pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Return candidate pairs of sets that are in different components and share a prefix n-gram.

        For each n-gram, the sets outside its largest component are joined with all sets containing it,
        in tiles of bounded size.
        """
        shingle_stats = (
            prefixes.groupBy("shingle", "component")
            .agg(
                expr("count(*) AS held"),
                expr("bit_xor(set_id) AS roster"),
                expr("sum(remaining) AS room"),
            )
            .groupBy("shingle")
            .agg(
                expr("max((held, component)).component AS largest"),
                expr(f"ceil((sum(held) - max(held)) / {_TILE_SETS}) AS height"),
                expr(f"ceil(sum(held) / {_TILE_SETS}) AS width"),
                expr("bit_xor(roster) AS roster"),
                expr("sum(room) AS room"),
            )
            .where("height > 0")
        )
        # Among n-grams with identical posting lists, only the rarest can be the first that two sets share.
        rarest_shingles = first_row_per_group(
            shingle_stats, ["roster"], [desc("room")]
        ).drop("roster", "room")
        signatures = self.sets.select("set_id", "signature").hint("shuffle_hash")
        postings = checkpoint(
            join_lookup(prefixes, rarest_shingles, ["shingle"], "inner").join(
                signatures, "set_id"
            )
        )

        posting_struct = "(set_id, component, size, remaining, signature)"
        minority_postings = postings.where("component != largest").selectExpr(
            "shingle",
            "pmod(set_id, height) AS row",
            "explode(sequence(0, width - 1)) AS col",
            f"{posting_struct} AS one",
        )
        all_postings = postings.selectExpr(
            "shingle",
            "explode(sequence(0, height - 1)) AS row",
            "pmod(set_id, width) AS col",
            f"{posting_struct} AS other",
        )
        hamming_distance = " + ".join(
            f"bit_count(one.signature[{n}] ^ other.signature[{n}])"
            for n in range(SIGNATURE_WORDS)
        )
        candidates = (
            minority_postings.join(
                all_postings.hint("merge"), ["shingle", "row", "col"]
            )
            .where(
                (col("one.component") != col("other.component"))
                & self._may_link("one", "other")
            )
            .where(
                f"{100 + self.percent} * ({hamming_distance}) <= {100 - self.percent} * (one.size + other.size)"
            )
        )
        return _distinct_pairs(candidates, "one", "other")

    def _count_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Sum per-fragment overlaps and keep the pairs that match. A set in many pairs is replicated once per salt."""
        salted_pairs = with_salt(pairs, "a", "b")

        def explode_segments(side: str) -> DataFrame:
            salted_sets = join_lookup(
                self.sets,
                salted_pairs.selectExpr(f"{side} AS set_id", "_salt").distinct(),
                ["set_id"],
                "inner",
            )
            explode_expr = f"posexplode(segments) AS (fragment, segment_{side})"
            return salted_sets.selectExpr(
                f"set_id AS {side}", "_salt", f"size AS size_{side}", explode_expr
            ).hint("merge")

        return (
            salted_pairs.join(explode_segments("a"), ["a", "_salt"])
            .join(explode_segments("b"), ["b", "_salt", "fragment"])
            .where("size(segment_a) > 0 AND size(segment_b) > 0")
            .groupBy("a", "b", "size_a", "size_b")
            .agg(expr("sum(size(array_intersect(segment_a, segment_b))) AS overlap"))
            .selectExpr("a", "b", "overlap", "size_a + size_b - overlap AS union")
            .where(100 * col("overlap") >= self.percent * col("union"))
        )


def _prefilter_candidates(
    texts: DataFrame, members: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return one document key per set that could have a match, based on the first fragments of all sets."""
    n_fragments = min(
        math.ceil(NUM_FRAGMENTS * _PREFILTER_MARGIN * (100 - percent) / 100) or 1,
        NUM_FRAGMENTS,
    )
    unshared_counts = (
        compute_shingle_sets(texts.select("text"), words, n_fragments)
        .selectExpr("set_id", "explode(flatten(segments)) AS shingle")
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_holder"))
        .where("set_id = last_holder")
        .groupBy("set_id")
        .agg(count("*").alias("private"))
    )
    return (
        first_row_per_group(members.where("size > 0"), ["set_id"], _DOCUMENT_KEY)
        .join(unshared_counts.hint("merge"), "set_id", "left")
        .where(f"100 * (size - coalesce(private, 0)) >= {percent} * size")
        .select(*_DOCUMENT_KEY)
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's rarest shared n-grams, with ``remaining`` counting the set's n-grams from that one onward."""
    postings = sets.selectExpr(
        "set_id", "size", "explode(flatten(segments)) AS shingle"
    )
    # Checkpointing forces a new shuffle of this side, which lets Spark split the skewed partition of a hot n-gram.
    shared_shingles = checkpoint_and_free_shuffle(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("holders"), "shingle")
    return (
        postings.join(shared_shingles.hint("merge"), "shingle")
        .select(
            "shingle",
            "set_id",
            "size",
            row_number().over(frequency_window).cast("bigint").alias("remaining"),
        )
        .where(f"100 * remaining >= {percent} * size")
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = join_lookup(df, labels.toDF("set_id", "component"), ["set_id"])
    return labelled.withColumn("component", coalesce("component", "set_id"))


def _distinct_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    id_cols = f"{left}.set_id", f"{right}.set_id"
    return df.select(
        least(*id_cols).alias("a"), greatest(*id_cols).alias("b")
    ).distinct()


def find_near_duplicate_components(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    A text that is null or has no words matches nothing. Each row gets a result based on its own full
    text, even if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input gives
    empty output.
    """
    components = JaccardJoin.of(documents, words, percent).components()
    return components.selectExpr("doc_id", "size AS n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each connected component, preserving all columns.

    Texts with no words are always kept. Rows with the same id and text count as one document and are
    kept or dropped together. A null ``doc_id`` sorts after any non-null id.
    """
    duplicates = (
        JaccardJoin.of(documents, words, percent)
        .components()
        .where("NOT doc_id <=> component_id")
    )
    keyed_docs = documents.select(
        struct("*").alias("document"), "doc_id", xxhash64("text").alias("text_hash")
    )
    return join_lookup(
        keyed_docs, duplicates.select(*_DOCUMENT_KEY).distinct(), _DOCUMENT_KEY, "anti"
    ).select("document.*")


def drop_edited_near_duplicates(
    documents: DataFrame,
    originals: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Like ``drop_near_duplicates``, for documents that upstream steps derived from ``originals``.

    Line-level deduplication reduces a near-duplicate to the lines that differ, which no longer match
    anything. A document is therefore also dropped if its original text, looked up by ``doc_id``, is in a
    component with a smaller id that is still present. Original texts of documents that were already
    removed only serve to connect other documents, as do those whose id is null or maps to multiple
    texts. ``originals`` may be empty.
    """

    def tag_version(df: DataFrame, is_current: bool) -> DataFrame:
        return df.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            lit(is_current).alias("current"),
            "text",
        )

    def build_unique_hash_sql(condition: str) -> str:
        hash_expr = f"IF({condition}, text_hash, NULL)"
        return f"IF(min({hash_expr}) = max({hash_expr}), min({hash_expr}), NULL)"

    current_docs = tag_version(documents, True)
    original_docs = tag_version(originals, False)
    keys = checkpoint(current_docs.union(original_docs).drop("text"))
    stale_keys = (
        keys.groupBy(*_DOCUMENT_KEY)
        .agg(bool_or("current").alias("current"))
        .where("NOT current")
        .drop("current")
    )
    edited_keys = checkpoint(
        keys.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr(f"{build_unique_hash_sql('NOT current')} AS text_hash"),
            expr(f"{build_unique_hash_sql('current')} AS edited_hash"),
        )
        .where("text_hash != edited_hash")
    )
    stale_docs = join_lookup(
        original_docs,
        stale_keys.join(edited_keys.hint("merge"), _DOCUMENT_KEY, "left"),
        _DOCUMENT_KEY,
        "inner",
    )
    stale_docs = checkpoint_and_free_shuffle(
        stale_docs.selectExpr("IF(edited_hash IS NULL, NULL, doc_id) AS doc_id", "text")
    )

    components = JaccardJoin.of(
        current_docs.select("doc_id", "text").union(stale_docs), words, percent
    ).components()
    duplicates = (
        components.where("NOT doc_id <=> component_id")
        .select(*_DOCUMENT_KEY)
        .distinct()
    )
    duplicates = join_lookup(duplicates, edited_keys, _DOCUMENT_KEY).selectExpr(
        "doc_id", "coalesce(edited_hash, text_hash) AS text_hash"
    )
    keyed_docs = documents.select(
        struct("*").alias("document"), "doc_id", xxhash64("text").alias("text_hash")
    )
    return join_lookup(keyed_docs, duplicates, _DOCUMENT_KEY, "anti").select(
        "document.*"
    )
