"""Tests for MinHash near-duplicate detection, using a brute-force all-pairs comparison as the reference."""

import random

import numpy as np
import pytest

from nearshelf.llm import bottom_k, minhash_dedup
from nearshelf.llm.bottom_k import (
    SketchConfig,
    find_spanning_edges,
    count_sketch_mismatches,
)
from nearshelf.llm.minhash_dedup import (
    drop_minhash_duplicates,
    deduplicate_by_cost,
    find_minhash_components,
)
from tests.llm.support import make_documents_df, with_conflicting_columns, words
from tests.llm.test_jaccard_join import brute_force_groups, families
from tests.support import collect_sorted_tuples


def to_group_tuples(rows):
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return sorted(tuple(row)[:3] for row in rows)


def mutate_words(tokens, mutation_rate, rng):
    return [
        f"new{rng.random()}" if rng.random() < mutation_rate else word
        for word in tokens
    ]


def make_random_hashes(rng, count):
    return rng.integers(2**64 - 1, size=count, dtype=np.uint64)


def test_mismatch_count_uses_bottom_k_of_union():
    rng = np.random.default_rng(0)
    for n_shared, n_left_only, n_right_only in rng.integers(1, 40, (200, 3)):
        shared_hashes = make_random_hashes(rng, n_shared)
        left, right = (
            np.sort(np.append(shared_hashes, make_random_hashes(rng, count)))
            for count in (n_left_only, n_right_only)
        )
        sketches = [
            np.append(hashes, np.full(32, 2**64 - 1, np.uint64))[:32]
            for hashes in (left, right)
        ]
        expected = len(set(np.union1d(left, right)[:32]) - set(shared_hashes))
        assert count_sketch_mismatches(sketches[0], sketches[1][None]).tolist() == [
            expected
        ]


def test_false_negatives_at_threshold_stay_within_miss_rate():
    rng = np.random.default_rng(1)
    config = SketchConfig.of(32, 80, miss_rate=0.05)
    false_negatives = 0
    for _ in range(1000):
        hashes = make_random_hashes(rng, 1000)
        shingle_sets = [np.sort(hashes), np.sort(hashes[:800])]
        false_negatives += not list(
            find_spanning_edges(shingle_sets, np.arange(2), np.arange(1), config)
        )
    assert 0 < false_negatives <= 50


def test_verifies_only_sketch_candidates_and_drops_false_positives(monkeypatch):
    rng = np.random.default_rng(2)
    original_intersection_sizes = bottom_k._intersection_sizes
    candidate_counts = []
    base_hashes = make_random_hashes(rng, 900)
    shingle_sets = [
        np.sort(
            np.append(base_hashes[:n_shared], make_random_hashes(rng, 900 - n_shared))
        )
        for n_shared in (900, 800, 799, 550, 0)
    ]

    def spy_intersection_sizes(shingles, candidates):
        candidate_counts.append(len(candidates))
        return original_intersection_sizes(shingles, candidates)

    monkeypatch.setattr(bottom_k, "_intersection_sizes", spy_intersection_sizes)
    assert list(
        find_spanning_edges(
            shingle_sets, np.arange(5), np.arange(1), SketchConfig.of(128, 80, 1e-6)
        )
    ) == [(0, 1)]
    assert candidate_counts == [2]


def test_edge_case_texts_match_brute_force(spark):
    base_words = words(0, 11)
    long_words = words(1, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "a",
        "\x0bA\r\n",
        "a b",
        "a\x1cb",
        "É",
        "é",
        "a b",
        "x " * 9,
        "x x",
    ]
    texts += [
        " ".join(text)
        for text in (
            base_words,
            base_words[:9],
            base_words[3:],
            long_words,
            long_words[:125_000],
            long_words[40_000:],
        )
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts),
        "size",
        "set_id",
        "sketch",
        "component_id",
        "kept",
    )
    actual = to_group_tuples(find_minhash_components(df, words=2).collect())
    assert actual == brute_force_groups(texts, 2)
    assert [row[2] for row in actual[11:]] == [11, 11, 13, 13, 15, 16, 16, 18]


def test_matches_brute_force_with_long_posting_lists_split_tiles_and_shuffle_joins(
    spark, limits, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "_SHORT_LIST", 6)
    monkeypatch.setattr(
        minhash_dedup, "_TILE_SHINGLES", 8 * minhash_dedup._LIGHTEST_SET
    )
    rng = random.Random(0)
    long_docs = [words(size, size) for size in (110, 140, 600)]
    while len(long_docs) < 200:
        long_docs.append(mutate_words(rng.choice(long_docs), 0.055, rng))
    texts = families(2, 200) + [" ".join(text) for text in long_docs]
    with limits(broadcast_bytes=0, task_rows=300):
        actual = find_minhash_components(
            make_documents_df(spark, texts), words=2
        ).collect()
    assert to_group_tuples(actual) == brute_force_groups(texts, 2)


def test_candidate_count_is_linear_in_cluster_size(spark, monkeypatch):
    rng = random.Random(1)
    base_words = words(0, 400)
    original_links = minhash_dedup._links
    candidate_counts = []
    texts = [" ".join(mutate_words(base_words, 0.003, rng)) for _ in range(2000)]
    texts += [" ".join(base_words[:60] + words(seed, 100)) for seed in range(1, 1001)]

    def spy_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(minhash_dedup, "_links", spy_links)
    deduplicated_df = find_minhash_components(make_documents_df(spark, texts)).where(
        "kept"
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (0, *range(2000, 3000))
    ]
    assert sum(candidate_counts) < 5 * 2000


def test_dedup_preserves_columns_and_handles_duplicate_rows_consistently(spark):
    text = " ".join(words(0, 60))
    other_text = " ".join(words(1, 60))
    df = make_documents_df(
        spark,
        [text, text, f"{text} more", text, other_text, None, None],
        [1, 1, 2, None, 2, 3, None],
    )
    df = with_conflicting_columns(df, "size", "component_id")
    deduplicated_df = drop_minhash_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, None),
        (1, text),
        (1, text),
        (2, other_text),
        (3, None),
    ]


def test_keeps_lowest_cost_duplicate_and_breaks_ties_by_smallest_id(spark):
    text_a, text_b, text_c = (" ".join(words(seed, 60)) for seed in range(3))
    expected_rows = [
        (3, f"{text_a} more", -1.0),
        (3, f"{text_a} more", -1.0),
        (5, text_b, 0.5),
        (7, text_c, None),
        (9, None, 9.0),
    ]
    dropped_rows = [
        (1, text_a, None),
        (2, text_a, 2.0),
        (None, text_b, 0.5),
        (6, f"{text_b} more", 0.5),
        (8, text_c, None),
    ]
    df = spark.createDataFrame(
        dropped_rows + expected_rows, "doc_id bigint, text string, penalty double"
    ).coalesce(2)
    df = with_conflicting_columns(df, "cost", "component_id")
    deduplicated_df = deduplicate_by_cost(df, "penalty")
    assert (
        deduplicated_df.columns == df.columns
        and collect_sorted_tuples(deduplicated_df, "doc_id", "text", "penalty")
        == expected_rows
    )


def test_handles_empty_input_and_rejects_undersized_sketch(spark):
    assert (
        find_minhash_components(make_documents_df(spark, []).coalesce(1)).collect()
        == []
    )
    with pytest.raises(ValueError, match="cannot keep a miss rate"):
        find_minhash_components(make_documents_df(spark, []), sketch_size=4)
