"""Tests for the n-gram Jaccard join, using a brute-force all-pairs comparison as the reference."""

import itertools
import random
import re
from collections import Counter

import pytest

from nearshelf.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm.support import (
    collect_column_by_id,
    make_documents_df,
    with_conflicting_columns,
    words,
)


def make_shingles(text, length=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, 1))
    } - {()}


def find_similar_pairs(shingle_sets, percent=80):
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return {
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    }


def brute_force_groups(texts, length=5, percent=80):
    shingle_sets = [make_shingles(text, length) for text in texts]
    labels = list(range(len(shingle_sets)))
    for a, b in find_similar_pairs(shingle_sets, percent):
        lower, higher = sorted((labels[a], labels[b]))
        labels = [lower if label == higher else label for label in labels]
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def families(seed, count):
    """Generate near-duplicate texts through small random edits, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [words(f"{seed} {size}", size) for size in (8, 20, 40, 80)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text[index : index + rng.randrange(3)] = rng.choices(
                texts[1], k=rng.randrange(3)
            )
        texts.append(text)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_edge_case_texts_match_brute_force(spark):
    base_words = words(0, 14)
    long_words = words(1, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "a b",
        "A\x0b\tB\r\n",
        "a b c",
        "a\x1cb",
        "É",
        "é",
        "a\u00a0b",
    ]
    texts += ["x " * 9, "x " * 5]
    texts += [
        " ".join(text)
        for text in (
            base_words,
            base_words[:12],
            base_words[3:],
            long_words,
            long_words[:125_000],
            long_words[40_000:],
        )
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts), "size", "set_id", "component_id"
    )
    actual = sorted(map(tuple, find_near_duplicate_components(df).collect()))
    assert actual == brute_force_groups(texts)
    assert [row[2] for row in actual[13:]] == [13, 13, 15, 16, 16, 18]


@pytest.mark.parametrize(
    ("length", "percent", "lowered"),
    [(5, 80, {}), (2, 85, {"broadcast_bytes": 0, "task_rows": 150})],
)
def test_components_match_brute_force(spark, limits, length, percent, lowered):
    texts = families(length, 300)
    with limits(**lowered):
        actual = find_near_duplicate_components(
            make_documents_df(spark, texts), length, percent
        ).collect()
    assert sorted(map(tuple, actual)) == brute_force_groups(texts, length, percent)


def test_links_returns_all_similar_pairs_of_distinct_sets_with_overlaps(
    spark, monkeypatch
):
    monkeypatch.setattr("nearshelf.llm.jaccard_join._TILE_SETS", 4)
    texts = list(
        {frozenset(make_shingles(text, 3)): text for text in families(0, 200)}.values()
    )
    shingle_sets = [make_shingles(text, 3) for text in texts]
    join = JaccardJoin.of(make_documents_df(spark, texts), 3, 70)
    doc_id_by_set = {
        set_id: doc_id
        for doc_id, set_id in collect_column_by_id(join.members, "set_id").items()
    }
    actual = [
        (*sorted((doc_id_by_set[a], doc_id_by_set[b])), overlap, union)
        for a, b, overlap, union in join.links().collect()
    ]
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in find_similar_pairs(shingle_sets, 70)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("lowered", [{}, {"broadcast_bytes": 0}])
def test_link_counts_per_document_include_exact_duplicates(spark, limits, lowered):
    texts = families(7, 80)
    texts += [*texts[:1] * 40, *texts[1:4], None, None, "", " "]
    degrees = Counter(
        itertools.chain.from_iterable(
            find_similar_pairs([make_shingles(text) for text in texts])
        )
    )
    with limits(**lowered):
        counts_df = JaccardJoin.of(
            with_conflicting_columns(
                make_documents_df(spark, texts), "n_links", "copies"
            )
        ).link_counts()
        actual = sorted(
            map(
                tuple,
                counts_df.select("doc_id", "size", "component_id", "n_links").collect(),
            )
        )
    assert actual == [(*row, degrees[row[0]]) for row in brute_force_groups(texts)]


def test_connects_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_count_overlaps = JaccardJoin._count_overlaps

    def spy_count_overlaps(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_count_overlaps(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_count_overlaps", spy_count_overlaps)
    base_words = words(0, 120)
    near_duplicates = [
        " ".join([*base_words[: n % 120], f"edit{n}", *base_words[n % 120 + 1 :]])
        for n in range(1500)
    ]
    shared_prefix_texts = [
        " ".join(base_words[:60] + words(n, 30)) for n in range(1, 500)
    ]
    actual = collect_column_by_id(
        find_near_duplicate_components(
            make_documents_df(
                spark, near_duplicates + near_duplicates[:1] * 500 + shared_prefix_texts
            )
        ),
        "component_id",
    )
    assert actual == {doc_id: 0 if doc_id < 2000 else doc_id for doc_id in range(2499)}
    assert sum(pair_counts) < 3 * len(near_duplicates)


def test_keeps_one_document_per_component(spark):
    text_a = " ".join(words(0, 50))
    text_b = " ".join(words(1, 50))
    texts = [text_a, text_a, f"{text_a} more", text_b, text_b, "alone", None, None]
    ids = [3, 3, 5, None, 9, 5, 1, 2]
    df = with_conflicting_columns(make_documents_df(spark, texts, ids), "component_id")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [
        (1, None),
        (2, None),
        (3, text_a),
        (3, text_a),
        (5, "alone"),
        (9, text_b),
    ]
    assert sorted(tuple(row)[:2] for row in deduplicated_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_components(
            make_documents_df(spark, []).coalesce(1)
        ).collect()
        == []
    )
    assert (
        JaccardJoin.of(make_documents_df(spark, []).coalesce(1)).link_counts().collect()
        == []
    )
