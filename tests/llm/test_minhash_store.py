"""Tests for incremental deduplication with stored corpus sketches, using brute force over corpus and batch as the reference."""

import pytest

from nearshelf.llm.minhash_store import CorpusSketches
from tests.llm.support import make_documents_df, with_conflicting_columns, words
from tests.llm.test_jaccard_join import brute_force_groups, families
from tests.support import collect_sorted_tuples


def test_incremental_dedup_matches_full_dedup(spark, tmp_path):
    similar_texts = families(2, 120)
    unrelated_texts = [" ".join(words(seed, 200)) for seed in range(100, 140)]
    long_words = words(0, 100_000)
    corpus_texts = [
        *similar_texts[::2],
        " ".join(long_words),
        None,
        "",
        *unrelated_texts,
    ]
    batch_texts = [
        *similar_texts[1::2],
        " ".join(long_words[:90_000]),
        " ".join(long_words[:60_000]),
        None,
        "",
        "a b",
        "A  b",
    ]
    corpus_df = make_documents_df(
        spark, corpus_texts, range(1000, 1000 + len(corpus_texts))
    ).coalesce(2)
    for parity in (0, 1):
        CorpusSketches.of(corpus_df.where(f"doc_id % 2 = {parity}"), words=2).save(
            f"{tmp_path}/{parity}"
        )
    sketches = CorpusSketches.load(spark, f"{tmp_path}/0", f"{tmp_path}/1")
    batch_df = with_conflicting_columns(
        make_documents_df(spark, batch_texts).coalesce(2), "row", "size", "value"
    )

    novel_df = sketches.novel_documents(batch_df, corpus_df)
    expected_ids = [
        (index - len(corpus_texts),)
        for index, _, component_id in brute_force_groups(corpus_texts + batch_texts, 2)
        if index == component_id >= len(corpus_texts)
    ]
    assert (
        novel_df.columns == batch_df.columns
        and collect_sorted_tuples(novel_df, "doc_id") == expected_ids
        and len(expected_ids) < len(batch_texts) - 2
    )
    assert max(collect_sorted_tuples(sketches.near(batch_df), "doc_id")) == (
        1000 + len(similar_texts[::2]),
    )


def test_handles_duplicate_rows_null_ids_and_empty_corpus_and_rejects_mismatched_configs(
    spark, tmp_path
):
    empty_df = make_documents_df(spark, []).coalesce(1)
    batch_df = make_documents_df(spark, ["a", "a", "a", "b"], [1, 1, None, None])
    novel_df = CorpusSketches.of(empty_df).novel_documents(
        batch_df.coalesce(1), empty_df
    )
    assert collect_sorted_tuples(novel_df, "*") == [(None, "b"), (1, "a"), (1, "a")]
    assert CorpusSketches.of(batch_df).near(empty_df).isEmpty()
    for size in (64, 128):
        CorpusSketches.of(empty_df, sketch_size=size).save(f"{tmp_path}/{size}")
    with pytest.raises(ValueError, match="cannot be compared"):
        CorpusSketches.load(spark, f"{tmp_path}/64", f"{tmp_path}/128")
