"""Tests for removing duplicate runs of lines, using a brute-force search as the reference."""

import random

import pytest

from nearshelf.llm import queries
from nearshelf.llm.line_dedup import MIN_CHARS, MIN_LINES, remove_repeated_runs
from tests.llm.support import (
    collect_column_by_id,
    make_documents_df,
    has_no_python_udfs,
    stored,
    with_conflicting_columns,
    words,
)


def brute_force_dedup(texts, min_lines=MIN_LINES, min_chars=MIN_CHARS, longest=8):
    """Deduplicate by comparing every run of up to ``longest`` non-blank lines with all earlier runs."""
    seen_runs, cleaned_texts = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines)):
            for end in range(start + 1, min(start + longest, len(non_blank_lines)) + 1):
                indices, run = zip(*non_blank_lines[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen_runs.add(run)
        cleaned_texts[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return cleaned_texts


def test_removes_only_later_occurrences_of_duplicate_runs(spark):
    paragraph = " ".join(words(0, 30))
    texts = [
        "a\nb\nc\nd\ne",
        "x\nb\n\n c\r\nd\ny\n",
        "a\nb\nz",
        "e\ne\ne\ne\ne",
        f"{paragraph}\nfirst",
        f"second\n{paragraph}",
        "a\nb\nc\nd\ne",
        None,
        "",
        "\n\n\n\n",
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts), "lines", "hashes", "removed_lines"
    )
    cleaned_df = remove_repeated_runs(df)
    assert cleaned_df.columns == df.columns and has_no_python_udfs(cleaned_df)
    assert [
        (row.text, row.removed_lines) for row in cleaned_df.orderBy("doc_id").collect()
    ] == [
        (texts[0], []),
        ("x\ny\n", [1, 2, 3, 4]),
        (texts[2], []),
        ("e", [1, 2, 3, 4]),
        (texts[4], []),
        ("second", [1]),
        ("", [0, 1, 2, 3, 4]),
        (None, []),
        ("", []),
        (texts[9], []),
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 100), (3, 100), (5, 12)])
def test_matches_brute_force_on_high_frequency_lines(
    spark, limits, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "dd", " a", "", "longer", "the longest line", *"efghijkl"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    with limits(broadcast_bytes=0):
        cleaned_df = remove_repeated_runs(
            make_documents_df(spark, texts), min_lines, min_chars
        )
    assert collect_column_by_id(cleaned_df, "text") == brute_force_dedup(
        dict(enumerate(texts)), min_lines, min_chars, longest=14
    )


def test_removes_duplicate_half_of_long_document(spark):
    half = "\n".join(words(1, 40_000))
    assert (
        remove_repeated_runs(make_documents_df(spark, [f"{half}\nmiddle\n{half}"]))
        .first()
        .text
        == f"{half}\nmiddle"
    )


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    df = make_documents_df(
        spark, ["a\nb\nc", "a\nb\nc", "x\ny\nz", "x\ny\nz", "own"], [7, 7, 1, None, 1]
    )
    actual = sorted(
        map(tuple, remove_repeated_runs(df).select("text", "doc_id").collect())
    )
    assert actual == [
        ("", 1),
        ("a\nb\nc", 7),
        ("a\nb\nc", 7),
        ("own", 1),
        ("x\ny\nz", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(medium_dir, "documents")}
    cleaned_texts = collect_column_by_id(
        queries.deduplicated_lines(spark, medium_dir), "text"
    )
    assert cleaned_texts == brute_force_dedup(texts) != texts
