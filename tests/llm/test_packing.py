"""Tests for best-fit bin packing, its lower bounds, and cross-partition exchange rounds."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearshelf.llm import queries
from nearshelf.llm.bins import best_fit_decreasing, bin_count_lower_bound
from nearshelf.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TOKENIZER,
    make_documents_df,
    stored,
    with_conflicting_columns,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER)


def optimal_bin_count(lengths, capacity, bins=()):
    if not lengths:
        return len(bins)
    first, *rest = lengths
    choices = {
        tuple(sorted((*bins[:i], used + first, *bins[i + 1 :])))
        for i, used in enumerate((*bins, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def expected_pieces(doc_id, text):
    ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]
    starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
    for chunk_index, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
        yield doc_id, chunk_index, start, end - start, np.array(
            ids[start:end], "<u4"
        ).tobytes()


def validate_and_count_sequences(placements, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(
    st.integers(1, 24).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=7)
        )
    )
)
@settings(max_examples=500, deadline=None)
def test_lower_bound_never_exceeds_optimum(case):
    capacity, lengths = case
    assert (
        -(-sum(lengths) // capacity)
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([35] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [32] * 3), 100) == 5


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
@settings(deadline=None)
def test_best_fit_assigns_each_item_to_fullest_feasible_bin(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        fullest = max((used for used in expected if used + length <= 20), default=0)
        if fullest:
            expected.remove(fullest)
        expected.append(fullest + length)
    bins, _ = best_fit_decreasing(np.array(lengths), 20)
    assert sorted(np.bincount(bins, lengths)) == sorted(expected)


def test_exchanges_between_uncertified_partitions_reduce_sequence_count(spark):
    rng = random.Random(0)
    rows = [(number, rng.randint(18, 60)) for number in range(1500)]
    chunks_df = spark.createDataFrame(rows, "number bigint, length int")
    baseline = pack_chunks(chunks_df, 100, partition_pieces=60, exchanges=0)
    exchanged = pack_chunks(chunks_df, 100, partition_pieces=60)
    placements = exchanged.placements.collect()
    certificates = exchanged.certificates.collect()

    assert sorted((row.number, row.length) for row in placements) == rows
    assert validate_and_count_sequences(placements, 100) < validate_and_count_sequences(
        baseline.placements.collect(), 100
    )
    assert all(row.n_sequences >= row.lower_bound for row in certificates)
    uncertified_chunk_count = sum(
        row.n_pieces for row in certificates if row.exchange == 0 and not row.certified
    )
    assert (
        0
        < sum(row.n_pieces for row in certificates if row.exchange == 1)
        <= uncertified_chunk_count
        < len(rows)
    )
    repartitioned = pack_chunks(chunks_df.repartition(3), 100, partition_pieces=60)
    assert sorted(repartitioned.placements.collect()) == sorted(placements)


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "piece", "length", "offset"
    ).coalesce(2)
    chunks_df = tokenize_and_chunk(documents_df, TOKENIZER, end_id=2)
    expected = [
        chunk
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for chunk in expected_pieces(doc_id, text)
    ]
    assert sorted(map(tuple, chunks_df.collect())) == expected

    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(
            chunks_df, pack_chunks(chunks_df.drop("ids")).placements
        ).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], 1024]
        )
    ]
    assert sorted(unpacked) == sorted((chunk[0], chunk[4]) for chunk in expected)


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    chunks_df = spark.createDataFrame([(None, 4)] * 5, "doc_id bigint, length bigint")
    placements = pack_chunks(
        with_conflicting_columns(chunks_df, "partition", "offset", "tiebreak"), 8
    ).placements.collect()
    assert len(placements) == 5 and validate_and_count_sequences(placements, 8) == 3
    assert {row.partition for row in placements} == {"extra"}


def test_duplicate_chunks_do_not_cause_partition_skew(spark):
    chunks_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "nvl(doc_id % 60, 0) + 7 AS length"
    )
    packing = pack_chunks(chunks_df, 100, partition_pieces=200)
    placements = Counter(packing.placements.collect())
    assert Counter(row[:2] for row in placements) == Counter(
        map(tuple, chunks_df.collect())
    )
    assert (
        validate_and_count_sequences(placements, 100)
        <= 1.03 * sum(row.length for row in placements) / 100
    )
    assert max(row.n_pieces for row in packing.certificates.collect()) < 300
    assert (
        Counter(
            pack_chunks(
                chunks_df.repartition(3), 100, partition_pieces=200
            ).placements.collect()
        )
        == placements
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_chunks(spark.createDataFrame([(length,)], "length bigint"), 8)


def test_empty_input_returns_empty_manifest(spark):
    assert (
        queries.build_packing_manifest(
            make_documents_df(spark, []).coalesce(1)
        ).collect()
        == []
    )


def test_packed_documents_query_is_complete_and_near_optimal(spark, medium_dir):
    actual = queries.packed_documents(spark, medium_dir).collect()
    rows = stored(medium_dir, "documents")
    expected = [
        chunk for row in rows for chunk in expected_pieces(row["doc_id"], row["text"])
    ]
    assert sorted(tuple(row)[:5] for row in actual) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert validate_and_count_sequences(actual, 1024) <= 1.005 * bin_count_lower_bound(
        np.array([row.length for row in actual]), 1024
    )
