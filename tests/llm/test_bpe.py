"""Tests for transducer-based byte-level BPE, using tiktoken as the reference."""

import hashlib
import itertools
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nearshelf.llm import queries
from nearshelf.llm.bpe import decode_ids, encode_texts, read_ranks, round_trip
from nearshelf.llm.pretokens import PreTokenCache, PreTokenizer, resolve_tokenizer_path
from nearshelf.llm.transducers import BpeTransducer, StreamingDecoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RANKS,
    SPLIT_PATTERN,
    collect_column_by_id,
    make_documents_df,
    stored,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\u00a0'sdmtlrve1é日!🙂", max_size=24)


@cache
def machines(name=queries.RANKS_FILE):
    ranks = read_ranks(resolve_tokenizer_path(name))
    return BpeTransducer(ranks), make_tiktoken_encoding(ranks)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpacked(ids):
    return np.frombuffer(ids, "<i4").tolist()


@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
@settings(max_examples=500, deadline=None)
def test_pretokenizer_matches_split_regex(texts):
    pretokens = PreTokenizer().split(texts)
    flattened = pretokens.distinct.take(pretokens.codes).to_pylist()
    assert [flattened[a:b] for a, b in itertools.pairwise(pretokens.bounds)] == [
        regex.findall(SPLIT_PATTERN, t) for t in texts
    ]


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@given(
    texts=st.lists(
        st.text() | EDGE_CASE_TEXT_STRATEGY | st.text("abeht ", max_size=40),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=200, deadline=None)
def test_token_ids_match_tiktoken(name, texts):
    transducer, reference = machines(name)
    ids = PreTokenizer().split(texts).ids_per_text(transducer.encode)
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("seed", range(8))
def test_random_two_letter_vocabulary_matches_tiktoken_on_all_short_words(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    while len(ranks) < 256 + 14:
        encoding = make_tiktoken_encoding(ranks)
        tokens = encoding.decode_tokens_bytes(
            encoding.encode_ordinary("".join(rng.choices("aab", k=40)))
        )
        index = rng.randrange(len(tokens) - 1)
        ranks[tokens[index] + tokens[index + 1]] = len(ranks)
    transducer = BpeTransducer(ranks, most_moves=50)
    reference = make_tiktoken_encoding(ranks)
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in itertools.product("ab", repeat=length)
    ]
    for batch in itertools.batched([*words, "ab" * 40, "a" * 77], 700):
        encoded = transducer.encode(pa.array(batch)).to_pylist()
        assert list(map(unpacked, encoded)) == list(
            map(reference.encode_ordinary, batch)
        )


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    encoded = BpeTransducer(BYTE_RANKS | {b"abc": 256}).encode(
        pa.array(["ab", "abc", "abca"])
    )
    assert list(map(unpacked, encoded.to_pylist())) == [
        [97, 98],
        [256],
        [97, 98, 99, 97],
    ]


def test_emits_tokens_with_bounded_lookahead():
    transducer, reference = machines()
    word = "".join(random.Random(0).choices(["the", "a", "ing", "aaaa", "tion"], k=600))
    state = 0
    emitted = b""
    for bytes_read, byte in enumerate(word.encode(), 1):
        state, new_ids = transducer.feed(state, bytes([byte]))
        emitted += new_ids
        assert bytes_read - len(reference.decode_bytes(unpacked(emitted))) <= 32
    assert unpacked(emitted + transducer.finish(state)) == reference.encode_ordinary(
        word
    )


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        BpeTransducer({b"a": 0})
    with pytest.raises(ValueError, match="order of their merges"):
        BpeTransducer(BYTE_RANKS | {b"abc": 256, b"ab": 257})


@given(
    st.lists(
        st.sampled_from(
            b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
        ),
        max_size=10,
    )
)
@settings(max_examples=500, deadline=None)
def test_invalid_utf8_replacement_matches_builtin_decoder(data):
    assert StreamingDecoder(BYTE_RANKS).decode(data) == bytes(data).decode(
        errors="replace"
    )


def test_decoder_emits_multibyte_character_on_last_byte():
    decoder = StreamingDecoder(BYTE_RANKS)
    pending = b""
    outputs = []
    for byte in "é🙂".encode():
        pending, text = decoder.feed(pending, [byte])
        outputs.append(text)
    assert outputs == ["", "é", "", "", "", "🙂"]


def test_cache_stays_within_capacity_and_returns_correct_values():
    length_cache = PreTokenCache(len, capacity=8)
    assert [length_cache["x" * n] for n in range(100)] == list(range(100))
    assert len(length_cache) <= 8 and "" in length_cache


def in_two_steps(rows, ranks_path):
    return decode_ids(encode_texts(rows, ranks_path), ranks_path, text="decoded")


@pytest.mark.parametrize("there_and_back", [round_trip, in_two_steps])
def test_edge_case_texts_round_trip(spark, there_and_back):
    _, reference = machines()
    df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "ids"
    ).repartition(2)
    decoded_df = there_and_back(df, RANKS)
    assert decoded_df.columns == [*df.columns, "decoded"]
    actual = decoded_df.select("doc_id", "ids", "decoded").toArrow().sort_by("doc_id")
    assert actual["ids"].to_pylist() == [
        reference.encode_ordinary(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert actual["decoded"].to_pylist() == [text or "" for text in EDGE_CASE_TEXTS]


def test_handles_invalid_token_ids_and_malformed_text(spark):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [64, None, 10**6, 65])],
        "doc_id bigint, ids array<int>",
    )
    assert collect_column_by_id(decode_ids(df.coalesce(1), RANKS), "text") == {
        0: "",
        1: "",
        2: "a\ufffd\ufffdb",
    }
    malformed_df = spark.sql(
        "SELECT CAST(NULL AS bigint) AS doc_id, string(X'61FF') AS text"
    )
    assert collect_column_by_id(
        decode_ids(encode_texts(malformed_df, RANKS), RANKS), "text"
    ) == {None: "a\ufffd"}


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, []).coalesce(1)
    assert (
        round_trip(empty_df, RANKS).collect()
        == in_two_steps(empty_df, RANKS).collect()
        == []
    )


def test_query_returns_sha256_of_ids_and_text(spark, small_dir):
    _, reference = machines()

    def make_expected_row(row):
        ids = reference.encode_ordinary(row["text"])
        hash_inputs = " ".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    actual = queries.bpe_round_trip(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(make_expected_row, stored(small_dir, "documents"))
    )
