"""Map-side token counting with a two-tier pre-token lookup.

The first tier is a compact hash table from the corpus's frequent pre-tokens to their token counts,
broadcast to all workers. The second is a per-worker cache of the pre-tokens that the worker had
to encode itself. Rows are never shuffled by pre-token, so a frequent word cannot become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nearshelf.llm.batches import (
    mix64,
    broadcast_per_worker,
    iter_text_chunks,
    sanitize_text,
)
from nearshelf.llm.pretokens import PreTokenCache, ByteLevelTokenizer, PreTokenizer

_KEY_BYTES = 16
_SUMMARY_SCHEMA = "piece array<string>, count array<bigint>"
_SUMMARIES_PER_MERGE = 64


class TokenCountHashTable:
    """An open-addressing hash table (17 bytes per slot) from pre-tokens under 16 bytes to their token counts.

    Each slot stores the pre-token itself rather than its hash, so collisions cannot cause false hits.
    """

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray) -> None:
        capacity = 1 << (2 * len(pretokens) - 1).bit_length()
        self._keys = np.zeros((capacity, 2), np.uint64)
        self._lengths = np.zeros(capacity, np.uint8)
        keys, slots = self._locate(pretokens)
        pending = np.arange(len(pretokens))
        while len(pending):
            insertable = pending[self._lengths[slots[pending]] == 0]
            inserted = insertable[np.unique(slots[insertable], return_index=True)[1]]
            self._keys[slots[inserted]], self._lengths[slots[inserted]] = (
                keys[inserted],
                lengths[inserted],
            )
            pending = np.setdiff1d(pending, inserted, assume_unique=True)
            slots[pending] = (slots[pending] + 1) % capacity

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys, slots = self._locate(pretokens)
        token_counts = np.zeros(len(pretokens), np.int64)
        pending = np.arange(len(pretokens))
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            token_counts[pending[is_hit]] = lengths[is_hit]
            is_collision = ~is_hit & (lengths > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return token_counts

    def _locate(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's key (its first 15 bytes and size, packed into two integers) and initial probe slot."""
        _, offsets_buffer, data_buffer = pretokens.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[pretokens.offset :][
            : len(pretokens) + 1
        ]
        sizes = np.diff(offsets)
        padded = np.pad(np.frombuffer(data_buffer, np.uint8), (0, _KEY_BYTES))
        keys = np.lib.stride_tricks.sliding_window_view(padded, _KEY_BYTES)[
            offsets[:-1]
        ]
        keys *= np.arange(_KEY_BYTES) < sizes[:, None]
        keys[:, -1] = np.minimum(sizes, _KEY_BYTES)
        keys = keys.view(np.uint64)
        return keys, (
            mix64(keys[:, 0] ^ mix64(keys[:, 1])) % len(self._lengths)
        ).astype(np.int64)


def _merge_heavy_hitters(
    count_tables: Iterable[pa.Table], max_size: int
) -> Iterator[pa.RecordBatch]:
    """Merge count tables into a single-row Misra-Gries summary of at most ``max_size`` pre-tokens."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("piece", use_threads=False)
            .aggregate([("count", "sum")])
        )
        sums = totals["count_sum"].to_numpy()
        cutoff = (
            np.partition(sums, -max_size - 1)[-max_size - 1]
            if len(sums) > max_size
            else 0
        )
        return pa.table({"piece": totals["piece"], "count": sums - cutoff}).filter(
            sums > cutoff
        )

    buffered_tables: list[pa.Table] = []
    for table in count_tables:
        buffered_tables.append(table)
        if sum(map(len, buffered_tables)) > 8 * max_size:
            buffered_tables = [merge_counts(buffered_tables)]
    if buffered_tables:
        summary = merge_counts(buffered_tables)
        list_columns = [
            pa.ListArray.from_arrays([0, len(summary)], column.combine_chunks())
            for column in summary.columns
        ]
        yield pa.record_batch(list_columns, summary.column_names)


def find_frequent_pretokens(
    df: DataFrame, pretokenizer: PreTokenizer, max_size: int, text_column: str = "text"
) -> pa.Array:
    """Return at most ``max_size`` of the most frequent short pre-tokens across all texts.

    Each task reduces its partition to one summary of that size, and the summaries are merged by tree aggregation.
    """

    def count_pretokens(texts: list[str]) -> pa.Table:
        pretokens = pretokenizer.split(texts)
        counts = pa.table(
            {
                "piece": pretokens.distinct.cast(pa.string()),
                "count": np.bincount(pretokens.codes),
            }
        )
        return counts.filter(pc.less(pc.binary_length(pretokens.distinct), _KEY_BYTES))

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_heavy_hitters(
            map(count_pretokens, iter_text_chunks(batch["text"] for batch in batches)),
            max_size,
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        tables = (
            pa.table([column.flatten() for column in row.columns], row.column_names)
            for row in summaries
        )
        return _merge_heavy_hitters(tables, max_size)

    texts_df = df.select(sanitize_text(text_column).alias("text"))
    summaries_df, num_partitions = (
        texts_df.mapInArrow(summarise_partition, _SUMMARY_SCHEMA),
        texts_df.rdd.getNumPartitions(),
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _SUMMARIES_PER_MERGE)
        summaries_df = summaries_df.repartition(num_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return pa.array(
        [
            pretoken
            for summary in summaries_df.select("piece").collect()
            for pretoken in summary.piece
        ],
        pa.string(),
    )


def count_tokens(
    df: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    table_size: int = 1 << 16,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under the byte-level tokenizer at ``tokenizer_path``.

    No special tokens are added, but a special token's string inside a text counts as that token.
    Null and empty texts count as 0. Rows are counted independently, so duplicates are preserved and
    empty input gives empty output. An existing ``n_tokens`` column is replaced. ``table_size`` limits
    the size of the broadcast table and never affects the counts.
    """
    tokenizer = ByteLevelTokenizer(tokenizer_path)
    frequent_pretokens = find_frequent_pretokens(
        df, tokenizer.splitter, table_size, text_column
    )
    table = TokenCountHashTable(
        frequent_pretokens,
        np.fromiter(map(tokenizer.count, frequent_pretokens.to_pylist()), np.uint8),
    )
    get_worker_state = broadcast_per_worker(
        df.sparkSession, (tokenizer.splitter, table, PreTokenCache(tokenizer.count))
    )

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pretokenizer, broadcast_table, worker_cache = get_worker_state()
        for texts in iter_text_chunks(batches):
            pretokens = pretokenizer.split(texts)
            lengths = broadcast_table.get(pretokens.distinct)
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = worker_cache.of(pretokens.distinct.take(misses))
            yield pa.array(pretokens.sum_per_text(lengths))

    return df.withColumn("n_tokens", count_tokens_udf(sanitize_text(text_column)))
