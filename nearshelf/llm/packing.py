"""Best-fit packing of documents into training sequences, with per-partition optimality certificates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from nearshelf.llm.batches import broadcast_per_worker, iter_text_chunks, sanitize_text
from nearshelf.llm.bins import best_fit_decreasing, bin_count_lower_bound
from nearshelf.llm.pretokens import ByteLevelTokenizer
from nearshelf.llm.relational import join_lookup, find_skewed_keys
from nearshelf.operators.ordering import add_row_numbers
from nearshelf.session import get_task_count
from nearshelf.sources.storage import (
    SizedCheckpoint,
    checkpoint_with_stats,
    new_scratch_dir,
    write_new,
)

MAX_SEQUENCE_TOKENS = 1024

_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "sequence_length",
    "n_sequences",
    "lower_bound",
)
# A sequence id stores the partition id in its high bits and the index within that partition in its low bits.
_SEQUENCE_BITS = 28


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split only documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a document's first chunk can be
    shorter than ``capacity``. A null or empty text produces one chunk containing only ``end_id``. Each row
    is treated as a document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    get_tokenizer = broadcast_per_worker(
        documents.sparkSession, ByteLevelTokenizer(tokenizer_path)
    )

    def split_into_chunks(ids: pa.ListScalar) -> list[dict]:
        ids_with_eos = np.append(ids.values.to_numpy(), end_id).astype("<u4")
        boundaries = [0, *reversed(range(len(ids_with_eos), 0, -capacity))]
        return [
            {"start": start, "ids": ids_with_eos[start:end].tobytes()}
            for start, end in pairwise(boundaries)
        ]

    @arrow_udf("array<struct<start: bigint, ids: binary>>")
    def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = get_tokenizer()
        chunk_type = pa.struct({"start": pa.int64(), "ids": pa.binary()})
        for texts in iter_text_chunks(batches):
            yield pa.array(
                map(
                    split_into_chunks,
                    tokenizer.splitter.split(texts).ids_per_text(tokenizer.encode),
                ),
                pa.list_(chunk_type),
            )

    chunks = documents.select(
        "doc_id",
        posexplode_outer(tokenize_udf(sanitize_text("text"))).alias("piece", "cut"),
    )
    return chunks.selectExpr(
        "doc_id",
        "piece",
        "cut.start",
        "octet_length(cut.ids) div 4 AS length",
        "cut.ids",
    )


@dataclass(frozen=True)
class PackingResult:
    """Chunk-to-sequence assignments and statistics on how close the packing is to optimal.

    ``placements`` holds the chunks with their ``sequence_id`` and ``offset``. ``certificates`` has one
    row per ``partition`` and packing round (``exchange``, where 0 is the initial round), with ``n_pieces``,
    ``n_sequences`` and ``lower_bound``. ``certified`` means the partition cannot fit in fewer sequences.
    """

    placements: DataFrame
    certificates: DataFrame


def _salt_duplicate_chunks(chunks: DataFrame, max_copies: int) -> DataFrame:
    """Salt the ``tiebreak`` of heavily duplicated chunks, which would otherwise all hash to one partition."""
    skewed_keys = find_skewed_keys(chunks, ["tiebreak"], count("*"), max_copies)
    if skewed_keys.count == 0:
        return chunks
    duplicates = join_lookup(
        chunks.withColumn("arrival", monotonically_increasing_id()),
        skewed_keys,
        ["tiebreak"],
        "inner",
    )
    salted = add_row_numbers(duplicates, ["tiebreak"], ["arrival"], "copy").withColumn(
        "tiebreak", xxhash64("tiebreak", "copy")
    )
    return join_lookup(chunks, skewed_keys, ["tiebreak"], "anti").union(
        salted.select(chunks.columns)
    )


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition, keeping any existing packing unless repacking uses fewer sequences."""
    table = table.sort_by("tiebreak")
    lengths = table["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    if "sequence_id" in table.column_names:
        _, previous_bins = np.unique(
            table["sequence_id"].to_numpy(), return_inverse=True
        )
        if previous_bins.max() <= bins.max():
            bins = previous_bins
            offsets = table["offset"].to_numpy()
    sequence_lengths = np.bincount(bins, lengths).astype(np.int64)
    sequence_ids = table["partition"].to_numpy() << _SEQUENCE_BITS | bins
    placement = np.broadcast_arrays(
        sequence_ids,
        offsets,
        sequence_lengths[bins],
        len(sequence_lengths),
        bin_count_lower_bound(lengths, capacity),
    )
    passthrough_columns = {
        name: table[name] for name in ("piece", "length", "tiebreak", "partition")
    }
    return pa.table(
        passthrough_columns
        | {name: values.copy() for name, values in zip(_PLACEMENT_COLUMNS, placement)}
    )


def _pack_partitions(
    chunks: DataFrame, partition_id: Column, num_partitions: int, capacity: int
) -> SizedCheckpoint:
    partitioned = chunks.withColumn("partition", partition_id)
    passthrough_schema = partitioned.select(
        "piece", "length", "tiebreak", "partition"
    ).schema.toNullable()
    schema = StructType(
        [
            *passthrough_schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    packed = (
        partitioned.repartition(
            min(8 * num_partitions, get_task_count(chunks.sparkSession)), "partition"
        )
        .groupBy("partition")
        .applyInArrow(
            lambda table: _pack_partition(table, capacity).cast(
                to_arrow_schema(schema)
            ),
            schema,
        )
        .withColumn(
            "loose", expr(f"n_sequences > lower_bound AND sequence_length < {capacity}")
        )
    )
    return checkpoint_with_stats(packed, loose=count_if("loose"))


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    partition_pieces: int = 1 << 16,
    exchanges: int = 2,
) -> PackingResult:
    """Bin-pack chunks by ``length`` into sequences of ``capacity`` tokens, aiming to minimise the sequence count.

    Chunks are hash-partitioned into groups of about ``partition_pieces``, and each partition is packed
    with best-fit decreasing. A partition that reaches its lower bound is final. Underfilled sequences
    from the other partitions are repartitioned and repacked for up to ``exchanges`` more rounds. A
    sequence's chunks are shuffled together, so a round never increases the sequence count.

    All input columns are shuffled, so drop the token ids first and rejoin them with ``assemble_sequences``.
    The result is independent of input partitioning. Each duplicate row gets its own placement, and heavily
    duplicated rows are salted across partitions. Empty input produces an empty packing, and a length outside
    1 to ``capacity`` raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    wrapped = chunks.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    length = col("piece.length").cast("bigint")
    input_checkpoint = checkpoint_with_stats(
        wrapped.select(
            "piece",
            length.alias("length"),
            xxhash64(to_json("piece")).alias("tiebreak"),
        ),
        fitting=count_if(col("length").between(1, capacity)),
    )
    if input_checkpoint.aggregates["fitting"] < input_checkpoint.count:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    completed, certificates = [], []
    pending = _salt_duplicate_chunks(
        input_checkpoint.rows, math.ceil(partition_pieces / 8)
    )
    pending_count = input_checkpoint.count
    partition_key = "tiebreak"
    partition_offset = 0
    for round_index in range(exchanges + 1):
        num_partitions = max(math.ceil(pending_count / partition_pieces), 1)
        partition_id = partition_offset + pmod(
            xxhash64(partition_key), lit(num_partitions)
        )
        packed = _pack_partitions(pending, partition_id, num_partitions, capacity)
        completed.append(packed.rows.where("NOT loose"))
        certificates.append(packed.rows.withColumn("exchange", lit(round_index)))
        pending = packed.rows.where("loose")
        pending_count = packed.aggregates["loose"]
        partition_key = "sequence_id"
        partition_offset = partition_offset + num_partitions
        if pending_count == 0 or num_partitions == 1:
            break

    return PackingResult(
        reduce(DataFrame.union, [*completed, pending]).select(
            "piece.*", "sequence_id", "offset"
        ),
        reduce(DataFrame.union, certificates)
        .groupBy("exchange", "partition", "n_sequences", "lower_bound")
        .agg(
            count("*").alias("n_pieces"), expr("n_sequences = lower_bound AS certified")
        ),
    )


def assemble_sequences(
    chunks: DataFrame,
    placements: DataFrame,
    join_keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Concatenate chunks into sequences with ``sequence_id``, ``ids``, ``doc_ids``, ``pieces`` and ``offsets``.

    ``join_keys`` must uniquely determine a chunk's token ids, and the join is null-safe. Chunks without a
    placement are dropped, other columns are ignored, and empty input produces no sequences.
    """
    chunk_tokens = chunks.select(*dict.fromkeys([*join_keys, "doc_id", "piece", "ids"]))
    placed_chunks = join_lookup(
        chunk_tokens,
        placements.select(*join_keys, "sequence_id", "offset"),
        join_keys,
        "inner",
    )
    return (
        # A sequence's chunks come from different tasks, so partial aggregation before the shuffle would only add a sort.
        placed_chunks.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(expr("sort_array(collect_set((offset, doc_id, piece, ids))) AS parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.piece AS pieces",
            "parts.offset AS offsets",
        )
    )


def build_training_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize, chunk, pack and assemble documents, returning the same schema as ``assemble_sequences``.

    Texts are tokenized once and written to the shared scratch directory. Packing reads only the chunk lengths,
    and the token ids are then shuffled directly to their sequences. Null, empty and duplicate rows are handled
    as in ``tokenize_and_chunk``, so every copy of a duplicate row is packed.
    """
    tokenized = tokenize_and_chunk(documents, tokenizer_path, end_id, capacity)
    keyed = tokenized.withColumn("key", monotonically_increasing_id())
    chunks = write_new(keyed, new_scratch_dir(documents.sparkSession), "zstd")
    return assemble_sequences(
        chunks,
        pack_chunks(chunks.select("key", "length"), capacity).placements,
        ["key"],
    )
