"""Byte-level BPE encoding and decoding of text columns. Both run map-side, without a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from nearshelf.llm.batches import broadcast_per_worker, iter_text_chunks, sanitize_text
from nearshelf.llm.pretokens import PreTokenizer
from nearshelf.llm.transducers import BpeTransducer, StreamingDecoder


def read_ranks(path: str) -> dict[bytes, int]:
    """Load the vocabulary from a rank file, where each line holds a Base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _build_encoder(
    spark: SparkSession, ranks_path: str
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Compile and broadcast the merges once. Each worker lazily determinises only the states its texts reach."""
    get_tokenizer = broadcast_per_worker(
        spark, (PreTokenizer(), BpeTransducer(read_ranks(ranks_path)))
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenizer, transducer = get_tokenizer()
        for texts in iter_text_chunks(batches):
            yield pre_tokenizer.split(texts).ids_per_text(transducer.encode)

    return encode


def _build_decoder(
    spark: SparkSession, ranks_path: str
) -> Callable[[pa.Array], pa.Array]:
    get_decoder = broadcast_per_worker(spark, StreamingDecoder(read_ranks(ranks_path)))

    def decode(batch: pa.Array) -> pa.Array:
        id_lists = (row.values.fill_null(-1).to_numpy().tolist() for row in batch)
        return pa.array(map(get_decoder().decode, id_lists), pa.string())

    return decode


def encode_texts(
    rows: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, matching ``tiktoken`` without special tokens.

    Null and empty texts produce no ids. Each row is encoded independently and without truncation, so
    duplicate rows are preserved and empty input gives empty output. An existing column with the output
    name is replaced.
    """
    return rows.withColumn(
        ids,
        arrow_udf(_build_encoder(rows.sparkSession, ranks_path), "array<int>")(
            sanitize_text(text)
        ),
    )


def decode_ids(
    rows: DataFrame, ranks_path: str, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add a ``text`` column decoded from each row's token ids.

    A null or empty array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 bytes
    decode to U+FFFD. Each row is decoded independently and without truncation. An existing column with
    the output name is replaced.
    """
    decode_udf = arrow_udf(_build_decoder(rows.sparkSession, ranks_path), "string")
    return rows.withColumn(text, decode_udf(coalesce(col(ids), array())))


def round_trip(rows: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add the ``ids`` from ``encode_texts`` and a ``decoded`` column with their ``decode_ids`` output.

    Both steps run in one Python worker, whereas chaining the two operators would need two workers per
    task. Existing columns with either name are replaced.
    """
    encode = _build_encoder(rows.sparkSession, ranks_path)
    decode = _build_decoder(rows.sparkSession, ranks_path)

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode(batches):
            yield pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    result = encode_and_decode(sanitize_text(text))
    return rows.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
