"""Per-document results of five common corpus quality filters, used to audit how the filters interact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
)

from nearshelf.llm.batches import sanitize_text
from nearshelf.llm.relational import join_lookup, with_group_min_max
from nearshelf.sources.storage import checkpoint

FILTERS = ("A", "B", "C", "D", "E")
LABELS = ("good", "toxic")

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#$%&*|]"


def evaluate_quality_filters(
    documents: DataFrame, group_column: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``group_column`` as ``part``, and a flag per filter that is true if ``text`` fails it.

    - ``A``: it has fewer than 50 words, split on ASCII whitespace.
    - ``B``: under 65% of its words are distinct (case-sensitive).
    - ``C``: over 5% of its characters are uppercase A to Z.
    - ``D``: it contains one of ``#$%&*|``.
    - ``E``: it duplicates a document with a smaller ``doc_id`` in any group, compared by SHA-256.

    Null text is treated as empty. Texts of any length are read once, in full, and never shuffled.
    Rows that share an id do not count as duplicates of each other, and null ids are ignored when
    detecting duplicates. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = documents.select(
        "doc_id", col(group_column).alias("part"), sanitize_text("text").alias("text")
    )
    n_words = size("words").cast("bigint")
    n_uppercase = regexp_count("text", lit("[A-Z]")).cast("bigint")
    flags_df = texts_df.withColumn(
        "words", regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "part",
        (n_words < MIN_WORDS).alias("A"),
        (
            100 * size(array_distinct("words")).cast("bigint")
            < MIN_DISTINCT_PERCENT * n_words
        ).alias("B"),
        (
            100 * n_uppercase > MAX_CAPITALS_PERCENT * length("text").cast("bigint")
        ).alias("C"),
        col("text").rlike(_SYMBOL_PATTERN).alias("D"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    id_bounds_df = with_group_min_max(checkpoint(flags_df), ["digest"], "doc_id")
    return id_bounds_df.withColumn("E", expr("(doc_id > lowest) <=> true")).select(
        "doc_id", "part", *FILTERS
    )


def with_labels(filter_results: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic`` flags: whether any of the document's ``labels`` has ``quality = 1`` or ``toxic = 1``.

    Both flags are null for documents with neither label, including those with a null id.
    """
    label_flags_df = (
        labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)")
        .groupBy("doc_id")
        .agg(
            expr("bool_or(quality <=> 1) AS good"),
            expr("bool_or(toxic <=> 1) AS toxic"),
        )
    )
    return join_lookup(filter_results.drop(*LABELS), label_flags_df, ["doc_id"])
