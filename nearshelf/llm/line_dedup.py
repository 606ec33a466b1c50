"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run qualifies for removal if it has at least ``min_lines`` lines or ``min_chars`` characters. The
shortest qualifying run starting at each line is a window, and the minimum line hash in a window is
its fingerprint. Two copies of a run therefore share a fingerprint at the same offset. Only
fingerprints are compared across the corpus. A duplicate fingerprint is extended backwards and
forwards, and each extension is matched with its earliest occurrence; overlapping extensions chain
into runs of any length. Occurrences are never compared all-pairs, so a very common line costs no
more per copy than any other. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nearshelf.llm.relational import join_lookup, with_group_min_max
from nearshelf.operators.joins import null_safe_join
from nearshelf.sources.storage import checkpoint

MIN_LINES = 3
MIN_CHARS = 200

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_TRIM_CHARS = " \t\r"


@dataclass(frozen=True)
class _LineRunExpressions:
    """Column expressions over the ``hashes``, ``sizes`` and ``numbers`` arrays of a document's non-blank lines."""

    min_lines: int
    min_chars: int

    def is_long(self, start: Column, length: Column | int) -> Column:
        char_count = aggregate(
            F.slice("sizes", start + 1, length),
            lit(0),
            lambda total, size: total + size,
        )
        in_bounds = (start >= 0) & (start + length <= F.size("sizes"))
        return when(
            in_bounds, (lit(length) >= self.min_lines) | (char_count >= self.min_chars)
        )

    def fingerprint_positions(self) -> Column:
        def find_min_hash_position(_: Column, start: Column) -> Column:
            lengths = range(1, self.min_lines + 1)
            window_length = coalesce(
                *(when(self.is_long(start, length), length) for length in lengths)
            )
            window = F.slice("hashes", start + 1, window_length)
            return start + array_position(window, array_min(window)).cast("int") - 1

        return array_distinct(
            array_compact(transform("hashes", find_min_hash_position))
        )

    def extensions(self, positions_column: str) -> Column:
        """Return every qualifying run of up to ``min_lines`` lines that covers one of the given positions."""

        def build_runs(length: Column) -> Column:
            starts = array_distinct(
                flatten(
                    transform(
                        positions_column, lambda pos: sequence(pos - length + 1, pos)
                    )
                )
            )
            return transform(
                F.filter(starts, lambda start: self.is_long(start, length)),
                lambda start: struct(
                    xxhash64(F.slice("hashes", start + 1, length)).alias("content"),
                    get("numbers", start).alias("first"),
                    get("numbers", start + length - 1).alias("last"),
                ),
            )

        # Always include two-line runs, which are needed to cover the blank lines between non-blank ones.
        return flatten(
            transform(sequence(lit(1), lit(max(self.min_lines, 2))), build_runs)
        )


def _hash_lines(documents: DataFrame) -> DataFrame:
    def to_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            xxhash64(line).alias("hashes"),
            F.length(line).alias("sizes"),
            line_number.alias("numbers"),
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    lines = F.filter(transform(trimmed, to_line_struct), lambda line: line["sizes"] > 0)
    hashed_df = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), lines.alias("lines")
    )
    # Spark treats ``lines.hashes`` as cheap and would inline it, rebuilding the array on every element access.
    array_exprs = (
        f"transform(lines, line -> line.{name}) AS {name}"
        for name in ("hashes", "sizes", "numbers")
    )
    return hashed_df.selectExpr(*_DOCUMENT_KEY, *array_exprs)


def find_repeated_runs(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``removed_lines`` for each document that repeats an earlier run."""
    if min_lines < 1:
        raise ValueError(f"min_lines must be at least 1, not {min_lines}")
    run_exprs = _LineRunExpressions(min_lines, min_chars)
    lines_df = checkpoint(
        _hash_lines(documents).withColumn(
            "positions", run_exprs.fingerprint_positions()
        )
    )

    fingerprints = transform(
        "positions",
        lambda pos: struct(get("hashes", pos).alias("fingerprint"), pos.alias("at")),
    )
    fingerprints_df = lines_df.select(*_DOCUMENT_KEY, inline(fingerprints)).withColumn(
        "place", xxhash64(*_DOCUMENT_KEY, "at")
    )
    matches_df = (
        with_group_min_max(fingerprints_df, ["fingerprint"], "place")
        .where("lowest < highest")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set("at").alias("matches"))
    )
    extensions_df = (
        null_safe_join(lines_df, matches_df.hint("shuffle_hash"), _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, inline(run_exprs.extensions("matches")))
        .select("content", struct(*_DOCUMENT_KEY, "first").alias("place"), "last")
    )
    return (
        with_group_min_max(extensions_df, ["content"], "place")
        .where("place > lowest")
        .selectExpr(
            "place.doc_id",
            "place.text_hash",
            "explode(sequence(place.first, last)) AS number",
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from each ``text`` exactly those qualifying runs of lines that also occur earlier.

    Earlier means in a document with a smaller ``doc_id`` (nulls first), or earlier in the same
    document, so the first occurrence of every line is kept. Lines are compared by 64-bit hash after
    trimming spaces, tabs and carriage returns. Blank lines neither count towards nor break a run,
    and are only removed from inside one. ``removed_lines`` lists the zero-based removed line numbers.

    No rows are dropped: a null text stays null, and a fully duplicated text becomes empty. Rows with
    the same ``doc_id`` and text are treated as one document and get the same result; different texts
    with the same ``doc_id`` are ordered by hash. Empty input gives empty output. Texts are never
    truncated. An existing ``removed_lines`` column is replaced, and all other columns are preserved.
    """
    keyed_df = documents.select(
        struct("*").alias("document"), "doc_id", xxhash64("text").alias("text_hash")
    )
    marked_df = join_lookup(
        keyed_df, find_repeated_runs(documents, min_lines, min_chars), _DOCUMENT_KEY
    )
    split_df = marked_df.withColumn(
        "lines", when(col("removed_lines").isNotNull(), split("document.text", "\n"))
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    )
    cleaned_document = (
        col("document")
        .withField("text", coalesce(array_join(remaining_lines, "\n"), "document.text"))
        .withField("removed_lines", coalesce("removed_lines", array()))
    )
    return split_df.select(cleaned_document.alias("document")).select("document.*")
