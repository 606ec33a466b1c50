"""Secret detection and redaction with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. Intersections and unions of the posting
lists select the few candidate documents that need the full regex, so adding a rule is cheap.
A rule with no required trigram runs on every document.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    get,
    getbit,
    greatest,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from nearshelf.llm.batches import sanitize_text
from nearshelf.llm.relational import join_lookup
from nearshelf.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one ``kind`` of secret as the leftmost non-overlapping matches of ``pattern``.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# A PEM private key: the BEGIN line, up to two encryption headers, and a body whose line breaks
# may be escaped. A key with no END line is still matched in full.
PRIVATE_KEY_HEADER = r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----"
_PRIVATE_KEY_BODY = r"(?:[\s\\rn]{1,64}[A-Z][A-Za-z-]+: [\w,-]+){0,2}[A-Za-z0-9+/=\s\\]*(?:-----END [A-Z ]{0,27}-----)?"
# The base rules plus publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", PRIVATE_KEY_HEADER + _PRIVATE_KEY_BODY),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int>>"


def build_trigram_postings(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of (``trigram``, ``doc_id``) pairs from the bytes of each lower-cased text.

    Only the given ``trigrams`` are indexed. Omit them to build a full index that can be stored and reused.
    """
    lowercased_df = documents.select(
        "doc_id", lower(sanitize_text("text")).cast("binary").alias("bytes")
    )
    # Byte offsets allow constant-time access, whereas character offsets require a scan from the start.
    postings = lowercased_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS at"
    ).selectExpr("string(substring(bytes, at, 3)) AS trigram", "doc_id")
    trigram_filter = (
        octet_length("trigram") == 3
        if trigrams is None
        else col("trigram").isin(sorted(trigrams))
    )
    return postings.where(trigram_filter).distinct()


def _get_indexable_queries(rules: Sequence[SecretRule]) -> dict[int, Query]:
    queries = enumerate(build_trigram_query(rule.pattern) for rule in rules)
    return {rule_index: query for rule_index, query in queries if query != MATCH_ALL}


def _get_rule_trigrams(rules: Sequence[SecretRule]) -> list[str]:
    return sorted(
        set().union(*map(trigrams_in, _get_indexable_queries(rules).values()))
    )


def find_candidate_documents(
    postings: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return the documents that match any rule's trigram query, with the matching rule indices in ``rules``.

    All queries are evaluated from one aggregation, which builds a per-document bitmap with one bit per trigram.
    """
    vocabulary = _get_rule_trigrams(rules)

    def build_predicate(query: Query) -> Column:
        if isinstance(query, str):
            word_index, bit_index = divmod(vocabulary.index(query), 64)
            return getbit(f"word_{word_index}", lit(bit_index)) == 1
        return reduce(
            operator.and_ if isinstance(query, AllOf) else operator.or_,
            map(build_predicate, query.terms),
        )

    trigram_index = (
        array_position(lit(vocabulary).cast("array<string>"), col("trigram")).cast(
            "int"
        )
        - 1
    )
    bitmap_words = [
        expr(
            f"bit_or(IF(slot div 64 = {word_index}, shiftleft(1L, slot % 64), 0L)) AS word_{word_index}"
        )
        for word_index in range(len(vocabulary) // 64 + 1)
    ]
    matching_rules = array(
        *(
            when(build_predicate(query), rule_index)
            for rule_index, query in _get_indexable_queries(rules).items()
        )
    )
    return (
        postings.where(col("trigram").isin(vocabulary))
        .withColumn("slot", trigram_index)
        .groupBy("doc_id")
        .agg(*bitmap_words)
        .select(
            "doc_id", array_compact(matching_rules.cast("array<int>")).alias("rules")
        )
        .where("size(rules) > 0")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sums or maxima of a non-empty array of counts, doubling the stride at each step."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(counts: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(counts)).cast("int")), counts, scan_step
        )

    return _let(values.cast("array<int>"), scan)


def _spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans, computed from the cumulative lengths of the matches and the gaps between them."""
    pattern = lit(rule.pattern)

    def locate_matches(matches: Column) -> Column:
        lengths = transform(matches, lambda match: F.length(match))
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length),
            operator.add,
        )
        spans = zip_with(
            ends,
            lengths,
            lambda end, length: struct(end - length, lit(rule_index), end),
        )
        groups = regexp_extract_all(text, pattern, rule.group)
        valid_spans = zip_with(
            spans,
            groups,
            lambda span, group: when(F.length(group) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans).cast(_SPANS_SCHEMA))

    return _let(regexp_extract_all(text, pattern, 0), locate_matches)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every full match in ``text``.

    Offsets are zero-based code points, and the end is exclusive. Spans are sorted by start, then by
    rule order, and spans from different rules may overlap. ``postings`` can be a stored index of
    these documents. Texts are never truncated, and null or empty ones have no secrets. Every row is
    kept and scanned on its own text, even if its ``doc_id`` is null or duplicated; empty input gives
    empty output. An existing ``secrets`` column is replaced, and all other columns are preserved.
    """
    if postings is None:
        postings = build_trigram_postings(documents, _get_rule_trigrams(rules))
    keyed_df = documents.select(struct("*").alias("document"), "doc_id")
    joined_df = join_lookup(
        keyed_df, find_candidate_documents(postings, rules), ["doc_id"]
    )
    indexable_queries = _get_indexable_queries(rules)
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def apply_rules(text: Column) -> Column:
        spans_per_rule = (
            when(
                (
                    array_contains("rules", rule_index)
                    if rule_index in indexable_queries
                    else lit(True)
                ),
                _spans(text, rule, rule_index),
            )
            for rule_index, rule in enumerate(rules)
        )
        return transform(
            sort_array(
                flatten(
                    array_compact(
                        array(*spans_per_rule).cast(f"array<{_SPANS_SCHEMA}>")
                    )
                )
            ),
            lambda span: struct(
                kinds[span.rule].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    scanned_document = col("document").withField(
        "secrets", _let(sanitize_text("document.text"), apply_rules)
    )
    return joined_df.select(scanned_document.alias("document")).select("document.*")


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlapping secrets into a single marker.

    All rows and columns are preserved regardless of column names, and empty input gives empty output.
    Texts of any length are redacted in full. Texts with no secrets, including nulls, are unchanged.
    """

    def redact(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 allows constant-time indexing. Prepend a BOM so that decoding does not strip one from the text.
            slice_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def join_gaps(running_max_ends: Column) -> Column:
            def get_gap_before(span: Column, i: Column) -> Column:
                start = coalesce(get(running_max_ends, i - 1), lit(0))
                return when(start <= span["start"], slice_text(start, span["start"]))

            tail = slice_text(
                element_at(running_max_ends, -1), shiftright(F.length(utf32_bytes), 2)
            )
            return array_join(
                concat(transform("secrets", get_gap_before), array(tail)), marker
            )

        return _let(_prefix_scan(col("secrets.end"), greatest), join_gaps)

    scanned_df = find_secrets(
        documents.select(struct("*").alias("original"), "doc_id", "text"), rules
    )
    redacted_text = _let(encode(sanitize_text("text"), "UTF-32"), redact)
    output_text = when(size("secrets") > 0, redacted_text).otherwise(col("text"))
    return scanned_df.select(
        col("original").withField("text", output_text).alias("document")
    ).select("document.*")
