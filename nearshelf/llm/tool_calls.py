"""Chat formatting: tool calls are linked to their results, ordered, validated and serialized as JSON.

A turn has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls``, an array of
``id``, ``name`` and ``arguments`` (JSON text), or respond to the call identified by ``tool_call_id``.
In arguments, the object ``{"$result": "<id>"}`` references the result of another call.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import reduce
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    posexplode_outer,
    struct,
    transform,
)

from nearshelf.llm.batches import sanitize_text
from nearshelf.llm.json_values import (
    MAX_DEPTH,
    Json,
    MaxDepthExceededError,
    canonical_json,
    check_schema,
    iter_nested_values,
    parse_json,
    iter_schema_violations,
)
from nearshelf.llm.relational import join_lookup, find_skewed_keys
from nearshelf.operators.joins import null_safe_join
from nearshelf.operators.ordering import add_row_numbers
from nearshelf.sources.storage import (
    SizedCheckpoint,
    checkpoint,
    prepare_for_checkpoint,
    checkpoint_with_stats,
)

_CALL_FIELDS = ("id", "name", "arguments")
_VALIDATED_CALL_SCHEMA = "struct<call_id: string, name: string, json: string, needs: array<string>, faults: array<string>>"
_CALL_ID_KEY = ["conv_id", "call_id"]
_CALL_KEY = ["conv_id", "call"]


def _is_reference(value: Json) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )


def _validate_call(call: dict, tools: Mapping[str, Json], max_depth: int) -> dict:
    def build_record(arguments: Json, faults: list[str]) -> dict:
        return {
            "call_id": call["id"],
            "name": call["name"],
            "json": canonical_json(
                {"role": "assistant", "tool_call": call | {"arguments": arguments}}
            ),
            "needs": sorted(
                {
                    value["$result"]
                    for value, _ in iter_nested_values(arguments)
                    if _is_reference(value)
                }
            ),
            "faults": faults if call["name"] in tools else ["unknown_tool", *faults],
        }

    try:
        arguments = parse_json(call["arguments"] or "{}", max_depth)
        violations = iter_schema_violations(
            arguments, tools.get(call["name"], True), _is_reference
        )
        return build_record(
            arguments, [f"invalid_arguments {violation}" for violation in violations]
        )
    except (MaxDepthExceededError, RecursionError):
        return build_record(call["arguments"], ["too_deep"])
    except ValueError:
        return build_record(call["arguments"], ["malformed_arguments"])


def _sort_calls_topologically(calls: list[dict]) -> list[dict]:
    """Sort one turn's calls in dependency order. Calls blocked by a cycle go last, flagged and with ``needs`` cleared."""
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    sorter = TopologicalSorter()
    for index, call in enumerate(calls):
        sorter.add(
            index,
            *(index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id),
        )
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    blocked = sorted(set(range(len(calls))).difference(order))
    for index in blocked:
        calls[index] |= {
            "needs": [],
            "faults": [*calls[index]["faults"], "circular_reference"],
        }
    return [calls[index] for index in order + blocked]


def _normalize_turns(df: DataFrame) -> DataFrame:
    """Select the chat columns, default the optional ones, and add ``origin`` as a sort key that breaks ties."""

    def to_valid_utf8(value: Column) -> Column:
        return make_valid_utf8(value.cast("string"))

    def normalize_call(call: Column) -> Column:
        return struct(
            *(to_valid_utf8(call[field]).alias(field) for field in _CALL_FIELDS)
        )

    column_names = {name.lower() for name in df.columns}
    empty_calls = array().cast(
        f"array<struct<{', '.join(f'{field}: string' for field in _CALL_FIELDS)}>>"
    )
    calls = (
        transform(array_compact("tool_calls"), normalize_call)
        if "tool_calls" in column_names
        else empty_calls
    )
    turns = df.select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        to_valid_utf8(col("role")).alias("role"),
        sanitize_text("text").alias("text"),
        coalesce(calls, empty_calls).alias("calls"),
        to_valid_utf8(
            col("tool_call_id") if "tool_call_id" in column_names else lit(None)
        ).alias("call_id"),
    )
    return turns.selectExpr(
        "*",
        "(turn, xxhash64(text, to_json((role, calls, call_id))) AS tiebreak) AS origin",
        "call_id IS NOT NULL OR role <=> 'tool' AS is_result",
    )


def _extract_calls(
    turns: DataFrame, tools: Mapping[str, Json], max_depth: int
) -> DataFrame:
    """Return one row per call, keyed by its turn's ``origin`` and its 1-based ``step`` in that turn's dependency order."""

    @arrow_udf(f"array<{_VALIDATED_CALL_SCHEMA}>")
    def validate_and_sort(column: pa.Array) -> pa.Array:
        str_type = pa.string()
        list_type = pa.list_(pa.string())
        call_type = pa.struct(
            {
                "call_id": str_type,
                "name": str_type,
                "json": str_type,
                "needs": list_type,
                "faults": list_type,
            }
        )
        validated = (
            [_validate_call(call, tools, max_depth) for call in calls]
            for calls in column.to_pylist()
        )
        return pa.array(map(_sort_calls_topologically, validated), pa.list_(call_type))

    exploded = turns.where("size(calls) > 0").select(
        "conv_id", "origin", posexplode_outer(validate_and_sort("calls"))
    )
    return exploded.selectExpr("conv_id", "(origin, pos + 1 AS step) AS call", "col.*")


def _links(calls: DataFrame, results: DataFrame) -> SizedCheckpoint:
    """Return ``first_call`` and ``first_result`` per call id. Both sides are aggregated to one row per key before the join."""
    calls_with_id = calls.where("call_id IS NOT NULL")
    first_calls = calls_with_id.groupBy(*_CALL_ID_KEY).agg(
        expr("min((call, name)) AS first_call")
    )
    first_results = results.groupBy(*_CALL_ID_KEY).agg(
        F.min("origin").alias("first_result")
    )
    return checkpoint_with_stats(
        null_safe_join(
            first_calls, first_results.hint("shuffle_hash"), _CALL_ID_KEY, "left"
        )
    )


def _initial_slot_expr(call: str) -> str:
    """Return SQL for the default slot: a sort key of an ``anchor`` call or text (initially itself) and a ``delay`` after it."""
    return f"({call} AS anchor, 0 AS delay)"


def _resolve_cross_turn_dependencies(
    calls: DataFrame, links: SizedCheckpoint
) -> DataFrame:
    """Return the dependent calls that are either assigned a later ``slot`` or have a ``reference_fault``.

    Only conversations with a forward reference are sorted here, using Kahn's algorithm implemented
    with joins: each iteration schedules every call whose dependencies are all scheduled.
    """
    deps = join_lookup(
        calls.selectExpr(*_CALL_KEY, "explode(needs) AS call_id"), links, _CALL_ID_KEY
    )
    deps = checkpoint_with_stats(
        deps.selectExpr(*_CALL_KEY, "first_call.call AS needed"),
        forward=expr("count_if(needed > call)"),
    )
    null_slot = f"IF(false, {_initial_slot_expr('call')}, NULL) AS slot"
    unresolved = deps.rows.where("needed IS NULL")
    outcomes = [
        unresolved.selectExpr(
            *_CALL_KEY, null_slot, "'unresolved_reference' AS reference_fault"
        )
    ]
    if deps.aggregates["forward"]:
        forward_ref_convs = (
            deps.rows.where("needed > call").select("conv_id").distinct()
        )
        edges = join_lookup(
            deps.rows.where("needed IS NOT NULL"),
            forward_ref_convs,
            ["conv_id"],
            "inner",
        )
        pending_edges = checkpoint(
            edges.withColumn("after", expr(_initial_slot_expr("needed")))
        )
        while True:
            unscheduled = pending_edges.selectExpr(
                "conv_id", "call AS needed", "true AS unplaced"
            ).distinct()
            next_slot = "max((after.anchor, after.delay + 1 AS delay))"
            scheduled = checkpoint_with_stats(
                join_lookup(pending_edges, unscheduled, ["conv_id", "needed"])
                .groupBy(*_CALL_KEY)
                .agg(
                    expr(
                        f"greatest({_initial_slot_expr('call')}, {next_slot}) AS slot"
                    ),
                    count("unplaced").alias("unplaced"),
                )
                .where("unplaced = 0")
                .drop("unplaced")
            )
            if scheduled.count == 0:
                break
            outcomes.append(scheduled.rows.withColumn("reference_fault", lit(None)))
            dep_slots = scheduled.rows.withColumnRenamed("call", "needed")
            remaining_edges = join_lookup(
                join_lookup(pending_edges, scheduled, _CALL_KEY, "anti"),
                dep_slots,
                ["conv_id", "needed"],
            )
            updated_edges = remaining_edges.withColumn(
                "after", coalesce("slot", "after")
            ).drop("slot")
            pending_edges = checkpoint(
                prepare_for_checkpoint(updated_edges, len(outcomes) - 1)
            )
        outcomes.append(
            pending_edges.selectExpr(*_CALL_KEY, null_slot, "'circular_reference'")
        )
    grouped = reduce(DataFrame.union, outcomes).groupBy(*_CALL_KEY)
    return grouped.agg(
        F.max("slot").alias("slot"), F.min("reference_fault").alias("reference_fault")
    )


def _serialize_text_messages(
    role: pa.Array, text: pa.Array, call_id: pa.Array, name: pa.Array
) -> pa.Array:
    messages = pa.table(
        {"role": role, "content": text, "tool_call_id": call_id, "name": name}
    ).to_pylist()
    without_nulls = (
        {key: value for key, value in message.items() if value is not None}
        for message in messages
    )
    return pa.array(map(canonical_json, without_nulls), pa.string())


def link_messages(
    turns: DataFrame, tools: Mapping[str, Json], max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return one row per message: ``conv_id``, the sort key ``place``, ``kind``, ``call_id``, ``faults`` and ``json``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. See ``format_chats`` for the rules.
    """
    for schema in tools.values():
        check_schema(schema)
    turns = _normalize_turns(turns)
    calls = checkpoint(_extract_calls(turns, tools, max_depth))
    results = turns.where("is_result")
    links = _links(calls, results)
    dependent_calls = checkpoint_with_stats(
        _resolve_cross_turn_dependencies(calls, links)
    )

    def to_messages(
        df: DataFrame, kind: str, slot: str, is_linked_result: str, faults: str
    ) -> DataFrame:
        place_expr = f"(coalesce({slot}, {_initial_slot_expr('call')}) AS slot, call, {is_linked_result} AS answers) AS place"
        faults_expr = f"array_compact(CAST({faults} AS array<string>)) AS faults"
        return df.selectExpr(
            "conv_id", place_expr, f"'{kind}' AS kind", "call_id", faults_expr, "json"
        )

    turn_start = "(origin, 0 AS step)"
    serialize_udf = arrow_udf(_serialize_text_messages, "string")
    text_df = turns.where("NOT is_result AND (text != '' OR size(calls) = 0)")
    text_df = text_df.withColumns(
        {
            "json": serialize_udf("role", "text", "call_id", "call_id"),
            "call": expr(turn_start),
        }
    )
    call_df = join_lookup(
        join_lookup(calls, links, _CALL_ID_KEY), dependent_calls, _CALL_KEY
    )
    link_fault = """CASE WHEN call_id IS NULL THEN 'missing_id' WHEN first_call.call != call THEN 'repeated_id'
        WHEN first_result IS NULL THEN 'unanswered' END"""
    result_df = join_lookup(results, links, _CALL_ID_KEY).withColumns(
        {
            "json": serialize_udf(lit("tool"), "text", "call_id", "first_call.name"),
            "linked": expr("first_result <=> origin"),
            "call": expr(f"IF(first_result <=> origin, first_call.call, {turn_start})"),
        }
    )
    result_fault = "CASE WHEN first_call IS NULL THEN 'orphan_result' WHEN NOT linked THEN 'repeated_result' END"
    return (
        to_messages(text_df, "text", "NULL", "false", "array()")
        .union(
            to_messages(
                call_df,
                "call",
                "slot",
                "false",
                f"faults || array(reference_fault, {link_fault})",
            )
        )
        .union(
            to_messages(
                join_lookup(result_df, dependent_calls, _CALL_KEY),
                "result",
                "slot",
                "linked",
                f"array({result_fault})",
            )
        )
    )


def _assign_message_parts(
    messages: DataFrame, long_convs: SizedCheckpoint, record_messages: int
) -> DataFrame:
    """Deduplicate messages and assign each a ``part``. Only ``long_convs`` need row numbers, which are computed in slices."""
    if long_convs.count == 0:
        return messages.repartition("conv_id").distinct().withColumn("part", lit(0))
    deduped = checkpoint(messages.distinct())
    numbered = add_row_numbers(
        join_lookup(deduped, long_convs, ["conv_id"], "inner"),
        ["conv_id"],
        ["place", "json"],
        "position",
        start=0,
    )
    with_parts = numbered.withColumn(
        "part", expr(f"int((position - int(place.answers)) div {record_messages})")
    )
    return (
        join_lookup(deduped, long_convs, ["conv_id"], "anti")
        .withColumn("part", lit(0))
        .unionByName(with_parts.drop("position"))
    )


def format_chats(
    turns: DataFrame,
    tools: Mapping[str, Json],
    record_messages: int = 1024,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Serialize conversations as canonical JSON arrays of messages, with a list of validation faults.

    Text messages stay in turn order and are never truncated. A turn's calls follow its text, but a
    call comes after all of its dependencies, even those in later turns. Each call is immediately
    followed by its result, wherever that was logged. Invalid messages are flagged, never dropped:
    ``unknown_tool``, ``malformed_arguments``, ``too_deep`` (more than ``max_depth`` levels),
    ``invalid_arguments <path> <keyword>``, ``circular_reference``, ``unresolved_reference``,
    ``missing_id``, ``repeated_id`` and ``unanswered`` apply to calls, and ``orphan_result`` and
    ``repeated_result`` apply to results, which then stay in their own turn. Within a conversation,
    a call id resolves to the first call and the first result that use it.

    Each conversation is one record: ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``faults`` and
    ``chat``. So that no conversation has to fit in a single task, a new ``part`` starts after every
    ``record_messages`` messages, or one message later if that keeps a result with its call.

    Duplicate rows are removed, and distinct rows with the same turn number are ordered by hash. Rows
    with a null ``conv_id`` form one conversation, null turns sort first, null text is treated as empty,
    a null role is omitted, and null or empty arguments become ``{}``. Other columns are ignored, and
    empty input produces empty output.
    """
    # Upper bound on the message count: each turn contributes at most one text or result, plus its calls.
    long_convs = find_skewed_keys(
        _normalize_turns(turns),
        ["conv_id"],
        expr("sum(1 + size(calls))"),
        record_messages,
    )
    return (
        _assign_message_parts(
            link_messages(turns, tools, max_depth), long_convs, record_messages
        )
        .groupBy("conv_id", "part")
        .agg(
            expr("sort_array(collect_list((place, json, call_id, faults))) AS held"),
            expr("count_if(kind = 'call') AS n_calls"),
        )
        .selectExpr(
            "conv_id",
            "part",
            "bigint(size(held)) AS n_messages",
            "n_calls",
            "flatten(transform(held, m -> transform(m.faults, f -> (m.call_id AS call_id, f AS fault)))) AS faults",
            "concat('[', array_join(held.json, ','), ']') AS chat",
        )
    )
