"""Tests for linking, ordering, validating and serializing tool calls. All chat turns are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearshelf.llm import queries
from nearshelf.llm.json_values import (
    canonical_json,
    check_schema,
    parse_json,
    iter_schema_violations,
)
from nearshelf.llm.tool_calls import format_chats
from tests.llm.support import stored, with_conflicting_columns

SCHEMA = """conv_id bigint, turn bigint, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"""
TOOLS = {
    "add": {
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
        "additionalProperties": False,
    },
    "any": True,
}
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
)


def make_message_turn(conv_id, turn, role, text, *calls):
    return conv_id, turn, role, text, list(calls), None


def make_tool_result_turn(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_result_refs(*call_ids):
    return json.dumps([{"$result": call_id} for call_id in call_ids])


def collect_formatted_chats(spark, turns, **options):
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns, SCHEMA).coalesce(2),
        "origin",
        "calls",
        "json",
        "part",
    )
    return format_chats(turns_df, TOOLS, **options).orderBy("conv_id", "part").collect()


def summarize_messages(record):
    """Summarize each message as its ID (tool call), ``=<call ID>`` (tool result) or its text content."""
    return [
        (
            m["tool_call"]["id"]
            if "tool_call" in m
            else f"={m['tool_call_id']}" if "tool_call_id" in m else m["content"]
        )
        for m in json.loads(record.chat)
    ]


@given(JSON_VALUES)
@settings(deadline=None)
def test_canonical_json_round_trips_and_ignores_input_formatting(value):
    serialized = canonical_json(value)
    assert json.loads(serialized) == value
    assert (
        canonical_json(parse_json(json.dumps(value, indent=2, sort_keys=True)))
        == serialized
    )


def test_canonical_json_normalizes_numbers_key_order_and_escapes():
    assert canonical_json([1.0, -0.0, 4.50, 2e-3, 1e-7, 1e20, 1e21, 1.5e300]) == (
        "[1,0,4.5,0.002,1e-7,100000000000000000000,1e+21,1.5e+300]"
    )
    assert (
        canonical_json({"\ufb33": "\x1f\n", "🙂": "é/", "a": None})
        == '{"a":null,"🙂":"é/","\ufb33":"\\u001f\\n"}'
    )


@pytest.mark.parametrize(
    "text",
    [
        "{",
        '{"a":1,"a":2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 10**5,
    ],
    ids=len,
)
def test_parse_json_rejects_input_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_schema_violations_report_path_and_keyword():
    schema = {
        "properties": {
            "n": {"type": "integer", "maximum": 5},
            "tags": {
                "maxItems": 2,
                "items": {
                    "anyOf": [{"type": "null"}, {"type": "string", "pattern": "^t"}]
                },
            },
            "unit": {"enum": [1, "m"]},
        },
        "required": ["id"],
        "additionalProperties": False,
    }
    value = {"n": 6.5, "tags": ["t1", None, "x"], "unit": True, "other": 1}
    expected = "$.id required, $.n type, $.n maximum, $.other unexpected, $.tags maxItems, $.tags[2] anyOf, $.unit enum"
    assert ", ".join(iter_schema_violations(value, schema, lambda _: False)) == expected
    assert not any(
        iter_schema_violations(
            {"n": 5.0, "unit": 1.0}, schema | {"required": []}, lambda _: False
        )
    )
    with pytest.raises(ValueError, match="multipleOf"):
        check_schema({"items": {"multipleOf": 2}})


def test_schema_validation_supports_refs_and_composition():
    tree_schema = {
        "properties": {
            "size": {"$ref": "#/$defs/a~1size"},
            "children": {"items": {"$ref": "#"}},
        }
    }
    size_schema = {
        "allOf": [{"minimum": 0}, {"not": {"const": 7}}],
        "oneOf": [{"type": "integer"}, {"maximum": 5}],
    }
    schema = tree_schema | {"$defs": {"a/size": size_schema}}
    check_schema(schema)
    value = {
        "size": 2.5,
        "children": [
            {"size": 3},
            {"size": 7},
            {"children": [{"size": -0.5}, {"size": 5.5}]},
        ],
    }
    assert list(iter_schema_violations(value, schema, lambda _: False)) == [
        "$.children[0].size oneOf",
        "$.children[1].size not",
        "$.children[2].children[0].size minimum",
        "$.children[2].children[1].size oneOf",
    ]
    one_of_schema = {
        "oneOf": [{"items": {"type": "string"}}, {"items": {"type": "number"}}]
    }
    assert not any(
        iter_schema_violations([None], one_of_schema, lambda item: item is None)
    )
    for reference in ("#/$defs/missing", "other.json#", "#"):
        with pytest.raises(ValueError, match="no part of its own schema|without end"):
            check_schema({"allOf": [{"$ref": reference}]})


def reference_link_calls(turns, answered_ids):
    """Return a conversation's expected message summaries and faults. Each turn maps call IDs to their dependencies."""
    positions, deps, faults = {}, {}, set()
    for turn, calls in enumerate(turns):
        order = []
        while ready := [
            c
            for c in calls
            if c not in order
            and all(dep in order or dep not in calls for dep in calls[c])
        ]:
            order += ready
        blocked = [call for call in calls if call not in order]
        positions |= {
            call: (turn, step) for step, call in enumerate(order + blocked, 1)
        }
        deps |= calls | dict.fromkeys(blocked, [])
        faults |= {(call, "circular_reference") for call in blocked}

    sort_keys = {}
    while ready := [
        c
        for c in deps
        if c not in sort_keys
        and all(dep in sort_keys or dep not in positions for dep in deps[c])
    ]:
        for call in ready:
            sort_keys[call] = max(
                [
                    (positions[call], 0),
                    *(
                        (sort_keys[dep][0], sort_keys[dep][1] + 1)
                        for dep in deps[call]
                        if dep in positions
                    ),
                ]
            )
    faults |= {(call, "circular_reference") for call in positions.keys() - sort_keys}
    faults |= {
        (call, "unresolved_reference")
        for call in sort_keys
        if set(deps[call]) - positions.keys()
    }
    faults |= {(call, "unanswered") for call in positions.keys() - answered_ids}

    keyed_messages = [
        ((((turn, 0), 0), ()), [f"turn {turn}"]) for turn in range(len(turns))
    ]
    keyed_messages += [
        (
            (sort_keys.get(c, (positions[c], 0)), positions[c]),
            [c, f"={c}"][: 1 + (c in answered_ids)],
        )
        for c in positions
    ]
    return [
        message for _, messages in sorted(keyed_messages) for message in messages
    ], faults


def test_random_conversations_match_reference_and_keep_call_and_result_in_same_record(
    spark,
):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(150):
        call_ids, turns = [f"c{n}" for n in range(rng.randrange(9))], [
            {} for _ in range(4)
        ]
        for call in call_ids:
            rng.choice(turns)[call] = rng.choices(
                [*call_ids, "lost"], k=rng.choice([0, 0, 1, 1, 2])
            )
        answered_ids = {call for call in call_ids if rng.random() < 0.8}
        rows += [
            make_tool_result_turn(conv_id, rng.randrange(400), call)
            for call in sorted(answered_ids)
        ]
        for turn, calls in enumerate(turns):
            tool_calls = (
                (call, "any", make_result_refs(*deps)) for call, deps in calls.items()
            )
            rows.append(
                make_message_turn(
                    conv_id, 100 * turn, "assistant", f"turn {turn}", *tool_calls
                )
            )
        expected[conv_id] = reference_link_calls(turns, answered_ids)

    actual = {conv_id: ([], set()) for conv_id in expected}
    for record in collect_formatted_chats(spark, rows, record_messages=12):
        assert (
            not summarize_messages(record)[0].startswith("=")
            and record.n_messages <= 13
        )
        assert record.part == len(actual[record.conv_id][0]) // 12
        actual[record.conv_id][0].extend(summarize_messages(record))
        actual[record.conv_id][1].update(map(tuple, record.faults))
    assert actual == expected


def test_forward_reference_defers_call_and_deep_arguments_report_too_deep(spark):
    nested_calls = [
        ("shallow", "any", "[" * 120 + "]" * 120),
        ("deep", "any", "[" * 130 + "]" * 130),
    ]
    turns = [
        make_message_turn(
            1, 0, "assistant", "first", ("a", "any", make_result_refs("deep"))
        ),
        make_message_turn(1, 1, "assistant", "then", *nested_calls),
    ]
    (record,) = collect_formatted_chats(
        spark,
        turns
        + [make_tool_result_turn(1, 2, call) for call in ("a", "shallow", "deep")],
        max_depth=125,
    )
    assert summarize_messages(record) == [
        "first",
        "then",
        "shallow",
        "=shallow",
        "deep",
        "=deep",
        "a",
        "=a",
    ]
    assert list(map(tuple, record.faults)) == [("deep", "too_deep")]


def test_long_chain_of_forward_references_reverses_call_order(spark):
    calls = [
        (f"c{turn}", "any", make_result_refs(f"c{turn + 1}") if turn < 11 else "{}")
        for turn in range(12)
    ]
    (record,) = collect_formatted_chats(
        spark,
        [
            make_message_turn(1, turn, "assistant", "next", call)
            for turn, call in enumerate(calls)
        ],
    )
    assert [message for message in summarize_messages(record) if message != "next"] == [
        call[0] for call in reversed(calls)
    ]


def test_results_follow_their_calls_in_dependency_order(spark):
    second_call = ("c2", "add", '{"a": {"$result": "c1"}}')
    first_call = ("c1", "add", '{ "a" : 1.0 }')
    turns = [
        make_tool_result_turn(1, 0, "c2", "2"),
        make_message_turn(1, 1, "user", "add twice"),
        make_message_turn(1, 2, "assistant", "", second_call, first_call),
        make_message_turn(1, 3, "assistant", "it is 2"),
        make_tool_result_turn(1, 900, "c1", "1"),
    ]
    (record,) = collect_formatted_chats(spark, turns + turns)
    assert (record.n_messages, record.n_calls, record.faults) == (6, 2, [])
    assert record.chat == (
        '[{"content":"add twice","role":"user"},'
        '{"role":"assistant","tool_call":{"arguments":{"a":1},"id":"c1","name":"add"}},'
        '{"content":"1","name":"add","role":"tool","tool_call_id":"c1"},'
        '{"role":"assistant","tool_call":{"arguments":{"a":{"$result":"c1"}},"id":"c2","name":"add"}},'
        '{"content":"2","name":"add","role":"tool","tool_call_id":"c2"},'
        '{"content":"it is 2","role":"assistant"}]'
    )


def test_reports_all_faults_without_dropping_messages(spark, limits):
    invalid_calls = (
        ("a", "add", '{"b": 1}'),
        ("b", "nope", None),
        ("c", "any", "{"),
        None,
        (None, "any", ""),
    )
    cyclic_calls = (
        ("a", "any", make_result_refs("b")),
        ("b", "any", make_result_refs("a")),
        ("c", "any", make_result_refs("d")),
    )
    turns = [
        make_message_turn(1, 0, "assistant", "hm", *invalid_calls),
        *(make_tool_result_turn(1, 1, call_id) for call_id in "abc"),
        make_message_turn(2, 0, "assistant", None, *cyclic_calls),
        make_message_turn(
            2,
            1,
            "assistant",
            None,
            ("d", "any", make_result_refs("c")),
            ("a", "any", "1"),
        ),
        *(make_tool_result_turn(2, 2, call_id) for call_id in "abc"),
        make_tool_result_turn(2, 3, "a", "again"),
        make_tool_result_turn(3, 0, "a"),
        make_message_turn(None, None, None, None),
    ]
    with limits(broadcast_bytes=0):
        actual = {
            row.conv_id: (summarize_messages(row), list(map(tuple, row.faults)))
            for row in collect_formatted_chats(spark, turns)
        }
    assert actual[1] == (
        ["hm", "a", "=a", "b", "=b", "c", "=c", None],
        [
            ("a", "invalid_arguments $.a required"),
            ("a", "invalid_arguments $.b unexpected"),
            ("b", "unknown_tool"),
            ("c", "malformed_arguments"),
            (None, "missing_id"),
        ],
    )
    assert actual[2] == (
        ["c", "=c", "a", "=a", "b", "=b", "d", "a", "=a"],
        [
            ("c", "circular_reference"),
            ("a", "circular_reference"),
            ("b", "circular_reference"),
            ("d", "circular_reference"),
            ("d", "unanswered"),
            ("a", "repeated_id"),
            ("a", "repeated_result"),
        ],
    )
    assert actual[3] == (["=a"], [("a", "orphan_result")]) and actual[None] == (
        [""],
        [],
    )


def test_large_conversation_is_split_into_bounded_records(spark):
    texts = [f"turn {turn}" for turn in range(500)] + ["long " * 500_000]
    tied_turns = [make_message_turn(1, 9000, "user", f"tie {i}") for i in range(100)]
    records = collect_formatted_chats(
        spark,
        [make_message_turn(1, turn, "user", text) for turn, text in enumerate(texts)]
        + tied_turns,
        record_messages=40,
    )
    actual_texts = [text for record in records for text in summarize_messages(record)]
    assert actual_texts[:501] == texts and sorted(actual_texts[501:]) == sorted(
        turn[3] for turn in tied_turns
    )
    assert max(record.n_messages for record in records) == 40


def test_conversation_exceeding_task_row_limit_produces_same_records(spark, limits):
    turns = [
        make_message_turn(None, i % 2, "user", f"tie {i % 250}") for i in range(300)
    ]
    turns += [
        make_message_turn(1, None, "assistant", None, (f"c{i}", "any", "1"))
        for i in range(40)
    ]
    turns += [make_tool_result_turn(1, 100 * i, f"c{i}") for i in range(40)] + [
        make_message_turn(2, 0, "user", "alone")
    ] * 2
    with limits(task_rows=100):
        records = collect_formatted_chats(spark, turns, record_messages=30)
    assert records == collect_formatted_chats(spark, turns, record_messages=30)
    assert [record.n_messages for record in records] == [30] * 8 + [10, 30, 30, 20, 1]


def test_empty_input_returns_no_records(spark):
    assert collect_formatted_chats(spark, []) == []


def test_formatted_conversations_query_preserves_all_turns_in_order(spark, small_dir):
    turns = sorted(
        stored(small_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    records = sorted(queries.formatted_conversations(spark, small_dir).collect())
    messages = [
        (record.conv_id, message)
        for record in records
        for message in json.loads(record.chat)
    ]
    assert messages == [
        (row["conv_id"], {"role": row["role"], "content": row["text"]}) for row in turns
    ]
