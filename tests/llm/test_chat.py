"""Tests for tool-call linking and canonical JSON serialisation. All chat turns are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.chat import link_tool_calls, serialise
from forecourt.llm.json_schema import violations
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_clashing_columns

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "find": {
        "type": "object",
        "properties": {"q": {"type": "string"}},
        "required": ["q"],
    }
}


def call(call_id, name="find", **arguments):
    body = json.dumps({"name": name, "id": call_id, "arguments": arguments})
    return f"<tool_call>{body}</tool_call>"


def result(call_id, content="ok"):
    return "tool", json.dumps({"id": call_id, "content": content})


def format_chats(spark, rows, **size_limits):
    linked_df = link_tool_calls(
        with_clashing_columns(create_local_dataframe(spark, rows, MESSAGES_SCHEMA)),
        TOOLS,
    )
    return (
        serialise(linked_df, **size_limits)
        .orderBy("conv_id", "first_turn", "piece")
        .collect()
    )


def to_message_rows(chats):
    return [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(chats)
        for turn, message in enumerate(turns)
    ]


def extract_messages(parts):
    return [message for part in parts for message in json.loads(part.json)["messages"]]


def test_orders_calls_by_dependency_and_results_after_calls(spark, either_size):
    calls_text = call("b", z=[1, {"y": 2, "x": None}], q="${a}") + call("a", q="")
    turns = [
        (" User", 'Say "é"'),
        ("assistant", f"Looking.\n{calls_text}"),
        result("b", {"y": 1, "x": 2}),
        ("user", "Well?"),
        result("a"),
    ]
    [row] = format_chats(spark, to_message_rows([turns])[::-1] * 2)
    calls = [
        {"id": "a", "name": "find", "arguments": {"q": ""}},
        {
            "id": "b",
            "name": "find",
            "arguments": {"q": "${a}", "z": [1, {"x": None, "y": 2}]},
        },
    ]
    expected = [
        {"role": "user", "content": 'Say "é"'},
        {"role": "assistant", "content": "Looking.", "tool_calls": calls},
        {"role": "tool", "content": "ok", "name": "find", "tool_call_id": "a"},
        {
            "role": "tool",
            "content": '{"x":2,"y":1}',
            "name": "find",
            "tool_call_id": "b",
        },
        {"role": "user", "content": "Well?"},
    ]
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    assert row.json == json.dumps({"messages": expected}, **canonical_options)
    assert (row.n_messages, row.n_calls, row.errors, row.valid) == (5, 2, [], True)


def test_reports_each_error_without_dropping_messages(spark):
    def make_assistant_turn(*calls):
        return "assistant", "".join(calls)

    valid_call = make_assistant_turn(call("a", q="x"))
    tool_result = result("a")
    cyclic_calls = make_assistant_turn(call("a", q="${b}"), call("b", q="${a}"))
    cases = [
        ([make_assistant_turn(call("a", q=1)), tool_result], ["$.q: type"]),
        ([make_assistant_turn(call("a", "fly")), tool_result], ["unknown_tool"]),
        ([valid_call], ["missing_result"]),
        ([tool_result, ("tool", "not json"), ("tool", None)], ["orphan_result"]),
        ([valid_call, tool_result, result("a", "again")], ["duplicate_result"]),
        ([valid_call, tool_result, valid_call], ["duplicate_call_id"]),
        ([cyclic_calls, tool_result, result("b")], ["cyclic_dependency"]),
        (
            [
                make_assistant_turn(call("b", q="${a}")),
                result("b"),
                valid_call,
                tool_result,
            ],
            ["unmet_dependency"],
        ),
        (
            [
                valid_call,
                tool_result,
                make_assistant_turn(call("b", q="${a}")),
                result("b"),
            ],
            [],
        ),
        (
            [make_assistant_turn('<tool_call>{"id": "a", "na')],
            ["malformed_call", "missing_result"],
        ),
        ([("narrator", "x"), (None, None)], ["unknown_role"]),
    ]
    rows = format_chats(spark, to_message_rows(turns for turns, _ in cases))
    assert [(row.n_messages, row.errors) for row in rows] == [
        (len(turns), errors) for turns, errors in cases
    ]


def test_topologically_sorts_random_call_graph(spark):
    rng = random.Random(1)
    dependencies = {str(n): rng.sample(range(n), min(n, 2)) for n in range(120)}
    calls = [
        call(n, q=" ".join(f"${{{dep}}}" for dep in dependencies[n]))
        for n in dependencies
    ]
    rng.shuffle(calls)
    [message] = extract_messages(
        format_chats(spark, [(1, 0, "assistant", "".join(calls))])
    )
    positions = {
        tool_call["id"]: index for index, tool_call in enumerate(message["tool_calls"])
    }
    assert all(
        positions[str(dep)] < positions[n]
        for n in dependencies
        for dep in dependencies[n]
    )


def test_sorts_thousands_of_calls_in_one_message(spark):
    independent_ids = [f"free-{n}" for n in range(5000)]
    calls_text = call("loop", q="${loop}") + call("last", q="${free-4999}")
    calls_text += "".join(call(call_id, q="") for call_id in independent_ids)
    [message] = extract_messages(
        format_chats(spark, to_message_rows([[("assistant", calls_text)]]))
    )
    assert [tool_call["id"] for tool_call in message["tool_calls"]] == [
        *independent_ids,
        "last",
        "loop",
    ]


def test_splits_long_conversations_with_tied_turns_into_bounded_parts(spark):
    rows = [(1, turn, "user", f"turn {turn}") for turn in range(100)]
    rows += [(1, 55, "user", f"tie {n}") for n in range(400)]
    parts = format_chats(spark, rows, turns_per_part=10, crowd=20)
    assert max(part.n_messages for part in parts) <= 40
    assert extract_messages(parts) == extract_messages(format_chats(spark, rows))


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 1_000_000]
    messages = extract_messages(
        format_chats(spark, [(None, None, "user", text) for text in texts])
    )
    assert sorted(message["content"] for message in messages) == sorted(
        {t or "" for t in texts}
    )
    assert format_chats(spark, []) == []


def test_plain_conversations_round_trip(spark, dealer_dir):
    rows = sorted(
        read_table_rows(dealer_dir, "conversations"),
        key=lambda r: (r["conv_id"], r["turn"]),
    )
    parts = (
        queries.conversation_json(spark, dealer_dir)
        .orderBy("conv_id", "first_turn")
        .collect()
    )
    assert extract_messages(parts) == [
        {"content": row["text"], "role": row["role"]} for row in rows
    ]


def test_schema_validation_checks_nested_fields(spark):
    stop_schema = {
        "type": "object",
        "required": ["at"],
        "properties": {"at": {"pattern": "^[A-Z]+$"}},
    }
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "days": {"type": "integer", "minimum": 1, "maximum": 7},
            "unit": {"enum": ["km", 1]},
            "note": {"type": ["string", "null"], "maxLength": 2},
            "stops": {"type": "array", "minItems": 1, "items": stop_schema},
        },
    }
    cases = {
        '{"days": 7.0, "unit": 1, "note": null, "stops": [{"at": "AB"}]}': [],
        '{"days": "9", "unit": "1"}': ["$.days: type", "$.unit: enum"],
        '{"days": 0.5, "note": "abc"}': [
            "$.days: type",
            "$.days: minimum",
            "$.note: maxLength",
        ],
        '{"stops": [], "x": 1}': ["$: additionalProperties", "$.stops: minItems"],
        '{"stops": [{}, {"at": "a"}]}': [
            "$.stops[]: required at",
            "$.stops[].at: pattern",
        ],
        "[]": ["$: type"],
    }
    df = create_local_dataframe(spark, [(text,) for text in cases], "text string")
    assert (
        dict(df.select("text", violations(F.parse_json("text"), schema)).collect())
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations(F.col("text"), {"oneOf": []})
    with pytest.raises(ValueError, match="patternProperties"):
        violations(F.col("text"), {"patternProperties": {}})


def test_schema_validation_supports_composition_and_refs(spark):
    schema = {
        "$defs": {
            "size": {"type": "number", "exclusiveMinimum": 0, "exclusiveMaximum": 9}
        },
        "properties": {
            "maybe": {"anyOf": [{"$ref": "#/$defs/size"}, {"type": "null"}]},
            "either": {"oneOf": [{"type": "integer"}, {"$ref": "#/$defs/size"}]},
            "word": {"allOf": [{"type": "string"}, {"not": {"const": "no"}}]},
            "tags": {"uniqueItems": True},
        },
        "additionalProperties": {"$ref": "#/$defs/size"},
    }
    cases = {
        "{}": [],
        '{"maybe": null, "either": 20, "word": "yes", "tags": [1, "1"], "other": 8.5}': [],
        '{"maybe": 3, "either": 0.5, "tags": "aa"}': [],
        '{"maybe": 0, "either": 3}': ["$.maybe: anyOf", "$.either: oneOf"],
        '{"either": "3", "word": "no"}': ["$.either: oneOf", "$.word: not"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2, "a": 1}]}': ["$.tags: uniqueItems"],
        '{"word": 1, "other": 9}': ["$.word: type", "$.*: exclusiveMaximum"],
    }
    df = create_local_dataframe(spark, [(text,) for text in cases], "text string")
    assert (
        dict(df.select("text", violations(F.parse_json("text"), schema)).collect())
        == cases
    )

    tree_ref = {"$ref": "#/$defs/tree"}
    with pytest.raises(ValueError, match="recursive"):
        violations(
            F.parse_json("text"), tree_ref | {"$defs": {"tree": {"items": tree_ref}}}
        )
