"""Links tool calls to their results and serialises conversations as canonical JSON.

The input has one row per message: conv_id, turn, role and text. An assistant calls a tool with
`<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>`, and an argument references
another call's result with `${call_id}`. Messages with the `tool` role contain
`{"id": ..., "content": ...}`. Implemented entirely with built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.json_schema import Schema, violations
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import union_by_name

ROLES = ("system", "user", "assistant", "tool")

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_REFERENCE_PATTERN = r"\$\{([^${}]+)\}"

_MESSAGE_KEYS = ["conv_id", "turn", "message"]
_CALL_KEYS = ["conv_id", "id"]


def _active_flags(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def _parse_tool_call(body: Column, number: Column) -> Column:
    """Parse a tool call into a struct, sorting JSON keys and removing insignificant whitespace.

    Arguments may also be given as a JSON-encoded string.
    """
    call = F.try_parse_json(body)
    arguments = F.to_json(
        F.try_parse_json(F.try_variant_get(call, "$.arguments", "string"))
    )
    references = F.regexp_extract_all(
        F.coalesce(arguments, F.lit("")), F.lit(_REFERENCE_PATTERN)
    )
    return F.struct(
        number.alias("number"),
        F.try_variant_get(call, "$.id", "string").alias("id"),
        F.try_variant_get(call, "$.name", "string").alias("name"),
        arguments.alias("arguments"),
        F.when(arguments.isNull(), body).alias("raw"),
        F.array_distinct(references).alias("needs"),
    )


def _sort_topologically(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm.

    In the returned struct, `done` holds the sorted calls and `waiting` those blocked by a cycle.
    """

    def process_level(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.coalesce(F.arrays_overlap(call.needs, state.ids), F.lit(False))

        blocked = F.filter(state.waiting, is_blocked)
        next_state = F.struct(
            F.concat(
                state.done, F.filter(state.waiting, lambda call: ~is_blocked(call))
            ).alias("done"),
            blocked.alias("waiting"),
            blocked["id"].alias("ids"),
            F.size(state.done).alias("done_before"),
        )
        # F.aggregate cannot exit early, so pass the state through once a level resolves no calls.
        return F.when(F.size(state.done) > state.done_before, next_state).otherwise(
            state
        )

    initial_state = F.struct(
        F.slice(calls, 1, 0).alias("done"),
        calls.alias("waiting"),
        calls["id"].alias("ids"),
        F.lit(-1).alias("done_before"),
    )
    return F.aggregate(calls, initial_state, process_level)


def _extract_tool_calls(call_messages: DataFrame) -> DataFrame:
    """Return one row per tool call, with its topological `rank` within the message."""
    bodies = F.regexp_extract_all("text", F.lit(_TOOL_CALL_PATTERN))
    parsed = call_messages.select(
        *_MESSAGE_KEYS, F.transform(bodies, _parse_tool_call).alias("calls")
    ).distinct()
    ordered = parsed.select(
        *_MESSAGE_KEYS, F.inline(F.array(_sort_topologically(F.col("calls"))))
    )
    calls = ordered.selectExpr(
        *_MESSAGE_KEYS,
        "size(done) AS sound",
        "posexplode(concat(done, waiting)) AS (rank, call)",
    )
    return calls.selectExpr(
        *_MESSAGE_KEYS,
        "rank",
        "call.*",
        "rank >= sound AS cyclic",
        "(turn, message, rank) AS place",
    )


def _validate_arguments(tool_schemas: Mapping[str, Schema]) -> Column:
    errors = F.when(
        F.expr("id IS NULL OR arguments IS NULL"), F.lit(["malformed_call"])
    )
    for name, schema in tool_schemas.items():
        errors = errors.when(F.col("name") == name, violations(F.col("value"), schema))
    return errors.otherwise(F.lit(["unknown_tool"]))


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first `call` and first `result` for each call ID in a conversation."""
    calls_and_results = union_by_name(
        [
            calls.selectExpr(*_CALL_KEYS, "place AS call", "name"),
            results.selectExpr(*_CALL_KEYS, "(turn, message) AS result"),
        ]
    )
    return (
        calls_and_results.dropna(subset="id")
        .groupBy(*_CALL_KEYS)
        .agg(
            F.min("call").alias("call"),
            F.min_by("name", "call").alias("tool"),
            F.min("result").alias("result"),
        )
    )


def _validate_tool_calls(
    calls: DataFrame, links: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return the `tool_calls` JSON and validation `errors` for each message with tool calls."""
    linked = lookup_join(calls, links, _CALL_KEYS, null_safe=["conv_id"])
    link_errors = _active_flags(
        duplicate_call_id=F.col("call") != F.col("place"),
        missing_result=F.col("result").isNull(),
        cyclic_dependency=F.col("cyclic"),
    )
    canonical_json = F.to_json(
        F.struct(F.col("value").alias("arguments"), "id", "name", "raw")
    )
    validated = linked.withColumn("value", F.try_parse_json("arguments")).select(
        *_MESSAGE_KEYS,
        F.struct("rank", canonical_json.alias("json")).alias("entry"),
        F.concat(_validate_arguments(tool_schemas), link_errors).alias("errors"),
    )

    dependencies = calls.select(*_MESSAGE_KEYS, F.explode("needs").alias("id"))
    unresolved = lookup_join(
        dependencies, links, _CALL_KEYS, null_safe=["conv_id"]
    ).filter("call IS NULL OR (call.turn, call.message) > (turn, message)")
    unresolved = unresolved.select(
        *_MESSAGE_KEYS, F.lit(["unmet_dependency"]).alias("errors")
    )
    json_array_sql = (
        "concat('[', array_join(sort_array(collect_list(entry)).json, ','), ']')"
    )
    return (
        union_by_name([validated, unresolved])
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            F.expr(f"{json_array_sql} AS tool_calls"),
            F.expr("flatten(collect_set(errors)) AS errors"),
        )
    )


def _reorder_tool_results(results: DataFrame, links: DataFrame) -> DataFrame:
    """Move each call's first result to follow the calling message. Leave other results in place."""
    linked = lookup_join(results, links, _CALL_KEYS, null_safe=["conv_id"])
    is_first_result = "result = (turn, message)"
    should_move = f"call IS NOT NULL AND {is_first_result}"
    return linked.select(
        "conv_id",
        F.expr(f"if({should_move}, call.turn, turn) AS turn"),
        F.expr(f"if({should_move}, call.message, message) AS message"),
        F.expr(f"if({should_move}, call.rank + 1, 0) AS step"),
        "role",
        "content",
        F.col("tool").alias("name"),
        F.col("id").alias("tool_call_id"),
        _active_flags(
            orphan_result=F.col("call").isNull(),
            duplicate_result=~F.expr(is_first_result),
        ).alias("errors"),
    )


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return (conv_id, turn, message, step, json, n_calls, errors) for each distinct message.

    Sorting by the first four columns gives the canonical order. Messages within a turn are ordered
    by role and then by text hash, and null turns sort first. A message's tool calls are sorted in
    dependency order, and their results immediately follow the message in the same order.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments. `json` is compact, with
    sorted keys and no null fields. Invalid messages are kept and flagged in `errors`, for example
    for an unknown role, a schema violation or an orphan result. Null text is treated as empty, null
    conv_ids form a single conversation, duplicate rows count once, and other columns are ignored.
    """
    role = F.lower(F.trim("role"))
    text = F.coalesce("text", F.lit(""))
    # The message ID packs three role bits above a hash, and is also the sort key within a turn.
    role_rank = F.coalesce(F.array_position(F.lit(list(ROLES)), role), F.lit(0))
    message_id = F.shiftleft(role_rank, 60) + F.shiftrightunsigned(
        F.xxhash64(role, text), 4
    )
    normalised = messages.select(
        "conv_id",
        "turn",
        message_id.alias("message"),
        role.alias("role"),
        text.alias("text"),
    )
    has_tool_call = F.expr("role <=> 'assistant' AND contains(text, '<tool_call>')")
    is_result = F.expr("role <=> 'tool'")
    results = normalised.filter(is_result).selectExpr(
        *_MESSAGE_KEYS,
        "role",
        "try_variant_get(try_parse_json(text), '$.id', 'string') AS id",
        "coalesce(try_variant_get(try_parse_json(text), '$.content', 'string'), text) AS content",
    )
    calls = materialize(_extract_tool_calls(normalised.filter(has_tool_call)))
    links = materialize(_match_calls_to_results(calls, results))

    text_without_calls = F.regexp_replace("text", _TOOL_CALL_PATTERN, "")
    call_messages = normalised.filter(has_tool_call).withColumn(
        "content", F.btrim(text_without_calls, F.lit(" \n"))
    )
    call_messages = lookup_join(
        call_messages.drop("text"),
        _validate_tool_calls(calls, links, tool_schemas),
        _MESSAGE_KEYS,
        "inner",
        _MESSAGE_KEYS,
    )
    text_messages = normalised.filter(~has_tool_call & ~is_result).withColumnRenamed(
        "text", "content"
    )
    is_known_role = F.coalesce(F.col("role").isin(*ROLES), F.lit(False))
    text_messages = text_messages.withColumn(
        "errors", _active_flags(unknown_role=~is_known_role)
    )

    fields = "content, name, role, tool_call_id, parse_json(tool_calls) AS tool_calls"
    return union_by_name(
        [text_messages, call_messages, _reorder_tool_results(results, links)]
    ).selectExpr(
        *_MESSAGE_KEYS,
        "coalesce(step, 0) AS step",
        f"to_json(struct({fields})) AS json",
        "coalesce(json_array_length(tool_calls), 0) AS n_calls",
        "sort_array(array_distinct(errors)) AS errors",
    )


def serialise(
    linked_messages: DataFrame, turns_per_part: int = 512, crowd: int = 4096
) -> DataFrame:
    """Serialise linked messages into conversation JSON.

    Returns (conv_id, first_turn, piece, json, n_messages, n_calls, errors, valid).

    To bound row size, each conversation produces one row per range of `turns_per_part` turn
    numbers; most fit in a single row. A range with more than `crowd` messages is split further by
    turn and into pieces. Sort by first_turn and piece to reconstruct the conversation.
    """
    keys = ["conv_id", "first_turn"]
    bucketed = linked_messages.withColumn(
        "first_turn", F.expr(f"turn - pmod(turn, {turns_per_part})")
    )
    oversized_ranges = materialize(
        bucketed.groupBy(*keys).count().filter(F.col("count") > crowd)
    )
    piece_index = F.floor(F.col("message") / 2.0**60 * F.ceil(F.col("count") / crowd))
    chunked = lookup_join(bucketed, oversized_ranges, keys, null_safe=keys).withColumns(
        {
            "first_turn": F.expr("if(count IS NULL, first_turn, turn)"),
            "piece": F.coalesce(piece_index, F.lit(0)),
        }
    )
    entries = F.collect_set(
        F.struct("turn", "message", "step", "json", "n_calls", "errors")
    )
    parts = chunked.groupBy(*keys, "piece").agg(F.sort_array(entries).alias("entries"))
    return parts.selectExpr(
        *keys,
        "piece",
        """concat('{"messages":[', array_join(entries.json, ','), ']}') AS json""",
        "size(entries) AS n_messages",
        "aggregate(entries.n_calls, 0, (total, n) -> total + n) AS n_calls",
        "sort_array(array_distinct(flatten(entries.errors))) AS errors",
        "size(flatten(entries.errors)) = 0 AS valid",
    )
