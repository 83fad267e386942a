"""Convert chat logs with tool calls to validated, canonical JSON using only built-in Spark functions.

A log has one row ``(conv_id, turn, role, text)`` per message. For two roles, the text is JSON:

- ``tool_call``: ``{"id": ..., "name": ..., "arguments": {...}, "depends_on": [ids]}``. The arguments may also be
  a JSON-encoded string, and ``depends_on`` is optional.
- ``tool``: ``{"id": ..., "content": ...}``, the result of the call with that id in the same conversation.

Joins and ordering use ids and turn numbers, keyed by conversation and call, so no step requires a conversation
to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    parse_json,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tastegrid.llm.json_schema import parse_schema, schema_errors
from tastegrid.operators.numbering import number_within_groups
from tastegrid.operators.sizing import broadcast_if_small, union_all
from tastegrid.workspace import checkpoint_as_parquet

CALL, RESULT = "tool_call", "tool"
MAX_MESSAGES_PER_PART = 512
HOT_CONVERSATION_ROWS = 10_000

_CALL_JOIN_KEYS = ["conversation", "call_id"]
_MAX_TURN = 2**63 - 1


def _get_body_field(name: str, data_type: str = "string") -> Column:
    return try_variant_get("body", f"$.{name}", data_type).alias(name)


def _parse_dependencies() -> Column:
    dependency_ids = coalesce(
        _get_body_field("depends_on", "array<string>"),
        array(_get_body_field("depends_on")),
    )
    return sort_array(array_distinct(array_compact(dependency_ids))).alias("depends_on")


def _position_after(place: Column) -> Column:
    """Return the sort position immediately after ``place`` and before any later logged message."""
    return place.withField("delay", place.delay + 1)


def _result_position() -> Column:
    """Return the sort position of a call's result, or the position right after the call if it has no result."""
    return greatest(_position_after(col("place")), "answered")


def _parse_messages(turns: DataFrame) -> DataFrame:
    """Return messages with their ``logged`` sort position and, for calls and results, ``body`` and ``call_id``."""
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    return turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        struct(
            turn.alias("turn"),
            xxhash64("role", "text").alias("tie"),
            lit(0).alias("delay"),
        ).alias("logged"),
        when(col("role").isin(CALL, RESULT), try_parse_json("text")).alias("body"),
        "turn",
        "role",
        "text",
    ).withColumn("call_id", _get_body_field("id"))


def _join_calls_to_results(messages: DataFrame) -> DataFrame:
    """Deduplicate calls and results by call id, keeping the earliest, and hash-join each call to its result."""
    earliest = F.min(
        struct(
            col("logged").alias("place"),
            _get_body_field("name").alias("tool"),
            _parse_dependencies(),
        )
    )
    by_role = messages.filter(isnotnull("call_id")).groupBy(*_CALL_JOIN_KEYS, "role")
    deduplicated = checkpoint_as_parquet(
        by_role.agg(earliest.alias("first"), count("*").alias("n"))
    )
    calls, results = (
        deduplicated.filter(col("role") == role) for role in (CALL, RESULT)
    )
    calls = calls.select(*_CALL_JOIN_KEYS, "first.*", col("n").alias("n_calls"))
    results = results.select(
        *_CALL_JOIN_KEYS,
        col("first.place").alias("answered"),
        col("n").alias("n_results"),
    )
    return calls.join(results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")


def _order_by_dependencies(calls: DataFrame) -> DataFrame:
    """Move each call's ``place`` after the results it depends on, and flag ``unknown`` or ``cyclic`` dependencies.

    Each iteration updates only the dependents of calls that just moved, so an already ordered log takes one iteration
    regardless of dependency depth. Each update tracks its path and never revisits a call, so cycles terminate.
    """
    edges = calls.select(
        *_CALL_JOIN_KEYS, "place", "answered", explode("depends_on").alias("need")
    )
    dep_keys = ["conversation", col("call_id").alias("need")]
    frontier = calls.withColumn("path", array("call_id"))
    positions = [calls.select(*_CALL_JOIN_KEYS, "place")]
    while True:
        update = struct(
            _position_after(_result_position()).alias("place"), "path"
        ).alias("push")
        candidates = edges.join(
            frontier.select(*dep_keys, update), ["conversation", "need"]
        )
        should_move = (col("push.place") > col("place")) & ~array_contains(
            "push.path", col("call_id")
        )
        updates = (
            candidates.filter(should_move)
            .groupBy(*_CALL_JOIN_KEYS, "answered")
            .agg(F.max("push").alias("push"))
        )
        path = array_append("push.path", col("call_id")).alias("path")
        frontier = checkpoint_as_parquet(
            updates.select(*_CALL_JOIN_KEYS, "answered", "push.place", path)
        )
        if not frontier.count():
            break
        positions.append(frontier.select(*_CALL_JOIN_KEYS, "place"))

    final_positions = (
        union_all(positions).groupBy(_CALL_JOIN_KEYS).agg(F.max("place").alias("place"))
    )
    ordered = checkpoint_as_parquet(
        calls.drop("place").join(final_positions, _CALL_JOIN_KEYS)
    )
    deps = ordered.select(
        *_CALL_JOIN_KEYS, "place", explode("depends_on").alias("need")
    )
    joined = deps.join(
        ordered.select(*dep_keys, _result_position().alias("finished")),
        ["conversation", "need"],
        "left",
    )
    is_unknown = isnull("finished")
    is_cyclic = col("finished") >= col("place")
    flag_aggs = [
        bool_or(is_unknown).alias("unknown"),
        bool_or(is_cyclic).alias("cyclic"),
    ]
    dep_errors = (
        joined.filter(is_unknown | is_cyclic).groupBy(_CALL_JOIN_KEYS).agg(*flag_aggs)
    )
    return ordered.drop("depends_on", "answered").join(
        dep_errors, _CALL_JOIN_KEYS, "left"
    )


def _parse_tool_schemas(tools: DataFrame) -> DataFrame:
    """Return one ``(called, schema)`` row per tool, with a broadcast hint if the result is small."""
    schemas = tools.groupBy(col("name").alias("called")).agg(
        F.min("parameters").alias("parameters")
    )
    size_bytes = octet_length(concat_ws("", "called", "parameters"))
    n_tools, mean_bytes = schemas.agg(count("*"), avg(size_bytes)).first()
    parsed = schemas.select("called", parse_schema("parameters").alias("schema"))
    return broadcast_if_small(parsed, n_tools, row_bytes=64 + 2 * int(mean_bytes or 0))


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize the fields to compact JSON with sorted keys. Spark also keeps the keys inside variants sorted."""
    return to_json(
        struct(*(fields[key].alias(key) for key in sorted(fields))),
        {"ignoreNullFields": "false"},
    )


def _build_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _select_rendered(
    messages: DataFrame, place: Column, message: Column, problems: Column
) -> DataFrame:
    rendered_cols = [
        place.alias("place"),
        message.alias("message"),
        problems.alias("problems"),
    ]
    return messages.select(
        "conversation.conv_id", "logged", "turn", "role", "call_id", *rendered_cols
    )


def _render_plain_messages(messages: DataFrame) -> DataFrame:
    message = _to_canonical_json(role=col("role"), content=col("text"))
    return _select_rendered(
        messages,
        col("logged"),
        message,
        _build_flags(malformed=col("role").isin(CALL, RESULT)),
    )


def _render_tool_messages(
    messages: DataFrame, calls: DataFrame, schemas: DataFrame
) -> DataFrame:
    is_call = col("role") == CALL
    arguments = coalesce(
        try_parse_json(_get_body_field("arguments")),
        _get_body_field("arguments", "variant"),
        parse_json(lit("{}")),
    )
    joined = (
        messages.drop("text")
        .join(calls, _CALL_JOIN_KEYS, "left")
        .withColumns(
            {
                "called": when(is_call, _get_body_field("name")),
                "arguments": when(is_call, arguments),
            }
        )
        .join(schemas, "called", "left")
    )
    call = struct(
        "arguments",
        _parse_dependencies(),
        _get_body_field("id"),
        _get_body_field("name"),
    )
    call_json = _to_canonical_json(role=lit("assistant"), tool_call=call)
    result_json = _to_canonical_json(
        role=col("role"),
        content=_get_body_field("content", "variant"),
        name=col("tool"),
        tool_call_id=col("call_id"),
    )
    call_flags = _build_flags(
        repeated_id=col("n_calls") > 1,
        unanswered=isnull("n_results"),
        unknown_dependency=col("unknown"),
        cyclic_dependency=col("cyclic"),
        unknown_tool=isnull("schema"),
    )
    call_problems = concat(call_flags, schema_errors(col("arguments"), col("schema")))
    result_problems = _build_flags(
        repeated_id=col("n_results") > 1, orphan_result=isnull("n_calls")
    )
    return _select_rendered(
        joined,
        place=greatest(
            "logged",
            when(is_call, col("place")).otherwise(_position_after(col("place"))),
        ),
        message=when(is_call, call_json).otherwise(result_json),
        problems=when(is_call, call_problems).otherwise(result_problems),
    )


def format_messages(
    turns: DataFrame, tools: DataFrame, hot_rows: int = HOT_CONVERSATION_ROWS
) -> DataFrame:
    """Return ``(conv_id, position, turn, role, call_id, message, problems)`` per row, ignoring extra input columns.

    ``tools (name, parameters)`` holds a JSON Schema per tool; for duplicate names, the lexicographically smallest
    schema is used. ``position`` is 1-based and follows turn order, except that a result is moved after its call and
    a call after the results it depends on. ``message`` is compact JSON with sorted keys.

    No rows are dropped. ``problems`` lists schema violations and any of ``malformed`` (invalid JSON or missing id; the
    text is kept as content), ``repeated_id``, ``unanswered``, ``orphan_result``, ``unknown_tool`` (or an unparseable
    schema), ``unknown_dependency`` and ``cyclic_dependency`` (on the call where the cycle was broken).

    Rows with a null ``conv_id`` form one conversation, and null turns sort last. A hash of role and text breaks ties
    between equal turns, duplicate rows are kept, and a null role or text becomes JSON null. To handle skew,
    conversations with more than ``hot_rows`` messages are numbered across multiple tasks.
    """
    messages = _parse_messages(turns)
    calls = checkpoint_as_parquet(
        _order_by_dependencies(checkpoint_as_parquet(_join_calls_to_results(messages)))
    )
    plain_messages = _render_plain_messages(messages.filter(isnull("call_id")))
    tool_messages = _render_tool_messages(
        messages.filter(isnotnull("call_id")), calls, _parse_tool_schemas(tools)
    )
    order = {"position": ["place", "logged"]}
    numbered = number_within_groups(
        plain_messages.union(tool_messages),
        ["conv_id"],
        order,
        hot_rows,
        same_keys=turns,
    )
    return numbered.select(
        "conv_id", "position", "turn", "role", "call_id", "message", "problems"
    )


def pack_conversations(
    messages: DataFrame, part_messages: int = MAX_MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate formatted messages into ``{"messages":[...]}`` JSON documents.

    Returns ``(conv_id, part, n_messages, n_calls, problems, json)``. To bound row size, a conversation with more than
    ``part_messages`` messages is split into parts, numbered from 0. ``problems`` holds the sorted, distinct problems
    of each part.
    """
    if part_messages < 1:
        raise ValueError(f"a part must hold at least one message, got {part_messages}")
    sorted_messages = sort_array(collect_list(struct("position", "message")))["message"]
    return messages.groupBy(
        "conv_id", floor((col("position") - 1) / part_messages).alias("part")
    ).agg(
        count("*").alias("n_messages"),
        count_if(col("role") == CALL).alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit('{"messages":['), array_join(sorted_messages, ","), lit("]}")).alias(
            "json"
        ),
    )
