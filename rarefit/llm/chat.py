"""Format conversations with tool calls as canonical JSON for training.

Calls are hash-joined to their results by id and validated against their tool schemas. Within a turn, a call that
depends on another call's result is ordered after that result. Long conversations are indexed across tasks and split
into parts, so they are never held in memory in full.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.llm.frames import aggregate_for_skew_join, with_offsets
from rarefit.llm.tool_arguments import (
    Schema,
    canonical,
    check_arguments,
    reject_unknown_keywords,
)
from rarefit.operators.joins import broadcast_if_small, hint_sort_merge
from rarefit.sources.folders import checkpoint

ROLES = ("system", "user", "assistant", "tool")
MESSAGE_SORT_COLUMNS = ("undated", "turn", "step", "call_id", "json")
STRING_LIST_TYPE = pa.list_(pa.string())
CHECKED_ARGUMENTS_TYPE = pa.struct(
    [("json", pa.string()), ("uses", STRING_LIST_TYPE), ("problems", STRING_LIST_TYPE)]
)


def format_conversations(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: Mapping[str, Schema],
    max_messages: int = 256,
) -> DataFrame:
    """Return one row per conversation ``part`` of at most ``max_messages``, with its ``json``, counts and errors.

    ``turns`` has conv_id, turn, role and text; ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` has conv_id, call_id and content. Other columns are ignored. A turn's message is followed by its calls
    with no dependencies, then their results, then the calls that depend on those, and so on.

    Invalid records are kept and their errors listed in ``problems``; ``valid`` is true if a part has none. Errors are
    those from ``link_calls``, plus ``unknown_role`` for turns. Nulls are serialized as null. Rows are deduplicated.
    Sort ties are broken by call id and text. Messages with a null turn, including orphaned results, sort last. Rows
    with a null conv_id form one conversation. Empty input produces no rows.
    """
    messages = _turn_messages(turns).unionByName(
        _tool_messages(link_calls(calls, results, tools))
    )
    grouped = _with_part(messages, max_messages).groupBy("conversation", "part")
    parts = grouped.agg(
        F.array_sort(
            F.collect_set(F.struct(*MESSAGE_SORT_COLUMNS, "is_call", "problems"))
        ).alias("messages")
    )
    problems = F.array_sort(F.array_distinct(F.flatten("messages.problems")))
    return parts.select(
        "conversation.conv_id",
        "part",
        F.size("messages").cast("bigint").alias("n_messages"),
        F.size(F.array_remove("messages.is_call", False))
        .cast("bigint")
        .alias("n_calls"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
        F.format_string('{"messages":[%s]}', F.array_join("messages.json", ",")).alias(
            "json"
        ),
    )


def link_calls(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Join calls to results, one row per conversation and call id, with its topological ``level`` and ``problems``.

    The level is the length of the call's longest dependency chain within its turn. Possible problems are
    ``missing_result``, ``orphan_result``, ``conflicting_calls``, ``conflicting_results`` (the minimum conflicting
    row is kept), ``unknown_tool``, ``malformed_arguments``, each schema violation, ``unresolved_reference`` (no such
    call in this or an earlier turn) and ``circular_reference``. Null call ids never match.
    """
    for schema in tools.values():
        reject_unknown_keywords(schema)

    @F.arrow_udf("json string, uses array<string>, problems array<string>")
    def validate_arguments(names: pa.Array, arguments: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), arguments.to_pylist())
        return pa.array(
            [check_arguments(text, tools.get(name)) for name, text in pairs],
            CHECKED_ARGUMENTS_TYPE,
        )

    deduped_calls = _deduplicate_by_call_key(
        calls,
        "call",
        F.col("turn").cast("bigint").alias("turn"),
        _as_valid_utf8("name"),
        _as_valid_utf8("arguments"),
    )
    deduped_results = _deduplicate_by_call_key(
        results, "result", _as_valid_utf8("content")
    )
    validated_calls = deduped_calls.withColumn(
        "checked", validate_arguments("call.name", "call.arguments")
    )
    joined = checkpoint(
        validated_calls.hint("shuffle_hash").join(deduped_results, "key", "full")
    )

    problems = _collect_problems(
        missing_result=F.col("result").isNull(),
        orphan_result=F.col("call").isNull(),
        conflicting_calls=F.col("call_conflict"),
        conflicting_results=F.col("result_conflict"),
        unresolved_reference=F.col("unresolved"),
        circular_reference=F.col("circular"),
    )
    return joined.join(
        hint_sort_merge(_resolve_dependencies(joined)), "key", "left"
    ).select(
        *("key.conv_id", "key.call_id", "call.turn", "call.name"),
        F.col("checked.json").alias("arguments"),
        "result.content",
        F.col("call").isNotNull().alias("has_call"),
        F.col("result").isNotNull().alias("has_result"),
        F.coalesce("level", F.lit(0)).alias("level"),
        F.concat(problems, F.coalesce("checked.problems", F.array())).alias("problems"),
    )


def _as_valid_utf8(name: str) -> Column:
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def _call_key(conv_id: Column, call_id: Column, surrogate_id: Column) -> Column:
    return F.struct(
        conv_id.alias("conv_id"),
        call_id.alias("call_id"),
        surrogate_id.cast("bigint").alias("spare"),
    )


def _deduplicate_by_call_key(df: DataFrame, name: str, *fields: Column) -> DataFrame:
    """Keep the minimum struct of ``fields`` per key and flag conflicts. Null call ids get a surrogate key."""
    surrogate_id = F.when(F.col("call_id").isNull(), F.xxhash64(F.lit(name), *fields))
    key = _call_key(F.col("conv_id"), _as_valid_utf8("call_id"), surrogate_id)
    keyed = df.select(key.alias("key"), F.struct(*fields).alias("row"))
    return keyed.groupBy("key").agg(
        F.min("row").alias(name),
        (F.min("row") != F.max("row")).alias(f"{name}_conflict"),
    )


def _collect_problems(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _resolve_dependencies(calls: DataFrame) -> DataFrame:
    """Return the ``level`` and the ``unresolved`` and ``circular`` flags for calls that reference other calls.

    Runs Kahn's algorithm on all conversations at once. Each iteration drops edges to calls with no pending
    dependencies, so a call's level is the last iteration in which it has an edge. Edges that are never dropped are
    part of a cycle or depend on one.
    """
    exploded = calls.select("key", "call.turn", F.explode("checked.uses").alias("used"))
    sources = exploded.select(
        "key",
        "turn",
        _call_key(F.col("key.conv_id"), F.col("used"), F.lit(None)).alias("needs"),
    )
    targets = calls.filter("call IS NOT NULL").selectExpr(
        "key AS needs", "call.turn AS its_turn", "true AS known"
    )
    references = sources.join(hint_sort_merge(targets), "needs", "left")
    unresolved = references.filter(
        "(known AND (its_turn <=> turn OR its_turn < turn)) IS NOT TRUE"
    )
    statuses = [
        unresolved.selectExpr(
            "key", "0 AS level", "true AS unresolved", "false AS circular"
        )
    ]

    edges = checkpoint(
        references.filter("known AND its_turn <=> turn").select("key", "needs")
    )
    prev_edge_count = None
    while edge_count := edges.count():
        has_cycle = edge_count == prev_edge_count
        level = len(statuses)
        statuses.append(
            edges.selectExpr(
                "key",
                f"{level} AS level",
                "false AS unresolved",
                f"{has_cycle} AS circular",
            )
        )
        if has_cycle:
            break
        pending_calls = aggregate_for_skew_join(edges, "key").withColumnRenamed(
            "key", "needs"
        )
        edges = checkpoint(edges.join(pending_calls, "needs", "semi"))
        prev_edge_count = edge_count
    max_exprs = (
        F.max(name).alias(name) for name in ("level", "unresolved", "circular")
    )
    return checkpoint(
        reduce(DataFrame.unionByName, statuses).groupBy("key").agg(*max_exprs)
    )


def _quote_column(name: str) -> Column:
    @F.arrow_udf("string")
    def quote(texts: pa.Array) -> pa.Array:
        return pa.array(map(canonical, texts.to_pylist()), pa.string())

    return quote(_as_valid_utf8(name))


def _message_columns(
    step: Column, call_id: Column, json: Column, is_call: bool, problems: Column
) -> list[Column]:
    columns = {
        "conversation": F.struct("conv_id"),
        "undated": F.col("turn").isNull(),
        "turn": F.col("turn").cast("bigint"),
        "step": step,
        "call_id": call_id,
        "json": json,
        "is_call": F.lit(is_call),
        "problems": problems,
    }
    return [value.alias(name) for name, value in columns.items()]


def _turn_messages(turns: DataFrame) -> DataFrame:
    json = F.format_string(
        '{"content":%s,"role":%s}', _quote_column("text"), _quote_column("role")
    )
    problems = _collect_problems(
        unknown_role=F.col("role").isNull() | ~F.col("role").isin(*ROLES)
    )
    return turns.select(*_message_columns(F.lit(-1), F.lit(""), json, False, problems))


def _tool_messages(linked_calls: DataFrame) -> DataFrame:
    call_id = _quote_column("call_id")
    problems = F.col("problems")
    step = 2 * F.col("level")
    call = F.format_string(
        '{"role":"assistant","tool_call":{"arguments":%s,"id":%s,"name":%s}}',
        "arguments",
        call_id,
        _quote_column("name"),
    )
    result = F.format_string(
        '{"content":%s,"role":"tool","tool_call_id":%s}',
        _quote_column("content"),
        call_id,
    )
    message_pair = F.array(
        F.when(
            F.col("has_call"),
            F.struct(*_message_columns(step, F.col("call_id"), call, True, problems)),
        ),
        F.when(
            F.col("has_result"),
            F.struct(
                *_message_columns(step + 1, F.col("call_id"), result, False, problems)
            ),
        ),
    )
    return checkpoint(
        linked_calls.select(message_pair.alias("both")).select(
            F.inline(F.array_compact("both"))
        )
    )


def _with_part(messages: DataFrame, max_messages: int) -> DataFrame:
    """Add a ``part`` column. Only conversations that exceed ``max_messages`` are sorted and numbered."""
    counts = messages.groupBy("conversation").count()
    oversized = broadcast_if_small(
        checkpoint(counts.filter(F.col("count") > max_messages).select("conversation"))
    )
    messages_to_split = messages.join(oversized, "conversation", "semi").distinct()
    numbered = with_offsets(
        messages_to_split, MESSAGE_SORT_COLUMNS, F.lit(1), "place", by=["conversation"]
    )
    chunked = numbered.withColumn("part", F.expr(f"place div {max_messages}")).drop(
        "place"
    )
    return (
        messages.join(oversized, "conversation", "anti")
        .withColumn("part", F.lit(0).cast("bigint"))
        .unionByName(chunked)
    )
