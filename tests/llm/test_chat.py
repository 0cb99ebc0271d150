"""All chat turns, tools and results in these tests are synthetic."""

import json
import random

import pytest

from rarefit.llm.chat import format_conversations, link_calls
from rarefit.llm.tool_arguments import (
    canonical,
    check_arguments,
    reject_unknown_keywords,
)
from tests.llm.support import collect_by_id, with_conflicting_columns

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 1]},
        "hours": {
            "type": "array",
            "items": {"anyOf": [{"type": "number"}, {"const": "noon"}]},
            "maxItems": 2,
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": WEATHER_SCHEMA, "any": True}


def tables(spark, turns=(), calls=(), results=()):
    schemas = (
        "conv_id long, turn long, role string, text string",
        "conv_id long, turn long, call_id string, name string, arguments string",
        "conv_id long, call_id string, content string",
    )
    dfs = (
        spark.createDataFrame(list(rows), schema)
        for rows, schema in zip((turns, calls, results), schemas)
    )
    return [
        with_conflicting_columns(df, "key", "json", "problems", "part") for df in dfs
    ]


def make_call_refs(*call_ids: str) -> str:
    return json.dumps([{"$ref": call_id} for call_id in call_ids])


@pytest.mark.parametrize(
    ("text", "problems"),
    [
        (
            '{"city": "Oslo", "days": 7.0, "hours": [1.5, "noon"], "unit": {"$ref": "a"}}',
            [],
        ),
        (None, ["required at $.city"]),
        (
            '{"city": "o", "days": 8}',
            ["maximum at $.days", "minLength at $.city", "pattern at $.city"],
        ),
        (
            '{"city": "Oslo", "days": true, "unit": true}',
            ["enum at $.unit", "type at $.days"],
        ),
        (
            '{"city": "Oslo", "hours": [1, 2, "x"]}',
            ["anyOf at $.hours[2]", "maxItems at $.hours"],
        ),
        ('{"city": "Oslo", "z": 0}', ["unexpected at $.z"]),
        ("[]", ["type at $"]),
        *(
            (text, ["malformed_arguments"])
            for text in ("", "{", "NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"')
        ),
        ("[" * 10**5, ["malformed_arguments"]),
    ],
    ids=range(14),
)
def test_validates_arguments_against_schema(text, problems):
    assert check_arguments(text, WEATHER_SCHEMA)[2] == problems


def test_canonicalises_arguments_and_rejects_unknown_schema_keywords():
    json_variants = (
        '{"b": [1.0, 2e0, 0.50], "a": "\\u00e9\\n"}',
        '{ "a":"é\\u000A","b":[1,2,5e-1] }',
    )
    assert {check_arguments(text, True)[0] for text in json_variants} == {
        '{"a":"é\\n","b":[1,2,0.5]}'
    }
    with pytest.raises(ValueError, match="oneOf"):
        reject_unknown_keywords({"properties": {"x": {"oneOf": []}}})


def test_formats_conversation_as_canonical_json_in_dependency_order(spark):
    turns = [
        (1, 2, "assistant", "Rain."),
        (1, 0, "user", 'Weather "here"?\x1f'),
        (1, 1, "assistant", None),
    ]
    calls = [
        (1, 1, "a", "weather", '{"days": 1, "city": {"$ref": "z"}}'),
        (1, 1, "z", "any", None),
    ]
    results = [(1, "a", "wet"), (1, "z", "Oslo")]
    (row,) = format_conversations(
        *tables(spark, turns * 2, calls * 2, results * 2), TOOL_SCHEMAS
    ).collect()
    weather_call = {
        "id": "a",
        "name": "weather",
        "arguments": {"city": {"$ref": "z"}, "days": 1},
    }
    messages = [
        {"role": "user", "content": 'Weather "here"?\x1f'},
        {"role": "assistant", "content": None},
        {"role": "assistant", "tool_call": {"id": "z", "name": "any", "arguments": {}}},
        {"role": "tool", "tool_call_id": "z", "content": "Oslo"},
        {"role": "assistant", "tool_call": weather_call},
        {"role": "tool", "tool_call_id": "a", "content": "wet"},
        {"role": "assistant", "content": "Rain."},
    ]
    assert tuple(row) == (1, 0, 7, 2, [], True, canonical({"messages": messages}))


def test_link_calls_assigns_longest_path_levels_and_reports_all_errors(spark):
    rng, levels, calls = random.Random(0), {}, []
    for call_id in map(str, rng.sample(range(99), 25)):
        dependencies = rng.sample(sorted(levels), min(len(levels), rng.randint(0, 2)))
        levels[call_id] = max(
            (levels[dependency] + 1 for dependency in dependencies), default=0
        )
        calls.append((1, 1, call_id, "any", make_call_refs(*dependencies)))
    error_cases = {
        (1, "ring a", "any", make_call_refs("ring b")): ["circular_reference"],
        (1, "ring b", "any", make_call_refs("ring a")): ["circular_reference"],
        (1, "behind", "any", make_call_refs("ring b")): ["circular_reference"],
        (0, "too early", "any", make_call_refs("later")): ["unresolved_reference"],
        (1, "stranger", "any", make_call_refs("elsewhere")): ["unresolved_reference"],
        (3, "later", "any", make_call_refs("stranger")): [],
        (1, "odd tool", None, "{}"): ["unknown_tool"],
        (1, "twice", "any", "1"): ["conflicting_calls", "conflicting_results"],
    }
    calls += [(1, *call) for call in error_cases]
    results = [
        *((1, call[2], "done") for call in calls),
        (1, "twice", "again"),
        (1, "unasked", "done"),
    ]
    calls += [(1, 1, "twice", "any", "2"), (2, 0, "elsewhere", "any", "{}")]
    actual = collect_by_id(
        link_calls(*tables(spark, (), calls, results)[1:], TOOL_SCHEMAS), "call_id"
    )
    assert {call_id: actual[call_id].level for call_id in levels} == levels and max(
        levels.values()
    ) > 2
    expected = {call[1]: problems for call, problems in error_cases.items()} | {
        call_id: [] for call_id in levels
    }
    expected |= {"unasked": ["orphan_result"], "elsewhere": ["missing_result"]}
    assert {call_id: row.problems for call_id, row in actual.items()} == expected


def test_splits_long_conversations_and_preserves_invalid_rows(spark):
    turns = [(1, turn // 40, "user", f"{turn:04}") for turn in range(250)]
    turns += [
        (None, None, None, None),
        (None, 5, "user", "x" * 2_000_000),
        *[(2, 0, "user", "")] * 150,
    ]
    calls = [(None, 5, None, "any", "1"), (None, 5, None, "any", "2")]
    results = [(None, None, "lost")]
    rows = format_conversations(
        *tables(spark, turns[::-1], calls, results), TOOL_SCHEMAS, max_messages=100
    ).collect()
    parts = {(row.conv_id, row.part): row for row in rows}
    message_counts = {key: row.n_messages for key, row in parts.items()}
    assert message_counts == {
        (1, 0): 100,
        (1, 1): 100,
        (1, 2): 50,
        (2, 0): 1,
        (None, 0): 5,
    }
    contents = [
        message["content"]
        for part in range(3)
        for message in json.loads(parts[1, part].json)["messages"]
    ]
    assert contents == [f"{turn:04}" for turn in range(250)]
    assert parts[None, 0].problems == [
        "missing_result",
        "orphan_result",
        "unknown_role",
    ]
    roles = [message["role"] for message in json.loads(parts[None, 0].json)["messages"]]
    assert roles == ["user", "assistant", "assistant", None, "tool"]


def test_handles_empty_input(spark):
    assert format_conversations(*tables(spark), TOOL_SCHEMAS).count() == 0
