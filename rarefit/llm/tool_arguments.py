"""Canonical JSON serialization and JSON Schema validation of tool call arguments.

An argument of the form ``{"$ref": "<call id>"}`` refers to the result of another call and matches any schema.
"""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

REFERENCE = "$ref"
TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}

# Maps each keyword to the types it applies to and the comparison that the value (or its length) must satisfy.
BOUNDS = {
    "minimum": ((int, float), operator.ge),
    "maximum": ((int, float), operator.le),
    "exclusiveMinimum": ((int, float), operator.gt),
    "exclusiveMaximum": ((int, float), operator.lt),
    "minLength": ((str,), operator.ge),
    "maxLength": ((str,), operator.le),
    "minItems": ((list,), operator.ge),
    "maxItems": ((list,), operator.le),
}
VALIDATED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "anyOf",
}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def canonical(value: Any) -> str:
    """Serialize to compact JSON with keys sorted by code point and only the escapes that JSON requires."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def reject_unknown_keywords(schema: Schema) -> None:
    """Raise ``ValueError`` on unsupported keywords, which would otherwise let invalid arguments pass silently."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - VALIDATED_KEYWORDS - BOUNDS.keys() - ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    direct_subschemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *direct_subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        reject_unknown_keywords(subschema)


def check_arguments(
    text: str | None, schema: Schema | None
) -> tuple[str, list[str], list[str]]:
    """Validate the arguments and return their canonical JSON, the referenced call IDs and any validation errors.

    Null ``text`` means no arguments. Text that is not strict JSON is preserved as a single JSON string.
    ``schema`` is None for an unknown tool.
    """
    errors = ["unknown_tool"] if schema is None else []
    try:
        value = (
            {}
            if text is None
            else json.loads(
                text, parse_float=_parse_number, object_pairs_hook=_parse_object
            )
        )
        serialized = canonical(value).encode().decode()
        return (
            serialized,
            sorted(set(_iter_references(value))),
            errors or sorted(_iter_violations(value, schema, "$")),
        )
    except (ValueError, RecursionError):
        return canonical(text), [], ["malformed_arguments", *errors]


def _parse_number(text: str) -> int | float:
    """Parse a number, normalizing integral floats so that 1.0 and 1 serialize identically."""
    number = float(text)
    return (
        int(number)
        if math.isfinite(number) and number.is_integer() and abs(number) < 2**53
        else number
    )


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE), str)
    )


def _iter_references(value: Any) -> Iterator[str]:
    if _is_reference(value):
        yield value[REFERENCE]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(child)


def _iter_violations(value: Any, schema: Schema, path: str) -> Iterator[str]:
    """Yield each schema violation as "<keyword> at <path>"."""
    if schema is False:
        yield f"unexpected at {path}"
    if isinstance(schema, bool) or _is_reference(value):
        return
    yield from (
        f"{keyword} at {path}"
        for keyword, rule in schema.items()
        if not _satisfies_keyword(value, keyword, rule)
    )
    if isinstance(value, dict):
        yield from (
            f"required at {path}.{name}"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, child in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from _iter_violations(child, subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, child in enumerate(value):
            yield from _iter_violations(
                child, schema.get("items", True), f"{path}[{index}]"
            )


def _satisfies_keyword(value: Any, keyword: str, rule: Any) -> bool:
    if keyword == "type":
        allowed = [rule] if isinstance(rule, str) else rule
        return TYPE_NAMES[type(value)] in allowed or (
            type(value) is int and "number" in allowed
        )
    if keyword in ("enum", "const"):
        options = rule if keyword == "enum" else [rule]
        return any(
            value == option and isinstance(value, bool) == isinstance(option, bool)
            for option in options
        )
    if keyword == "pattern":
        return not isinstance(value, str) or bool(re.search(rule, value))
    if keyword == "anyOf":
        return any(not any(_iter_violations(value, option, "")) for option in rule)
    types, compare = BOUNDS.get(keyword, ((), None))
    return type(value) not in types or compare(
        len(value) if isinstance(value, str | list) else value, rule
    )
