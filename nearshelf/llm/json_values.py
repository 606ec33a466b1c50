"""Strict parsing, canonical serialisation and schema validation of JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from json.encoder import encode_basestring
from urllib.parse import unquote

type Json = None | bool | int | float | str | list[Json] | dict[str, Json]

MAX_DEPTH = 100

# JSON Schema keywords that bound a number or a string or array length, mapped to (JSON type, comparison).
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_COMBINATOR_KEYWORDS = ("allOf", "anyOf", "oneOf")
_SCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
_SUBSCHEMA_KEYWORDS = {
    *_COMBINATOR_KEYWORDS,
    *_SCHEMA_MAP_KEYWORDS,
    "$ref",
    "not",
    "items",
    "additionalProperties",
}
_SUPPORTED_KEYWORDS = {
    *_LIMIT_KEYWORDS,
    *_SUBSCHEMA_KEYWORDS,
    "type",
    "enum",
    "const",
    "pattern",
    "required",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


class MaxDepthExceededError(ValueError):
    """The text may be valid JSON, but its nesting exceeds the allowed depth or the interpreter's recursion limit."""


def parse_json(text: str, max_depth: int = MAX_DEPTH) -> Json:
    """Parse JSON nested at most ``max_depth`` levels deep. Raise ``ValueError`` if it has no unique canonical form."""

    def reject_duplicate_keys(pairs: list[tuple[str, Json]]) -> Json:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return obj

    try:
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
        if any(depth > max_depth for _, depth in iter_nested_values(value)):
            raise MaxDepthExceededError
        canonical_json(value).encode()
    except RecursionError:
        raise MaxDepthExceededError from None
    return value


def iter_nested_values(value: Json, depth: int = 0) -> Iterator[tuple[Json, int]]:
    """Yield a value and all of its nested values, each with its depth."""
    yield value, depth
    if isinstance(value, list | dict):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_nested_values(child, depth + 1)


def canonical_json(value: Json) -> str:
    """Serialise a value according to RFC 8785, except that integers beyond 53 bits keep full precision."""
    match value:
        case str():
            return encode_basestring(value)
        case float():
            return _format_number(value)
        case list():
            return f"[{','.join(map(canonical_json, value))}]"
        case dict():
            keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
            return f"{{{','.join(f'{encode_basestring(key)}:{canonical_json(value[key])}' for key in keys)}}}"
    return json.dumps(value)


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError("not a finite number")
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if value == 0 or 1e-6 <= abs(value) < 1e21 else "e")


def _resolve_ref(reference: str, root: Json) -> Json:
    """Resolve a JSON Pointer such as ``#/$defs/unit`` against the root schema."""
    base, *tokens = unquote(reference).split("/")
    try:
        node = {"#": root}[base]
        for token in tokens:
            node = node[
                (
                    int(token)
                    if isinstance(node, list)
                    else token.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise ValueError(f"{reference} names no part of its own schema") from None
    return node


def check_schema(schema: Json) -> None:
    """Reject a schema with a broken reference or a keyword that ``iter_schema_violations`` would silently ignore."""
    visited = set()

    def check_subschema(subschema: Json, ancestor_ids: frozenset[int]) -> None:
        """Check recursively. ``ancestor_ids`` tracks the schemas already applied to the same value, to detect cycles."""
        if id(subschema) in ancestor_ids:
            raise ValueError("a schema refers to itself without end")
        if isinstance(subschema, bool):
            return
        if unsupported := set(subschema) - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
            raise ValueError(
                f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
            )
        ref_target = (
            _resolve_ref(subschema["$ref"], schema) if "$ref" in subschema else True
        )
        for child in (
            ref_target,
            subschema.get("not", True),
            *(
                branch
                for keyword in _COMBINATOR_KEYWORDS
                for branch in subschema.get(keyword, ())
            ),
        ):
            check_subschema(child, ancestor_ids | {id(subschema)})
        if id(subschema) not in visited:
            visited.add(id(subschema))
            named_schemas = (
                child
                for keyword in _SCHEMA_MAP_KEYWORDS
                for child in subschema.get(keyword, {}).values()
            )
            for child in (
                subschema.get("items", True),
                subschema.get("additionalProperties", True),
                *named_schemas,
            ):
                check_subschema(child, frozenset())

    check_subschema(schema, frozenset())


def iter_schema_violations(
    value: Json, schema: Json, is_exempt: Callable[[Json], bool]
) -> Iterator[str]:
    """Yield a ``path keyword`` string for each JSON Schema violation in a value.

    A value for which ``is_exempt`` returns true is a placeholder for an unknown value, so it may have any
    type. A value that contains a placeholder does not fail ``not``, or ``oneOf`` for multiple matches.
    """

    def validate(value: Json, subschema: Json, path: str) -> Iterator[str]:
        if subschema is False:
            yield f"{path} unexpected"
        if isinstance(subschema, bool) or is_exempt(value):
            return

        def count_matches(branches: list[Json]) -> int:
            return sum(not any(validate(value, branch, path)) for branch in branches)

        def has_no_placeholders() -> bool:
            return not any(is_exempt(nested) for nested, _ in iter_nested_values(value))

        yield from (
            f"{path} {keyword}" for keyword in _iter_violated_keywords(value, subschema)
        )
        for child_schema in (
            _resolve_ref(subschema["$ref"], schema) if "$ref" in subschema else True,
            *subschema.get("allOf", ()),
        ):
            yield from validate(value, child_schema, path)
        if "anyOf" in subschema and count_matches(subschema["anyOf"]) == 0:
            yield f"{path} anyOf"
        if (
            "oneOf" in subschema
            and (n_matches := count_matches(subschema["oneOf"])) != 1
            and (n_matches == 0 or has_no_placeholders())
        ):
            yield f"{path} oneOf"
        if (
            "not" in subschema
            and count_matches([subschema["not"]])
            and has_no_placeholders()
        ):
            yield f"{path} not"
        if isinstance(value, list):
            for idx, item in enumerate(value):
                yield from validate(
                    item, subschema.get("items", True), f"{path}[{idx}]"
                )
        elif isinstance(value, dict):
            yield from (
                f"{path}.{key} required"
                for key in subschema.get("required", ())
                if key not in value
            )
            for key in sorted(value):
                child_schema = subschema.get("properties", {}).get(
                    key, subschema.get("additionalProperties", True)
                )
                yield from validate(value[key], child_schema, f"{path}.{key}")

    return validate(value, schema, "$")


def _iter_violated_keywords(value: Json, schema: dict) -> Iterator[str]:
    json_type = _TYPE_NAMES[type(value)]
    matching_types = (
        {json_type, "integer"}
        if json_type == "number" and value == int(value)
        else {json_type}
    )
    allowed_types = schema.get("type", json_type)
    if matching_types.isdisjoint(
        [allowed_types] if isinstance(allowed_types, str) else allowed_types
    ):
        yield "type"
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield "enum"
    if "const" in schema and canonical_json(value) != canonical_json(schema["const"]):
        yield "const"
    if json_type == "string" and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    magnitude = len(value) if json_type in ("string", "array") else value
    for keyword, (target_type, within_limit) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and json_type == target_type
            and not within_limit(magnitude, schema[keyword])
        ):
            yield keyword
