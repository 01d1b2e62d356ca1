"""Checks variant columns against JSON Schemas, by turning a schema into a column expression."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, Any]

# How the canonical JSON text of each type starts, or reads as a whole.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": r"^-?\d",
    "integer": r"^-?\d+(\.0)?$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}

# Keywords that bound a number, a text's length or an array's size, and the test that breaks each.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_CHECKED = frozenset(
    """type enum const pattern required properties additionalProperties items uniqueItems allOf
    anyOf oneOf not $ref""".split()
)
_REMARKS = {"$schema", "title", "description", "default", "examples", "format"}
_DEFINITIONS = ("$defs", "definitions")


def _is(kind: str, value: Column) -> Column:
    return F.to_json(value).rlike(_TYPE_PATTERNS[kind])


def _as(kind: str, value: Column) -> Column:
    return F.try_variant_get(value, "$", kind)


def _is_among(value: Column, options: Iterable[Any]) -> Column:
    return F.to_json(value).isin(
        [F.to_json(F.parse_json(F.lit(json.dumps(o)))) for o in options]
    )


def _broken_rules(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Each rule on the value itself, with the condition under which it is broken."""
    keys = F.map_keys(_as("map<string,variant>", value))
    if "type" in schema:
        kinds = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", ~F.to_json(value).rlike(
            "|".join(_TYPE_PATTERNS[kind] for kind in kinds)
        )
    if "enum" in schema:
        yield "enum", ~_is_among(value, schema["enum"])
    if "const" in schema:
        yield "const", ~_is_among(value, [schema["const"]])
    if schema.get("uniqueItems"):
        items = F.transform(_as("array<variant>", value), lambda item: F.to_json(item))
        yield "uniqueItems", F.array_size(F.array_distinct(items)) < F.array_size(items)
    if "pattern" in schema:
        yield "pattern", _is("string", value) & ~_as("string", value).rlike(
            schema["pattern"]
        )
    for name in schema.get("required", ()):
        yield f"required {name}", ~F.array_contains(keys, name)
    if schema.get("additionalProperties") is False:
        known = list(schema.get("properties", ()))
        yield "additionalProperties", F.exists(keys, lambda key: ~key.isin(known))
    measures = {
        "number": _as("double", value),
        "string": F.length(_as("string", value)),
        "array": F.array_size(_as("array<variant>", value)),
    }
    for keyword, (kind, breaks) in _BOUNDS.items():
        if keyword in schema:
            yield keyword, _is(kind, value) & breaks(measures[kind], schema[keyword])


def _broken_choices(
    value: Column, schema: Schema, check: Callable[[Column, Schema], Column]
) -> Iterator[tuple[str, Column]]:
    """Each rule on how many of some other schemas the value fits, and when it is broken."""

    def fitting(options: Sequence[Schema]) -> Column:
        if not options:
            raise ValueError("anyOf and oneOf need at least one schema")
        fits = ((F.size(check(value, option)) == 0).cast("int") for option in options)
        return F.when(value.isNotNull(), sum(fits))

    if "anyOf" in schema:
        yield "anyOf", fitting(schema["anyOf"]) == 0
    if "oneOf" in schema:
        yield "oneOf", fitting(schema["oneOf"]) != 1
    if "not" in schema:
        yield "not", fitting([schema["not"]]) == 1


def _violations(
    value: Column, schema: Schema, path: str, named: Mapping[str, Schema]
) -> Column:
    def check(part: Column, inner: Schema, step: str = "") -> Column:
        return _violations(part, inner, path + step, named)

    def check_each(parts: Column, inner: Schema, step: str) -> Column:
        each = F.transform(parts, lambda part: check(part, inner, step))
        return F.coalesce(F.array_distinct(F.flatten(each)), F.array())

    if unknown := set(schema).difference(_CHECKED, _BOUNDS, _REMARKS, _DEFINITIONS):
        raise ValueError(f"Unsupported at {path}: {sorted(unknown)}")
    rules = (*_broken_rules(value, schema), *_broken_choices(value, schema, check))
    texts = (F.when(broken, f"{path}: {rule}") for rule, broken in rules)
    found = [F.array_compact(F.array(F.lit(None).cast("string"), *texts))]
    found += [check(value, inner) for inner in schema.get("allOf", ())]

    fields = _as("map<string,variant>", value)
    properties = schema.get("properties", {})
    for name, inner in properties.items():
        found.append(check(F.try_element_at(fields, F.lit(name)), inner, f".{name}"))
    if isinstance(schema.get("additionalProperties"), Mapping):
        others = F.map_filter(fields, lambda key, _: ~key.isin(list(properties)))
        found.append(
            check_each(F.map_values(others), schema["additionalProperties"], ".*")
        )
    if "items" in schema:
        found.append(check_each(_as("array<variant>", value), schema["items"], "[]"))
    if reference := schema.get("$ref"):
        if reference not in named:
            raise ValueError(f"Unknown or recursive reference at {path}: {reference}")
        rest = {name: inner for name, inner in named.items() if name != reference}
        found.append(_violations(value, named[reference], path, rest))
    return F.concat(*found)


def violations(value: Column, schema: Schema) -> Column:
    """An array of texts such as `$.days: maximum`, one for each rule that `value` breaks.

    An absent value, which is a SQL null, breaks none. `$ref` may name the schema's own definitions.
    A recursive reference or an unsupported keyword raises ValueError rather than letting all pass.
    """
    named = {
        f"#/{section}/{name}": inner
        for section in _DEFINITIONS
        for name, inner in schema.get(section, {}).items()
    }
    return _violations(value, schema, "$", named)
