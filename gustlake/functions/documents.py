"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array with its own hash as a sentinel second element. The sentinel is parsed at that
position only if the input is exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    map_values,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from gustlake.schemas import Schema, to_ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Characters allowed before a document: a byte order mark and JSON whitespace.
LEADING_TRIM_CHARS = "\ufeff \t\r\n"
# Match a string's opening quote, with a lookahead for content that starts like an object or array.
OPENING_QUOTE_PATTERN = r'"(?<!\\")'
BRACKET_LOOKAHEAD = r"(?=(?: |\\u0020)*+(?:[{\[]|\\u00[57][bB]))"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _wrap_with_sentinel(
    text: Column, prefix: str = '{"seal":', suffix: str = "}"
) -> Column:
    sentinel = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(f",{prefix}"), sentinel, lit(f"{suffix}]"))


def parse_object(text: Column, schema: Schema) -> Column:
    """Parse a complete JSON object into a struct, or null if invalid. Mistyped fields are null."""
    parsed = from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{to_ddl(schema)}, seal bigint>>",
        STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(
        parsed, lambda pair: when(get(pair, 1)["seal"] == xxhash64(text), pair[0])
    )


def split_records(text: Column) -> Column:
    """Split a complete JSON array or object of any size into record strings, or null if invalid.

    Records are the objects in a top-level array, or in a wrapper object whose only field is an
    array. Any other object is a single record.

    When parsing to a string type, Spark returns both an object's JSON text and a string's content
    as plain strings. To distinguish them, string values that start with a bracket are escaped with
    an extra leading space.
    """

    def split_array(document: Column) -> Column:
        sentinel = xxhash64(document).cast("string")
        parsed = from_json(
            _wrap_with_sentinel(document, "[", "]"),
            "array<array<string>>",
            STRICT_JSON_OPTIONS,
        )
        return _evaluate_once(
            parsed, lambda pair: when(get(get(pair, 1), 0) == sentinel, pair[0])
        )

    def split_object(document: Column) -> Column:
        def unwrap_records(pair: Column) -> Column:
            last_value = try_element_at(map_values(pair[0]), lit(-1))
            is_wrapper = (
                size(array_distinct(map_keys(pair[0]))) == 1
            ) & last_value.startswith("[")
            records = when(
                is_wrapper, from_json(last_value, "array<string>")
            ).otherwise(array(document))
            return when(
                get(pair, 1)["seal"] == xxhash64(document).cast("string"), records
            )

        return _evaluate_once(
            from_json(
                _wrap_with_sentinel(document),
                "array<map<string, string>>",
                STRICT_JSON_OPTIONS,
            ),
            unwrap_records,
        )

    def extract_elements(document: Column) -> Column:
        array_case = when(document.startswith("["), split_array(document))
        return array_case.when(document.startswith("{"), split_object(document))

    escaped = regexp_replace(
        ltrim(text, lit(LEADING_TRIM_CHARS)),
        OPENING_QUOTE_PATTERN + BRACKET_LOOKAHEAD,
        '" ',
    )
    return F.filter(
        _evaluate_once(escaped, extract_elements),
        lambda element: element.startswith("{"),
    )


def parse_record(record: Column, schema: Schema) -> Column:
    """Parse a record from :func:`split_records` into a struct. Duplicate keys use the last value.

    A type mismatch nulls only the affected field. Arrays are left as JSON strings for
    :func:`first_object`, because a mistyped element would corrupt the fields that follow it.
    """
    field_types = {
        name: "string" if data_type.startswith("array") else data_type
        for name, data_type in schema.items()
    }
    return from_json(record, to_ddl(field_types))


def first_object(array_json: Column, data_type: str) -> Column:
    """Parse a JSON array's first element as ``data_type``, or null if it is not an object."""
    first_element = get(
        from_json(when(array_json.startswith("["), array_json), "array<string>"), 0
    )

    def parse_element(element: Column) -> Column:
        unescaped = regexp_replace(
            element, f"{OPENING_QUOTE_PATTERN} {BRACKET_LOOKAHEAD}", '"'
        )
        return from_json(when(element.startswith("{"), unescaped), data_type)

    return _evaluate_once(first_element, parse_element)
