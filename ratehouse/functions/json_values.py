"""Strict parsing of semi-structured JSON. Inputs passed as strings are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    equal_null,
    expr,
    from_json,
    lit,
    regexp_like,
    when,
)

from ratehouse.functions.casts import from_text

# Spark accepts single quotes and unquoted NaN by default; neither is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The number grammar from RFC 8259.
JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

# Maps each column type to the JSON type it accepts, as reported by `schema_of_variant`.
JSON_KINDS = {
    "string": "STRING",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
}


def is_json_object(text: str) -> Column:
    """Check whether the entire string is exactly one JSON object. Return false for null.

    `from_json` ignores content after the first value, so the input is wrapped in an array whose second and last
    element must parse as a sentinel. The sentinel is a hash of the input, so the input cannot spoof it.
    """
    sentinel_sql = f"string(xxhash64({text}))"
    wrapped_json = expr(
        f"""concat('[', {text}, ',{{"_end":"', {sentinel_sql}, '"}}]')"""
    )
    trailing_elements = F.slice(
        from_json(wrapped_json, "array<struct<_end: string>>", STRICT_JSON_OPTIONS),
        2,
        2,
    )
    starts_with_brace = expr(rf"{text} RLIKE r'\A\s*\{{'")
    return when(
        starts_with_brace,
        equal_null(trailing_elements, expr(f"array(struct({sentinel_sql} AS _end))")),
    ).otherwise(False)


def parse_json_object(text: str, schema: str) -> Column:
    """Parse the top-level fields declared in `schema`, returning null if the input is not exactly one JSON object."""
    return when(
        is_json_object(text), from_json(expr(text), schema, STRICT_JSON_OPTIONS)
    )


def typed_value(variant: str, data_type: str) -> Column:
    """Extract a variant as `data_type`, returning null if its JSON type does not match or its value is out of range."""
    is_expected_type = f"schema_of_variant({variant}) = '{JSON_KINDS[data_type]}'"
    return expr(f"if({is_expected_type}, try_cast({variant} AS {data_type}), NULL)")


def cast_value(variant: str, data_type: str) -> Column:
    """Cast a variant to `data_type` if the conversion is lossless, such as 978 to a string or "2" to a number."""
    is_scalar = f"substring_index(schema_of_variant({variant}), '<', 1) NOT IN ('ARRAY', 'OBJECT')"
    return from_text(f"if({is_scalar}, try_cast({variant} AS string), NULL)", data_type)


def escape_overflow_strings(text: str) -> str:
    """Return SQL that prepends a space to JSON string values that `parse_json_number` would mistake for an overflow."""

    def build_escape_pattern(literal: str) -> str:
        return "".join(rf"(?:\\?{char}|\\u(?i:{ord(char):04x}))" for char in literal)

    pattern = rf"""(:\s*")(?={build_escape_pattern('"')}{build_escape_pattern("-")}?{build_escape_pattern('Infinity"')}")"""
    return rf"if(contains({text}, '\\'), regexp_replace({text}, r'{pattern}', '$1 '), {text})"


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number as a double, returning null for any other input."""
    # Spark's parser returns numbers that overflow a double as these literals, including the quotation marks.
    is_overflow = array_contains(lit(['"Infinity"', '"-Infinity"']), text)
    number = coalesce(
        when(regexp_like(text, lit(JSON_NUMBER_PATTERN)), text),
        when(is_overflow, btrim(text, lit('"'))),
    )
    return number.cast("double")


def distinct_entries(map_expr: str) -> Column:
    """Return an object's (key, value) entries in document order; duplicate keys keep their first position and last value.

    Deduplication is sort-based, so the cost is O(n log n) even for very large documents.
    """
    return expr(f"""
        CASE WHEN size(array_distinct(map_keys({map_expr}))) = size({map_expr}) THEN map_entries({map_expr})
        ELSE transform(
            array(sort_array(transform(map_entries({map_expr}), (e, i) -> struct(e.key, i AS place, e.value)))),
            by_key -> transform(
                sort_array(zip_with(
                    filter(by_key, (e, i) -> e.key IS DISTINCT FROM get(by_key, i - 1).key),
                    filter(by_key, (e, i) -> e.key IS DISTINCT FROM get(by_key, i + 1).key),
                    (earliest, latest) -> struct(earliest.place, earliest.key, latest.value))),
                e -> struct(e.key, e.value)))[0]
        END""")
