"""Strict JSON parsing."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# Randomized to prevent injection: with a known name, crafted input could close the wrapper array and replace it.
_WRAPPER_FIELD = f"items_{secrets.token_hex(8)}"


def parse_object(text: Column | str, sql_type: str) -> Column:
    """Parse ``text`` as a struct or map of ``sql_type``; null unless it is exactly one JSON object of that type.

    Plain ``from_json`` stops after the first value, so it accepts trailing text and silently drops the second of
    two concatenated records. Wrapping the text in an array forces the parser to continue, detecting both in one pass.
    Text that does not start with a brace is rejected without parsing.
    """
    text = F.col(text) if isinstance(text, str) else text
    starts_with_brace = text.startswith("{") | text.rlike(r"^[ \t\r\n]++\{")
    wrapped = F.when(
        starts_with_brace, F.concat(F.lit(f'{{"{_WRAPPER_FIELD}":['), text, F.lit("]}"))
    )
    parsed = F.from_json(
        wrapped,
        f"{_WRAPPER_FIELD} array<{sql_type}>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), _extract_single_item)[0]


def _extract_single_item(parsed: Column) -> Column:
    items = parsed[_WRAPPER_FIELD]
    return F.when(parsed["damage"].isNull() & (F.size(items) == 1), items[0])


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, regardless of its fields."""
    return parse_object(text, "struct<any_field string>").isNotNull()


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per reference.
    It does not push through a generator.
    """
    return F.explode(F.array(expr))
