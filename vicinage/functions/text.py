"""Column expressions over text: tokenization, templates and strict JSON parsing."""

import math
import re
from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnan,
    isnotnull,
    json_array_length,
    length,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

NULL_TEXT = "None"

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_FIXED_POINT_PATTERN = re.compile(r"\.(\d+)f")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_text(text: Column | str) -> Column:
    """Return whether the text is non-null and non-empty; whitespace counts as text."""
    return isnotnull(text) & (length(text) > 0)


def all_equal(column_values: Mapping[str, object]) -> Column:
    """Return whether every named column equals its given value. Supports predicate pushdown."""
    condition = lit(True)
    for name, value in column_values.items():
        condition &= col(name) == value
    return condition


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order."""
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number to `decimals` decimal places, rounding its exact binary value."""
    number = number.cast("double")
    pattern = f"0.{'0' * decimals}" if decimals else "0"
    return (
        when(isnan(number), "nan")
        .when(number == math.inf, "inf")
        .when(number == -math.inf, "-inf")
        .otherwise(call_function("format_number", number, lit(pattern)))
    )


def template_fields(template: str) -> list[str]:
    """Return the column names referenced by a template."""
    return [name for _, name, _, _ in Formatter().parse(template) if name]


def render_template(template: str, null_text: str = NULL_TEXT) -> Column:
    """Fill `{column}` and `{column:.3f}` placeholders, for prompts, labels and links.

    Values are neither escaped nor trimmed, and nulls are rendered as `null_text`.
    """
    parts = []
    for literal, name, format_spec, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(coalesce(_format_column(name, format_spec), lit(null_text)))
    return concat(*parts)


def render_prompt(template: str, null_text: str = NULL_TEXT) -> Column:
    """Render like `render_template`, but preserve nulls if the template is exactly `{column}`."""
    fields = template_fields(template)
    if len(fields) == 1 and template == f"{{{fields[0]}}}":
        return col(fields[0]).cast("string")
    return render_template(template, null_text)


def _format_column(name: str, format_spec: str | None) -> Column:
    if not format_spec:
        return col(name).cast("string")
    precision_match = _FIXED_POINT_PATTERN.fullmatch(format_spec)
    if precision_match is None:
        raise ValueError(
            f"unsupported format {format_spec!r} for {name!r}; use one like '.3f'"
        )
    return format_fixed_point(col(name), int(precision_match[1]))


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse text that is exactly one complete JSON value; return null for anything else.

    `from_json` ignores trailing content after the first value, so the text is wrapped in an
    envelope whose last field is only reached if the whole input was parsed. Trailing content
    that looks like extra envelope fields is rejected by the single-element array check.
    """
    envelope = concat(lit('[{"value":'), text, lit(',"complete":true}]'))
    parsed = from_json(
        envelope,
        f"array<struct<value: {data_type}, complete: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    value = get(
        transform(parsed, lambda entry: when(entry["complete"], entry["value"])), 0
    )
    return when(json_array_length(concat(lit("["), text, lit("]"))) == 1, value)
