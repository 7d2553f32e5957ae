"""SQL expressions for lookups in an event's key/value parameter array.

They avoid higher-order functions so that they remain eligible for whole-stage code generation.
"""

from __future__ import annotations

from touchpath.functions.sql_text import quoted


def param(key: str, value_field: str = "string_value") -> str:
    """Return SQL that extracts ``value_field`` from the first entry with this key, or null if the key is absent."""
    return f"get(event_params, int(array_position(event_params.key, {quoted(key)})) - 1).value.{value_field}"


def has_duplicate_param(key: str) -> str:
    """Return a SQL predicate that detects a duplicate key by checking if its first and last positions differ."""
    pos_from_start = f"array_position(event_params.key, {quoted(key)})"
    pos_from_end = f"array_position(reverse(event_params.key), {quoted(key)})"
    return f"coalesce({pos_from_start} + {pos_from_end} between 1 and size(event_params.key), false)"
