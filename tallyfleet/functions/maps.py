"""Helpers for the tag, field and settings map columns, and for nested literals."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_map(entries: Mapping[str, Any]) -> Column:
    """Build a map column with literal keys. Values may be literals or columns."""
    return F.create_map(*[F.lit(item) for entry in entries.items() for item in entry])


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal, which is cheap to build and plan regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def drop_null_values(map_col: Column) -> Column:
    """Drop map entries with null values. A null map becomes an empty map."""
    return F.coalesce(
        F.map_filter(map_col, lambda _, value: value.isNotNull()), F.create_map()
    )


def merge_maps(base: Column, overrides: Column) -> Column:
    """Merge two maps, with `overrides` taking precedence on duplicate keys."""
    return F.map_concat(
        F.map_filter(
            base, lambda key, _: ~F.array_contains(F.map_keys(overrides), key)
        ),
        overrides,
    )


def sorted_entries(map_col: Column | str) -> Column:
    """Return a map's entries sorted by key, for use as a grouping or join key. A null map gives an empty array."""
    return F.coalesce(F.sort_array(F.map_entries(map_col)), F.array())
