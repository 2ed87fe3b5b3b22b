"""Strict JSON parsing and pretty-printing.

Fields whose JSON type matters are declared as VARIANT, which distinguishes the number 5 from the string "5".
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.text import all_of

INDENT = "    "

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse `json_col` with `schema` into `output_col`, which is null unless the input is one well-formed JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    # Spark's parser accepts truncated JSON and ignores anything after the first value, so wrap the input between two
    # sentinels. They hold the input's own hash, so it cannot forge them: both stay in place only if it is exactly one
    # complete value.
    checksum = F.xxhash64(json_col)
    sentinel = F.concat(F.lit('{"seal":'), checksum.cast("string"), F.lit("}"))
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        json_col,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped,
        f"values ARRAY<STRUCT<{schema}, seal VARIANT>>, doubtful STRING",
        _STRICT_JSON_OPTIONS,
    )
    values = F.col(output_col)["values"]
    corrupt_record = F.col(output_col)["doubtful"]
    sentinel_checks = [
        F.get(values, index)["seal"].try_cast("bigint") == checksum for index in (0, 2)
    ]
    is_valid = all_of(
        F.size(values) == 3,
        *sentinel_checks,
        corrupt_record.isNull() | F.try_parse_json(corrupt_record).isNotNull(),
    )
    return with_column_evaluated_once(df, output_col, parsed).withColumn(
        output_col, F.when(is_valid, F.get(values, 1))
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column through a generator so that predicate pushdown does not re-evaluate `expr` in later filters."""
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def json_string(value: Column) -> Column:
    """Extract a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double, or null for any other type."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def is_json_true(value: Column) -> Column:
    """Return whether a JSON value is `true`, or null if it is missing or JSON `null`."""
    return F.when(~F.is_variant_null(value), F.to_json(value) == "true")


def format_json_array(
    items: Column, depth: int, render: Callable[[Column], Column]
) -> Column:
    """Format an array as JSON with one element per line, using `render` to serialise each element."""
    return _format_json_block(
        "[", F.transform(items, lambda item: render(item)), "]", depth
    )


def format_json_object(
    map_col: Column,
    depth: int,
    render: Callable[[Column], Column],
    leading_keys: Sequence[str] = (),
) -> Column:
    """Format a map as JSON with one entry per line: `leading_keys` first, then the rest sorted by code point."""

    def format_entry(key: Column, value: Column) -> Column:
        sort_order = (
            -F.array_position(F.lit(list(reversed(leading_keys))), key)
            if leading_keys
            else F.lit(0)
        )
        line = F.concat(F.to_json(key.cast("variant")), F.lit(": "), render(value))
        return F.struct(
            sort_order.alias("place"), key.alias("name"), line.alias("text")
        )

    return _format_json_block(
        "{",
        F.sort_array(F.map_values(F.transform_values(map_col, format_entry)))["text"],
        "}",
        depth,
    )


def _format_json_block(opening: str, lines: Column, closing: str, depth: int) -> Column:
    inner_indent = "\n" + INDENT * (depth + 1)
    outer_indent = "\n" + INDENT * depth
    block = F.concat(
        F.lit(opening + inner_indent),
        F.array_join(lines, "," + inner_indent),
        F.lit(outer_indent + closing),
    )
    return F.replace(
        block,
        F.lit(opening + inner_indent + outer_indent + closing),
        F.lit(opening + closing),
    )
