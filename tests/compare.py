"""Helpers for comparing results as multisets of rows, with a tolerance for doubles only."""

import importlib
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfleet.jobs import JOB_AREAS, get_area_jobs
from tallyfleet.sources.schemas import TABLE_SCHEMAS


def get_reference_queries() -> dict[str, str]:
    """Return the reference SQL for every job that has one, keyed by job name."""
    queries = {}
    for area in JOB_AREAS:
        module = importlib.import_module(f"tallyfleet.plans.{area}_sql")
        queries |= {
            name: getattr(module, name.upper())
            for name in get_area_jobs(area)
            if hasattr(module, name.upper())
        }
    return queries


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dicts, with maps as dicts and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist(maps_as_pydicts="strict")


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(result)), key=_order)


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result contains exactly the expected tuples, in any order."""
    actual_rows = to_sorted_tuples(result)
    expected_rows = sorted(expected, key=_order)
    for index, (actual_row, expected_row) in enumerate(zip(actual_rows, expected_rows)):
        assert _values_match(
            actual_row, expected_row
        ), f"row {index} of {len(actual_rows)} is {actual_row}, but of {len(expected_rows)} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus or missing: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


def assert_tables_equal(result: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual_table = result.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _normalize_schema(actual_table.schema) == _normalize_schema(
        expected_table.schema
    )
    actual_table = _sort_table(actual_table)
    expected_table = _sort_table(expected_table)
    min_rows = min(len(actual_table), len(expected_table))
    for name in actual_table.column_names:
        index = _find_first_mismatch(
            actual_table[name][:min_rows], expected_table[name][:min_rows]
        )
        assert (
            index is None
        ), f"{records(actual_table.slice(index, 1))} should be {records(expected_table.slice(index, 1))}"
    assert len(actual_table) == len(
        expected_table
    ), f"surplus {records(actual_table[min_rows:][:3])}, missing {records(expected_table[min_rows:][:3])}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort rows by all columns, doubles last, and convert maps to sorted entry lists."""
    map_columns = {
        column.name for column in table.schema if pa.types.is_map(column.type)
    }
    columns = [
        f'list_sort(map_entries("{n}")) AS "{n}"' if n in map_columns else f'"{n}"'
        for n in table.column_names
    ]
    sort_order = sorted(
        range(len(columns)), key=lambda index: "double" in str(table.schema[index].type)
    )
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        conn.register("result", table)
        ordinals = ", ".join(str(index + 1) for index in sort_order)
        return conn.sql(
            f"SELECT {', '.join(columns)} FROM result ORDER BY {ordinals}"
        ).to_arrow_table()


def _find_first_mismatch(one: pa.ChunkedArray, other: pa.ChunkedArray) -> int | None:
    if one.equals(other):
        return None
    pairs = enumerate(zip(one.to_pylist(), other.to_pylist()))
    return next(
        (index for index, (left, right) in pairs if not _values_match(left, right)),
        None,
    )


def _normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_map(data_type):
            return f"map<{normalize_type(data_type.key_type)}, {normalize_type(data_type.item_type)}>"
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(column.name, normalize_type(column.type)) for column in schema]


def _order(row: tuple) -> tuple:
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        if isinstance(value, dict):
            return sorted((key, normalize_value(item)) for key, item in value.items())
        if isinstance(value, list):
            return [normalize_value(item) for item in value]
        return None if isinstance(value, float) else value

    return str(normalize_value(list(row))), [
        value for value in row if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if one == other:
        return True
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return False
