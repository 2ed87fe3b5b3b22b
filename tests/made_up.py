"""Helpers for building small test tables."""

import os
import time
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfleet.plans import AS_OF
from tallyfleet.sources.schemas import TABLE_SCHEMAS


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the jobs' default as-of time, 12:07:30."""
    return AS_OF + timedelta(seconds=seconds)


def offset_from_now(seconds: int) -> int:
    """Return the offset to pass to `at` for a timestamp `seconds` after the current wall-clock time."""
    return int(time.time() - AS_OF.timestamp()) + seconds


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. `schema` is DDL or an input table name. Missing fields are null."""
    arrow_schema = _arrow_schema(TABLE_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts; see `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def points(*rows: dict) -> list[dict]:
    """Build metric points for one host with sequential IDs. Sample time and ingest time are equal by default."""
    defaults = {
        "measurement": "cpu",
        "node_ip": "a",
        "node_name": "h",
        "instance": "idle",
        "point_value": 1.0,
    }
    timestamped = [
        {"ingest_time": row.get("sample_time") or at(0), **row} for row in rows
    ]
    return [
        {"point_id": i, "sample_time": row["ingest_time"], **defaults, **row}
        for i, row in enumerate(timestamped)
    ]


def messages(*bodies: str | None) -> list[tuple]:
    """Build queue rows from agent 1 with sequential IDs."""
    return [(i, 1, at(0), body) for i, body in enumerate(bodies)]


def add_file(data_dir: Path, table_name: str, rows: list) -> None:
    """Append a Parquet file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # A streaming query may be reading this directory. It must not see partial files, and it orders files by mtime.
    part_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    os.utime(temp_path, (time.time() + part_index / 100,) * 2)
    temp_path.rename(table_dir / f"part-{part_index:03}.parquet")


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
