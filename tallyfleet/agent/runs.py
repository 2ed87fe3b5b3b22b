"""Incremental file ingestion for batch jobs: assigns each input file to exactly one numbered run."""

import json
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession

from tallyfleet.sources.folders import is_file, glob_names, write_text_if_absent
from tallyfleet.sources.schemas import TABLE_SCHEMAS

Run = tuple[int, list[DataFrame]]

# Maximum files per table in a single run. Bounds the number of paths that are collected and listed.
MAX_FILES = 50_000

_FILE_SCHEMA = "name STRING, path STRING, length BIGINT"


def pending_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *tables: str,
    max_files: int = MAX_FILES,
) -> Iterator[Run]:
    """Yield each pending run as its run number and one DataFrame per table.

    An interrupted run is replayed first, with its original files. New files are then split into runs of up to
    `max_files` per table, in path order. Files are identified by path and must not change size once assigned to a run.
    With no tables, every call yields one new run. A run is marked finished when the caller requests the next one.
    """
    if max_files < 1:
        raise ValueError("a run takes at least one file")
    started_dir = f"{out_dir}/runs/started"
    finished_dir = f"{out_dir}/runs/finished"

    def yield_and_commit(run_no: int, files: list[Row]) -> Iterator[Run]:
        paths = {
            table: [file.path for file in files if file.name == table]
            for table in tables
        }
        yield run_no, [
            spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths[table])
            for table in tables
        ]
        write_text_if_absent(spark, f"{finished_dir}/{run_no}", "")

    def list_new_files(table: str, run_no: int) -> list[Row]:
        files = spark.read.format("binaryFile").load(f"{data_dir}/{table}.parquet")
        candidates = files.selectExpr(f"'{table}' AS name", "path", "length")
        if run_no > 0:
            assigned_files = spark.read.json(started_dir, _FILE_SCHEMA)
            candidates = candidates.subtract(assigned_files)
            if changed_file := candidates.join(
                assigned_files, "path", "left_semi"
            ).first():
                raise ValueError(
                    f"{changed_file.path} has changed since it was taken; put new rows into a new file"
                )
        return candidates.orderBy("path").limit(max_files).collect()

    last_run_no = max(map(int, glob_names(spark, f"{started_dir}/[0-9]*")), default=-1)
    if last_run_no >= 0 and not is_file(spark, f"{finished_dir}/{last_run_no}"):
        yield from yield_and_commit(
            last_run_no,
            spark.read.json(f"{started_dir}/{last_run_no}", _FILE_SCHEMA).collect(),
        )
    for run_no in count(last_run_no + 1):
        files_per_table = [list_new_files(table, run_no) for table in tables]
        new_files = [file for files in files_per_table for file in files]
        if new_files or not tables:
            write_text_if_absent(
                spark,
                f"{started_dir}/{run_no}",
                "".join(f"{json.dumps(file.asDict())}\n" for file in new_files),
            )
            yield from yield_and_commit(run_no, new_files)
        if all(len(files) < max_files for files in files_per_table):
            return
