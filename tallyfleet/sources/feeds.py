"""Readers for raw agent files: configuration files, payload lines and console logs."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.session import setting
from tallyfleet.sources.folders import glob_exists, list_input_files
from tallyfleet.sources.stores import ENTRY_DELIMITER

# Without a cap, Spark would launch a listing task per agent directory and a read task per few dozen small files.
_TASKS_PER_CORE = 4


def read_config_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read AGENT_ID.json files as agent_configs. host_name and local_ip are not in the files and are set to null."""

    def extract_agent_id(path_col: str) -> Column:
        return (
            F.regexp_extract(path_col, r"/(-?[0-9]+)\.json$", 1)
            .try_cast("bigint")
            .alias("agent_id")
        )

    raw_df = spark.read.text(input_dir, wholetext=True, pathGlobFilter="*.json")
    contents_df = raw_df.select(
        extract_agent_id("_metadata.file_path"), "value"
    ).coalesce(_target_task_count(spark))
    # Empty files produce no rows, so use the file listing to include them.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(list_input_files(raw_df), pa.string())})
    )
    return (
        paths_df.select(extract_agent_id("path"))
        .dropna()
        .join(contents_df.hint("merge"), "agent_id", "left")
        .selectExpr(
            "agent_id",
            "string(NULL) host_name",
            "string(NULL) local_ip",
            "coalesce(value, '') config_json",
        )
    )


def read_payload_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read agent_id, transport and payload (one per line) from text files partitioned as agent_id=ID/transport=NAME."""
    schema = "value STRING, agent_id BIGINT, transport STRING"
    if glob_exists(spark, f"{input_dir}/agent_id=*"):
        with setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            _target_task_count(spark),
        ):
            lines = (
                spark.read.schema(schema)
                .text(input_dir, lineSep="\n")
                .coalesce(_target_task_count(spark))
            )
    else:
        # With no partition directories to discover, the text reader would treat the partition columns as data columns.
        lines = spark.createDataFrame([], schema)
    return lines.selectExpr(
        "agent_id", "coalesce(transport, '') AS transport", "value AS payload"
    )


def read_envelope_files(
    spark: SparkSession, input_dir: str, delimiter: str = ENTRY_DELIMITER
) -> DataFrame:
    """Read console log entries into a `body` column. Pass a newline as `delimiter` to read JSON Lines files."""
    return spark.read.text(input_dir, lineSep=delimiter, recursiveFileLookup=True).toDF(
        "body"
    )


def _target_task_count(spark: SparkSession) -> int:
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
