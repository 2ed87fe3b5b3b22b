"""File and directory helpers for the cluster's shared file system."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_KEY = "spark.checkpoint.dir"

# Stored as a Spark local property so that threads started by `run_concurrently` inherit it.
_SCRATCH_DIR_KEY = "tallyfleet.scratch.folder"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir. Only a session on one machine may do without the setting."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfleet-"))
    return spark.sparkContext.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    return f"{get_shared_dir(spark)}/tallyfleet-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, inside the current `scratch_scope` if there is one."""
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_DIR_KEY)
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_shared_path(spark, "scratch")
    )


def materialize(
    rows: DataFrame, compression: str | None = None, **options: str
) -> DataFrame:
    """Truncate lineage by writing the rows to shared storage, which survives executor loss, and reading them back."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**options).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for data materialized inside the block, and delete it on exit."""
    sc = spark.sparkContext
    scratch_dir = new_shared_path(spark, "scratch")
    previous_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    sc.setLocalProperty(_SCRATCH_DIR_KEY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)
        file_system, hadoop_path = _locate(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file unless it exists. Uses a temporary file and a rename to hide partial writes."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        _, temp_path = _locate(
            spark, posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
        )
        stream = file_system.create(temp_path)
        stream.writeBytes(text)
        stream.close()
        file_system.rename(temp_path, hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_parquet_if_absent(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet unless `path` exists. Uses a temporary directory and a rename to hide partial writes."""
    file_system, hadoop_path = _locate(rows.sparkSession, path)
    if not file_system.exists(hadoop_path):
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        rows.write.parquet(temp_path)
        if not file_system.rename(
            _locate(rows.sparkSession, temp_path)[1], hadoop_path
        ):
            raise OSError(f"could not rename {temp_path} to {path}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path that matches a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern. Unlike `glob_names`, this avoids per-match JVM calls."""
    file_system, hadoop_path = _locate(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_input_files(rows: DataFrame) -> list[str]:
    """List input files like `DataFrame.inputFiles`, but fetch them in one JVM call instead of two per file."""
    joined = getattr(rows.sparkSession._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\n", rows._jdf.inputFiles()
    )
    return joined.split("\n") if joined else []


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
