"""Output tables: commits, batch replays, compaction and partition value escaping."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyfleet.operators.keyed import summed
from tallyfleet.session import run_concurrently, setting
from tallyfleet.sources import folders
from tallyfleet.sources.stores import message_log
from tallyfleet.sources.tables import (
    SEED_BATCH_ID,
    AppendTable,
    KeyedTable,
    RetractableTable,
    SnapshotTable,
    load,
    save,
)
from tests.compare import assert_rows
from tests.made_up import make_df

SCHEMA = "key STRING, value BIGINT"


def test_failed_overwrite_leaves_previous_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    previous_df = table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            previous_df.withColumn(
                "value", F.raise_error("made-up failure").cast("bigint")
            )
        )
    assert_rows(table.read(), [("a", 1)])
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert_rows(table.read(), [("a", 2)])
    assert_rows(previous_df, [("a", 1)])
    assert len(table.obsolete_folders()) == 2


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, rows in [(0, [("a", 1)]), (0, [("a", 1)]), (1, []), (2, [("a", 1)])]:
        assert_rows(table.append(make_df(spark, SCHEMA, rows), batch_id), rows)
    assert_rows(table.read(), [("a", 1)] * 2)
    assert_rows(table.read(before=2), [("a", 1)])
    assert_rows(table.read(before=0), [])


def test_compaction_merges_commits_and_preserves_totals(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, merge=lambda df: summed(df, ["key"]), fan_in=2
    )
    for batch_id in [SEED_BATCH_ID, *range(9), 8, 3, SEED_BATCH_ID]:
        table.upsert(make_df(spark, SCHEMA, [("a", 10 ** (batch_id + 1))]), batch_id)
    assert [commit[:2] for commit in table.commits()] == [
        (SEED_BATCH_ID, SEED_BATCH_ID),
        (0, 7),
        (8, 8),
    ]
    assert_rows(table.read(), [("a", 1_111_111_111)])
    assert_rows(table.read(before=7), [("a", 11_111_111)])


def test_append_table_ids_stay_sequential_across_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=2)
    for batch_id in [*range(5), 4]:
        table.append(
            make_df(spark, SCHEMA, [("a", table.next_id("value"))] * (batch_id != 2)),
            batch_id,
        )
    assert [commit[:2] for commit in table.commits()] == [(0, 3), (4, 4)]
    assert_rows(table.read(), [("a", row_id) for row_id in range(4)])


def test_end_time_filter_excludes_superseded_intervals(spark, tmp_path):
    schema = "key STRING, until TIMESTAMP"
    table = RetractableTable(spark, str(tmp_path), schema, keys=["key"], end="until")
    table.revise(
        make_df(
            spark, schema, [("shortened", 90), ("gone", 90), ("stays", 90), ("old", 10)]
        ),
        0,
    )
    table.revise(
        make_df(spark, schema, [("shortened", 20), ("stays", 90), ("old", 10)]),
        1,
        replaced=table.read(),
    )
    assert_rows(
        table.ending_from(F.lit(50), before=2, only=lambda df: df).select("key"),
        [("stays",)],
    )


def test_revision_writes_only_changed_rows(spark, tmp_path):
    table = RetractableTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    table.revise(
        make_df(spark, SCHEMA, [("same", None), ("changed", 1), ("gone", 1)]), 0
    )
    revised_rows = [("same", None), ("changed", None), ("new", 2)]
    table.revise(make_df(spark, SCHEMA, revised_rows), 1, replaced=table.read())
    assert_rows(table.read(), revised_rows)
    assert_rows(
        next(table.revisions.newest_writes()).select("key"),
        [("changed",), ("gone",), ("new",)],
    )


def test_arbitrary_partition_values_round_trip(spark, tmp_path):
    keys = [
        "cpu",
        "CPU",
        "007",
        "",
        None,
        "../up",
        "a=b%41",
        "温度",
        "x" * 999,
        "~1",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [(key, index) for index, key in enumerate(keys)]
    assert_rows(save(make_df(spark, SCHEMA, rows), str(tmp_path), ["key"]), rows)
    assert_rows(
        load(spark, str(tmp_path), {"key": "string"}).select("key", "value"), rows
    )
    assert len(list(tmp_path.glob("*/key=*"))) == len(keys)


def test_message_log_preserves_path_unsafe_destinations(spark, tmp_path):
    log = message_log(spark, str(tmp_path))
    batches = [[("1", "plain")], [("2", "a/b"), ("3", "t" * 300), ("4", "a/b")]]
    for batch_id, rows in enumerate(batches):
        log.append(make_df(spark, "body STRING, destination STRING", rows), batch_id)
    assert_rows(log.read(), batches[0] + batches[1])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = folders.materialize(spark.range(1).coalesce(1))
    with folders.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: folders.materialize(unscoped_df))
        (scratch_file,) = scoped_df.inputFiles()
    assert not folders.is_file(spark, scratch_file) and unscoped_df.count() == 1


def test_spark_conf_is_restored_after_failure(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(OSError), setting(spark, conf_key, 3):
        assert spark.conf.get(conf_key) == "3"
        raise OSError("a failure made up for the test")
    assert spark.conf.get(conf_key) == original_value


def test_loading_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path))


def test_materialize_writes_to_shared_dir(spark):
    (materialized_file,) = folders.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert materialized_file.startswith(
        Path(spark.conf.get(folders.SHARED_DIR_KEY)).as_uri()
    )


def test_cluster_without_shared_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.SHARED_DIR_KEY):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
