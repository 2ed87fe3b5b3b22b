"""Tests for batch job outputs and idempotent reruns."""

from tallyfleet.operators import envelopes
from tallyfleet.plans import agent, catalog, tree
from tallyfleet.sources.inputs import read_table
from tallyfleet.sources.stores import envelope_queue
from tallyfleet.sources.tables import load
from tests.compare import assert_rows, assert_tables_equal
from tests.made_up import add_file, at, points


def load_points(spark, out_dir):
    return load(
        spark, f"{out_dir}/points", {"measurement": "string", "ingest_date": "date"}
    ).drop("ingest_date")


def test_catalog_sync_is_idempotent(spark, tmp_path):
    add_file(
        tmp_path,
        "points",
        points(
            {"measurement": "application", "instance": "new"}, {"measurement": "node"}
        ),
    )
    add_file(tmp_path, "instance_catalog", [("old",)])
    add_file(tmp_path, "instance_mapping", [("old@a", "old", "a")])
    add_file(tmp_path, "node_catalog", [{"node_ip": "a"}])
    for instance_action, node_action in [("added", "replaced"), ("refreshed", "kept")]:
        instances_df = catalog.sync_instance_catalog(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert_rows(instances_df, [("old", "kept", 0), ("new", instance_action, 1)])
        assert_rows(
            catalog.sync_node_catalog(spark, str(tmp_path), f"{tmp_path}/out").select(
                "action"
            ),
            [(node_action,)],
        )
        assert_rows(
            load(spark, f"{tmp_path}/out/instance_catalog"), [("old",), ("new",)]
        )
        assert_rows(
            load(spark, f"{tmp_path}/out/instance_mapping"),
            [("old@a", "old", "a"), ("new@a", "new", "a")],
        )


def test_catalog_deletes_write_remaining_rows_and_unmatched_commands(spark, tmp_path):
    targets = [
        ("node", "a"),
        ("node", "a"),
        ("node", "z"),
        ("instance", "all"),
        ("instance", "x"),
    ]
    commands = [
        (seq, at(0), "delete", entity, None, None, None, None, name)
        for seq, (entity, name) in enumerate(targets)
    ]
    add_file(tmp_path, "admin_commands", commands)
    add_file(tmp_path, "node_catalog", [{"node_ip": "a"}, {"node_ip": "b"}])
    add_file(tmp_path, "instance_catalog", [("x",)])
    deleted_df = catalog.apply_catalog_deletes(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows(
        deleted_df, [("node", "a", 0), ("node", "b", None), ("instance", "x", 3)]
    )
    assert_rows(load(spark, f"{tmp_path}/out/node_catalog").select("node_ip"), [("b",)])
    assert_rows(load(spark, f"{tmp_path}/out/instance_catalog"), [])
    assert_rows(
        load(spark, f"{tmp_path}/out/missed_deletes/node"),
        [(1, "node", "a"), (2, "node", "z")],
    )
    assert_rows(
        load(spark, f"{tmp_path}/out/missed_deletes/instance"), [(4, "instance", "x")]
    )


def test_tree_is_written_as_three_tables_plus_rejected_commands(spark, tmp_path):
    levels = enumerate(["module", "project", "service", "module"])
    add_file(
        tmp_path,
        "admin_commands",
        [
            (seq, at(0), "upsert", entity, "p", "s", "m", ["x"])
            for seq, entity in levels
        ],
    )
    add_file(tmp_path, "view_entries", [])
    for _ in range(2):
        tree.apply_view_commands(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows(
        load(spark, f"{tmp_path}/out/projects"), [("project", "p", "", "", None)]
    )
    assert_rows(
        load(spark, f"{tmp_path}/out/services"), [("service", "p", "s", "", None)]
    )
    assert_rows(
        load(spark, f"{tmp_path}/out/modules"), [("module", "p", "s", "m", ["x"])]
    )
    assert_rows(
        load(spark, f"{tmp_path}/out/rejected_commands").select("seq", "reason"),
        [(0, "parent_missing")],
    )


def test_collected_records_round_trip_through_queue_without_duplicates(
    spark, awkward, tmp_path
):
    for _ in range(2):
        collected_df = agent.agent_collect_records(spark, str(awkward), str(tmp_path))
    queued_df = envelopes.to_documents(
        envelopes.parse_envelopes(envelope_queue(spark, f"{tmp_path}/queue").read())
    )
    columns = ["record_time", "tags", "fields"]
    assert_tables_equal(
        envelopes.flatten_documents(queued_df).select(columns),
        collected_df.select(columns),
    )
