"""The agents' raw files. Their contents, the broken ones too, are made up for the tests."""

from decimal import Decimal

from tallyfleet.plans.agent import account_agent_files
from tallyfleet.sources import feeds
from tallyfleet.sources.tables import load
from tests.compare import assert_rows
from tests.scans import new_session_with_conf
from tests.test_agent import config, plugin


def test_payload_lines_are_classified_using_agent_config(spark, tmp_path):
    listeners = [
        plugin("application", unix_address="a", active=False),
        plugin("application", udp_address=""),
    ]
    files = {
        "configs/1.json": config(
            [*listeners, plugin("application", unix_address="a")], []
        ),
        "configs/2.json": config(listeners, []) + "{}",
        "configs/3.json": "",
        "payloads/agent_id=1/transport=udp/a": f"hits|{2**63 - 1}\nhits|+2\nhits|8\r\n|1\n",
        "payloads/agent_id=1/transport=unix/a": "hits|4\njunk\n",
        "payloads/agent_id=2/transport=udp/a": "hits|4\n",
        "payloads/agent_id=4/transport=udp/a": "junk\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    assert_rows(
        account_agent_files(spark, str(tmp_path), f"{tmp_path}/out"),
        [
            (1, "udp", "ok", "hits", 2, Decimal(2**63 + 1)),
            (1, "udp", "ok", "", 1, Decimal(1)),
            (1, "udp", "rejected", "", 1, None),
            (1, "unix", "not_listening", "", 2, None),
            (2, "udp", "no_config", "", 1, None),
            (4, "udp", "no_config", "", 1, None),
        ],
    )
    assert_rows(load(spark, f"{tmp_path}/out/unreadable_configs"), [(2,), (3,)])
    assert load(spark, f"{tmp_path}/out/quarantine/lines").count() == 5


def test_small_files_are_read_into_a_bounded_number_of_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for agent_id in range(10 * cores):
        partition_dir = tmp_path / f"agent_id={agent_id}/transport=udp"
        partition_dir.mkdir(parents=True)
        (partition_dir / "a").write_text("hits|1\n")
    lines_df = feeds.read_payload_lines(
        new_session_with_conf(spark, files_maxPartitionBytes="4m"), str(tmp_path)
    )
    assert lines_df.rdd.getNumPartitions() <= 4 * cores
    assert_rows(
        lines_df, [(agent_id, "udp", "hits|1") for agent_id in range(10 * cores)]
    )


def test_empty_directories_produce_empty_report(spark, tmp_path):
    for name in ("configs", "payloads"):
        (tmp_path / name).mkdir()
    assert account_agent_files(spark, str(tmp_path)).isEmpty()


def test_reads_multiline_log_entries(spark, tmp_path):
    (tmp_path / "console.log").write_bytes(b'{\n"a": 1\n}\r\n{}\r\n')
    assert_rows(
        feeds.read_envelope_files(spark, str(tmp_path)), [('{\n"a": 1\n}',), ("{}",)]
    )
