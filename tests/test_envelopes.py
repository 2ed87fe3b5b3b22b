"""Reading, auditing and publishing envelopes. The corrupted bodies are made up for the test."""

import json

from pyspark.sql import functions as F

from tallyfleet.operators import envelopes
from tallyfleet.plans.agent import publish_json_messages
from tallyfleet.plans.agent_sql import PUBLISHED_BODIES
from tallyfleet.sources.stores import message_log
from tallyfleet.sources.tables import load
from tests.compare import assert_rows, assert_tables_equal, records, run_sql
from tests.made_up import at, make_df, messages

PAGE_RECORD = {
    "time": "2025-06-30 12:07:30",
    "tag": {"node_ip": "a", "node_name": "h"},
    "field": {"page_in": 1, "page_out": 2},
}


def body(name, *data, **extra_members):
    return json.dumps({"name": name, "version": 1, "data": data, **extra_members})


def parse(spark, *bodies):
    return envelopes.parse_envelopes(make_df(spark, "envelopes", messages(*bodies)))


def test_only_well_formed_objects_with_a_name_and_data_are_readable(spark):
    valid_body = '{"name": "cpu", "data": []}'
    invalid_bodies = [
        *(
            None,
            "",
            "null",
            "[]",
            f"[{valid_body}]",
            valid_body[:-1],
            valid_body + "}",
            valid_body + " x",
            valid_body + valid_body,
            valid_body.replace('"', "'"),
        ),
        *(
            valid_body + ',"version":1',
            f"{valid_body},{valid_body}",
            valid_body + ',{"seal":0}]}',
            '{}],"values":[{"seal":0},' + valid_body,
        ),
        '{"name": "cpu", "data": [],}',
        '{"name": "cpu", "data": [{},]}',
        '{"name": "cpu", "data": [{"tag": {"a": 1,}}]}',
        '{"name": "cpu", "data": [{"field": {"a": NaN}}]}',
        '{"name": "cpu", "data": [{"field": {"a": 01}}]}',
        '{"name": 5, "data": []}',
        '{"name": "", "data": []}',
        '{"Name": "cpu", "data": []}',
        '{"name": "cpu", "data": {}}',
        '{"name": "cpu", "data": null}',
    ]
    assert_rows(
        envelopes.readable(parse(spark, valid_body, *invalid_bodies)).select(
            "message_id", "record_count"
        ),
        [(0, 0)],
    )


def test_type_mismatch_in_one_member_does_not_affect_others(spark):
    parsed_df = parse(
        spark,
        body(
            "x",
            {"tag": "none", "field": {"a": 1}},
            {"tag": {"b": 2}, "field": [3]},
            PAGE_RECORD,
        ),
    )
    assert_rows(
        envelopes.to_points(parsed_df).select("record_no", "instance"),
        [(0, "a"), (2, "page_in"), (2, "page_out")],
    )


def test_to_points_keeps_only_numeric_fields_and_renames_instance_tag(spark):
    raw_tags = {
        "node_ip": "a",
        "instance": "eth0",
        "interface": "old",
        "mtu": 1500,
        "note": None,
    }
    parsed_df = parse(
        spark,
        body(
            "net",
            {
                "time": "soon",
                "tag": raw_tags,
                "field": {"tx": 5, "rx": "5", "up": True, "": 0.5},
            },
        ),
    )
    expected_tags = {"interface": "eth0", "mtu": "1500"}
    assert_rows(
        envelopes.to_points(parsed_df).select(
            "instance", "point_value", "sample_time", "node_ip", "node_name", "tags"
        ),
        [
            ("tx", 5.0, None, "a", None, expected_tags),
            ("", 0.5, None, "a", None, expected_tags),
        ],
    )


def test_host_timestamps_are_parsed_in_given_time_zone(spark):
    sample_times = envelopes.to_points(
        parse(spark, body("page", PAGE_RECORD)), zone="Asia/Shanghai"
    ).select("sample_time")
    assert_rows(sample_times.distinct(), [(at(-8 * 3600),)])


def assert_canonical_json(message: str, source: str):
    """Assert that `message` has the JSON value of `source`, with canonical key order and `json.dumps` indentation."""
    value = json.loads(message)
    assert value == json.loads(source)

    def has_canonical_key_order(members, leading_keys=()):
        return list(members) == [
            name for name in leading_keys if name in members
        ] + sorted(set(members) - set(leading_keys))

    assert has_canonical_key_order(value, envelopes.ENVELOPE_MEMBERS)
    for record in value["data"]:
        assert has_canonical_key_order(record, envelopes.RECORD_MEMBERS)
        assert has_canonical_key_order(
            record.get("tag") or {}
        ) and has_canonical_key_order(record.get("field") or {})

    def get_indent_widths(text):
        return [len(line) - len(line.lstrip(" ")) for line in text.split("\n")]

    assert get_indent_widths(message) == get_indent_widths(json.dumps(value, indent=4))


def test_pretty_print_preserves_value_and_sorts_keys_by_code_point(spark):
    tag = {"\U0001f600": 1, "￮": None, 'q"\\': "{\n}", "B": "8", "a": 8}
    source = json.dumps(
        {
            "note": "x",
            "data": [{"field": {}, "tag": tag, "time": None}, {}],
            "name": "n",
        }
    )
    (row,) = (
        parse(spark, source)
        .select(envelopes.pretty_print_body(F.col("body")))
        .collect()
    )
    expected = {
        "name": "n",
        "data": [{"time": None, "tag": dict(sorted(tag.items())), "field": {}}, {}],
        "note": "x",
    }
    assert row[0] == json.dumps(expected, indent=4, ensure_ascii=False)


def test_each_routed_envelope_is_published_once_as_canonical_json(
    spark, data_dir, tmp_path
):
    publish_json_messages(spark, str(data_dir), str(tmp_path))
    published_df = publish_json_messages(spark, str(data_dir), str(tmp_path))
    expected = run_sql(PUBLISHED_BODIES, data_dir)
    assert_tables_equal(published_df.drop("message"), expected.drop_columns("body"))
    source_bodies = {row["message_id"]: row["body"] for row in records(expected)}
    assert source_bodies
    for row in records(published_df):
        assert_canonical_json(row["message"], source_bodies[row["message_id"]])
    for output in ("console", "topic"):
        logged_df = (
            message_log(spark, f"{tmp_path}/outputs/{output}")
            .read()
            .select(F.col("body").alias("message"))
        )
        assert_tables_equal(
            logged_df,
            published_df.filter(F.col("output_name") == output).select("message"),
        )
