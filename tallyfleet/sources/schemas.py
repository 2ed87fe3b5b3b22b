"""Schemas for the input tables and their JSON payloads."""

from tallyfleet.measurements import HOST_MEASUREMENTS, Measurement, tag_type

NODE_ATTRIBUTES = (
    "host_name",
    "platform",
    "os",
    "os_version",
    "os_release",
    "max_cpus",
    "ncpus",
    "bitwidth",
)
NODE_COLUMNS = ("node_ip", "node_name", *NODE_ATTRIBUTES, "last_seen")


def _reading_type(measurement: Measurement) -> str:
    struct_fields = [f"`{tag}` {tag_type(tag)}" for tag in measurement.tags]
    struct_fields += [
        f"`{field}` {measurement.field_type}"
        for field in measurement.fields
        if field != "heartbeat"
    ]
    struct_ddl = f"STRUCT<{', '.join(struct_fields)}>"
    return f"ARRAY<{struct_ddl}>" if measurement.per_device else struct_ddl


TABLE_SCHEMAS = {
    "agent_configs": "agent_id BIGINT, host_name STRING, local_ip STRING, config_json STRING",
    "host_samples": "sample_id BIGINT, agent_id BIGINT, sampled_at TIMESTAMP, "
    + ", ".join(
        f"{measurement.name} {_reading_type(measurement)}"
        for measurement in HOST_MEASUREMENTS
    ),
    "datagrams": """
        agent_id BIGINT, node_ip STRING, node_name STRING, transport STRING, received_at TIMESTAMP, payload STRING
    """,
    "datagram_arrivals": """
        arrival_id BIGINT, arrived_at TIMESTAMP,
        agent_id BIGINT, node_ip STRING, node_name STRING, transport STRING, received_at TIMESTAMP, payload STRING
    """,
    "envelopes": "message_id BIGINT, agent_id BIGINT, published_at TIMESTAMP, body STRING",
    "points": """
        point_id BIGINT, measurement STRING, sample_time TIMESTAMP, ingest_time TIMESTAMP,
        node_ip STRING, node_name STRING, instance STRING, tags MAP<STRING, STRING>, point_value DOUBLE
    """,
    "node_catalog": ", ".join(f"{column} STRING" for column in NODE_COLUMNS),
    "instance_catalog": "instance STRING",
    "instance_mapping": "mapping_key STRING, instance STRING, node_ip STRING",
    "view_entries": "entity STRING, project STRING, service STRING, module STRING, instances ARRAY<STRING>",
    "admin_commands": """
        seq BIGINT, issued_at TIMESTAMP, op STRING, entity STRING, project STRING, service STRING, module STRING,
        instances ARRAY<STRING>, target_name STRING
    """,
    "api_requests": """
        request_id BIGINT, requested_at TIMESTAMP, route STRING, ip STRING, time_range STRING, instance STRING,
        project STRING, service STRING, module STRING, search_text STRING
    """,
}

CONFIG_JSON_SCHEMA = """
    node STRUCT<name STRING, ip STRING, transfer_queue STRUCT<buffer_size BIGINT>>,
    input_plugin ARRAY<STRUCT<plugin_name STRING, duration INT, active VARIANT, config MAP<STRING, STRING>>>,
    output_plugin ARRAY<STRUCT<
        plugin_name STRING, active VARIANT, inputs MAP<STRING, VARIANT>, config MAP<STRING, STRING>
    >>
"""

RECORD_JSON_SCHEMA = "time STRING, tag MAP<STRING, STRING>, field MAP<STRING, VARIANT>"
ENVELOPE_JSON_SCHEMA = (
    f"name VARIANT, version VARIANT, data ARRAY<STRUCT<{RECORD_JSON_SCHEMA}>>"
)
DOCUMENT_JSON_SCHEMA = f"node STRING, ip STRING, info STRUCT<{RECORD_JSON_SCHEMA}>"
