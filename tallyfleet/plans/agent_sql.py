"""DuckDB SQL reference queries for the agent jobs."""

from tallyfleet.plans.shared_sql import (
    CONFIG_CTES,
    ENVELOPE_CTES,
    NOW,
    PARSED_DATAGRAM_CTES,
    bucket,
    json_array_elements,
    members,
    format_utc,
)

FAULTS = """
faults AS (
    SELECT agent_id, 'unreadable' AS fault FROM agent_configs ANTI JOIN agents USING (agent_id)
    UNION SELECT agent_id, 'no_input' FROM agents WHERE agent_id NOT IN (SELECT agent_id FROM inputs WHERE active)
    UNION SELECT agent_id, 'no_output' FROM agents WHERE agent_id NOT IN (SELECT agent_id FROM outputs WHERE active)
    UNION SELECT agent_id, 'duplicate_' || kind FROM plugins WHERE active
          GROUP BY agent_id, kind, name HAVING count(name) > 1
    UNION SELECT m.agent_id, 'dangling_route' FROM marks m
          ANTI JOIN first_inputs i ON i.agent_id = m.agent_id AND i.name = m.input_name WHERE m.active AND m.marked
    UNION SELECT agent_id, 'dead_output' FROM marks WHERE active GROUP BY agent_id, place HAVING NOT bool_or(marked)
    UNION SELECT agent_id, 'bad_setting' FROM inputs
          WHERE active AND name = 'application'
            AND coalesce(config ->> 'udp_address', config ->> 'unix_address') IS NULL
    UNION SELECT agent_id, 'bad_setting' FROM outputs WHERE active AND CASE
          WHEN name = 'console' THEN coalesce(config ->> 'type', '') NOT IN ('stdout', 'stderr')
          WHEN name = 'topic' THEN (config ->> 'address') || (config ->> 'topic') IS NULL
          WHEN name IN ('docstore', 'tsdb') THEN (config ->> 'address') || (config ->> 'db_name') IS NULL END
),
running AS (
    SELECT agent_id FROM agents EXCEPT
    SELECT agent_id FROM faults WHERE fault NOT IN ('no_input', 'no_output')
)"""

_READINGS_CTE = f"""
lists AS (
    SELECT sample_id, agent_id, sampled_at, reading.key AS measurement,
           if(json_type(reading.value) = 'OBJECT', [reading.value], {json_array_elements("reading.value")}) AS items
    FROM host_samples,
         unnest({members("to_json(struct_pack(node, cpu, memory, page, process, filesystem, net, interfaces))")})
             listed(reading)
),
readings AS (
    SELECT sample_id, l.agent_id, sampled_at, measurement, (place - 1)::INTEGER AS record_no, item,
           CASE measurement WHEN 'filesystem' THEN item ->> 'device_name'
                WHEN 'interfaces' THEN item ->> 'interface' END AS device, include
    FROM lists l JOIN first_inputs i ON i.agent_id = l.agent_id AND i.name = l.measurement,
         unnest(items) WITH ORDINALITY listed(item, place)
),
matching_disks AS (
    SELECT DISTINCT agent_id, device
    FROM (SELECT DISTINCT agent_id, device, unnest(include) AS pattern FROM readings WHERE measurement = 'filesystem')
    WHERE try(regexp_matches(device, pattern))
),
judged_readings AS (
    SELECT r.*, CASE measurement
           WHEN 'filesystem' THEN d.device IS NOT NULL
           WHEN 'interfaces' THEN include IS NULL OR coalesce(list_contains(include, r.device), false)
           ELSE true END AS included
    FROM readings r LEFT JOIN matching_disks d ON d.agent_id = r.agent_id AND d.device = r.device
)"""

_IS_TAG = """member.key IN (
    'os', 'os_release', 'os_version', 'platform', 'host_name', 'ncpus', 'max_cpus', 'bitwidth',
    'device_name', 'fs_type', 'mount_point', 'instance', 'interface', 'factor', 'duplex', 'state'
)"""

_FLUSH_TIME = f"{bucket('received_at', 10)} + INTERVAL 10 SECOND"

AGENT_STARTUP_CHECK = f"""
WITH {CONFIG_CTES}, {FAULTS}
SELECT agent_id, node_name, node_ip,
       if(doc IS NULL, NULL, coalesce((doc ->> '$.node.transfer_queue.buffer_size')::BIGINT, 1000)) AS buffer_size,
       coalesce(found, []) AS faults, found IS NULL AS starts
FROM agent_configs LEFT JOIN agents USING (agent_id)
LEFT JOIN (SELECT agent_id, list(fault ORDER BY fault) AS found FROM faults GROUP BY ALL) USING (agent_id)
"""

CONFIG_INPUT_REGISTRY = f"""
WITH {CONFIG_CTES}
SELECT agent_id, place AS input_no, name AS plugin_name, (plugin ->> 'duration')::INTEGER AS duration_seconds, active,
       map_from_entries([(setting.key, setting.value ->> '$') FOR setting IN {members("config")}]) AS settings,
       string_split(config ->> 'include', ';') AS include_entries
FROM inputs
"""

CONFIG_ROUTE_TABLE = f"""
WITH {CONFIG_CTES}
SELECT agent_id, place AS output_no, input_name, name AS output_name,
       CASE WHEN NOT active THEN 'output_off' WHEN marked IS NOT TRUE THEN 'route_off'
            WHEN input_active IS NULL THEN 'input_missing' WHEN NOT input_active THEN 'input_off'
            ELSE 'live' END AS route_state
FROM marks LEFT JOIN (SELECT agent_id, name AS input_name, bool_or(active) AS input_active FROM inputs GROUP BY ALL)
     USING (agent_id, input_name)
"""

DEVICE_INCLUDE_REPORT = f"""
WITH {CONFIG_CTES}, {_READINGS_CTE}
SELECT agent_id, measurement, device, count(*) AS reading_count, included
FROM judged_readings WHERE device IS NOT NULL GROUP BY ALL
"""

AGENT_COLLECT_RECORDS = f"""
WITH {CONFIG_CTES}, {_READINGS_CTE},
filled AS (
    SELECT *, [member FOR member IN {members("item")} IF (member.value ->> '$') IS NOT NULL] AS given
    FROM judged_readings JOIN agents USING (agent_id) WHERE included
)
SELECT sample_id, measurement, record_no, {format_utc("sampled_at", "%Y-%m-%d %H:%M:%S")} AS record_time,
       map_from_entries([('node_name', node_name), ('node_ip', coalesce(node_ip, ''))]
           || [(member.key, member.value ->> '$') FOR member IN given IF {_IS_TAG}]) AS tags,
       map_from_entries(if(measurement = 'node', [('heartbeat', 1::DOUBLE)],
           [(member.key, member.value::DOUBLE) FOR member IN given IF NOT {_IS_TAG}])) AS fields
FROM filled
"""

AGENT_RUN_END_TO_END = f"""
WITH {CONFIG_CTES}, {FAULTS}, {_READINGS_CTE}, {PARSED_DATAGRAM_CTES},
collected AS (
    SELECT agent_id, measurement FROM judged_readings WHERE included
    UNION ALL SELECT agent_id, 'application' FROM parsed WHERE status = 'ok'
              GROUP BY agent_id, counter_key, {_FLUSH_TIME}
)
SELECT agent_id, name AS output_name, measurement, count(*) AS record_count
FROM collected JOIN running USING (agent_id) JOIN marks USING (agent_id)
WHERE active AND marked AND input_name = measurement AND name IS NOT NULL GROUP BY ALL
"""

CUSTOM_PLUGIN_RUN = f"""
WITH {CONFIG_CTES}, {FAULTS}, {ENVELOPE_CTES},
spool_routes AS (
    SELECT agent_id, name AS output_name FROM marks
    WHERE active AND marked AND input_name = 'spool' AND name IS NOT NULL
    UNION SELECT agent_id, 'digest' FROM first_inputs
          WHERE name = 'spool' AND agent_id NOT IN (SELECT agent_id FROM outputs WHERE name = 'digest')
)
SELECT agent_id, output_name, measurement, count(*) AS record_count
FROM records JOIN running USING (agent_id) JOIN spool_routes USING (agent_id) WHERE measurement = 'spool' GROUP BY ALL
"""

PARSE_COUNTER_DATAGRAMS = f"""
WITH {PARSED_DATAGRAM_CTES}
SELECT agent_id, received_at, payload, status, counter_key, amount FROM parsed
"""

STREAM_COUNTER_FLUSH = f"""
WITH {PARSED_DATAGRAM_CTES}
SELECT coalesce(node_ip, '') AS node_ip, coalesce(node_name, '') AS node_name, counter_key, {_FLUSH_TIME} AS flush_time,
       sum(amount)::DECIMAL(38, 0) AS total, count(*) AS datagram_count
FROM parsed WHERE status = 'ok' GROUP BY ALL
"""

STREAM_COUNTERS_TO_CHART = f"""
WITH {PARSED_DATAGRAM_CTES}
SELECT counter_key AS instance, {bucket(_FLUSH_TIME, 60)} AS bucket_start, sum(amount)::DECIMAL(38, 0) AS total,
       count(DISTINCT (agent_id, {_FLUSH_TIME})) AS point_count, count(*) AS datagram_count
FROM parsed WHERE status = 'ok' GROUP BY ALL
"""

STREAM_ROUTE_ENVELOPES = f"""
WITH {CONFIG_CTES}, {ENVELOPE_CTES}
SELECT DISTINCT message_id, name AS output_name, measurement, record_count
FROM messages JOIN marks USING (agent_id) WHERE active AND marked AND input_name = measurement AND name IS NOT NULL
"""

# Published messages with their raw bodies; this query does not reproduce the output formatting.
PUBLISHED_BODIES = f"""
WITH {CONFIG_CTES}, {ENVELOPE_CTES},
publishers AS (
    SELECT agent_id, place, CASE WHEN name = 'topic' THEN config ->> 'topic'
                                 WHEN (config ->> 'type') IN ('stdout', 'stderr') THEN config ->> 'type' END
           AS destination
    FROM outputs WHERE active AND name IN ('topic', 'console')
    QUALIFY row_number() OVER (PARTITION BY agent_id, name ORDER BY place) = 1
)
SELECT message_id, name AS output_name, destination, measurement, record_count, body
FROM messages JOIN marks USING (agent_id) JOIN publishers USING (agent_id, place)
WHERE marked AND input_name = measurement AND destination IS NOT NULL
"""

_INTERVAL_END = f"if(duration > 0, {bucket('taken_at', 'greatest(duration, 1)')} + to_seconds(duration), taken_at)"

STREAM_AGENT_RUN = f"""
WITH {CONFIG_CTES}, {FAULTS}, {_READINGS_CTE}, {PARSED_DATAGRAM_CTES},
started AS (
    SELECT agent_id, name AS measurement, (plugin ->> 'duration')::INTEGER AS duration
    FROM inputs ANTI JOIN faults USING (agent_id) WHERE active
),
taken AS (
    SELECT agent_id, measurement, {_INTERVAL_END} AS collected_at,
           arg_max(sample_id, (taken_at, sample_id)) AS sample_id
    FROM (SELECT sample_id, agent_id, sampled_at AS taken_at, reading.key AS measurement
          FROM host_samples,
               unnest({members("to_json(struct_pack(node, cpu, memory, page, process, filesystem, net, interfaces))")})
                   listed(reading)
          WHERE json_type(reading.value) IN ('OBJECT', 'ARRAY'))
    JOIN started USING (agent_id, measurement) GROUP BY ALL
),
collected AS (
    SELECT taken.*, count(record_no) AS record_count, NULL::DECIMAL(38, 0) AS counter_total
    FROM taken LEFT JOIN (FROM judged_readings WHERE included) USING (sample_id, measurement) GROUP BY ALL
    UNION ALL
    SELECT agent_id, measurement, {_INTERVAL_END}, NULL, count(DISTINCT counter_key), sum(amount)::DECIMAL(38, 0)
    FROM (SELECT *, received_at AS taken_at FROM parsed WHERE status = 'ok') JOIN started USING (agent_id)
    WHERE measurement = 'application' GROUP BY ALL
),
routes AS (
    SELECT agent_id, input_name AS measurement, list(DISTINCT name ORDER BY name) AS names FROM marks
    WHERE active AND marked AND name IS NOT NULL GROUP BY ALL
)
SELECT collected.*, coalesce(names, []) AS outputs FROM collected LEFT JOIN routes USING (agent_id, measurement)
"""

STREAM_CLOSED_COUNTER_FLUSHES = f"""
WITH datagrams AS (FROM datagram_arrivals), {PARSED_DATAGRAM_CTES},
loaded AS (SELECT *, epoch_us(arrived_at) // 60000000 AS load_no FROM parsed WHERE status = 'ok'),
loads AS (SELECT load_no, max(received_at) AS newest FROM loaded GROUP BY ALL),
marks AS (
    SELECT load_no, (SELECT max(newest) FROM loads) AS seen_at_last,
           (SELECT max(earlier.newest) FROM loads earlier WHERE earlier.load_no < own.load_no) AS seen_before
    FROM loads own
),
timed AS (
    SELECT *, {_FLUSH_TIME} AS flush_time, flush_time + INTERVAL 60 SECOND AS closes_at
    FROM loaded JOIN marks USING (load_no)
)
SELECT coalesce(node_ip, '') AS node_ip, coalesce(node_name, '') AS node_name, counter_key, flush_time,
       sum(if(closes_at <= seen_before, 0, amount))::DECIMAL(38, 0) AS total,
       count(*) FILTER ((closes_at <= seen_before) IS NOT TRUE) AS datagram_count,
       count(*) FILTER (closes_at <= seen_before) AS late_count
FROM timed WHERE closes_at <= seen_at_last GROUP BY ALL
"""

STREAM_PLUGIN_AGENT_RUN = f"""
WITH {CONFIG_CTES}, {FAULTS}, {ENVELOPE_CTES},
started AS (
    SELECT agent_id, name AS measurement, (plugin ->> 'duration')::INTEGER AS duration
    FROM inputs ANTI JOIN faults USING (agent_id) WHERE active
),
collected AS (
    SELECT agent_id, measurement, {_INTERVAL_END} AS collected_at,
           list(message_id ORDER BY message_id) AS message_ids, sum(record_count)::BIGINT AS record_count
    FROM (SELECT *, published_at AS taken_at FROM messages) JOIN started USING (agent_id, measurement) GROUP BY ALL
)
SELECT agent_id, measurement, collected_at, name AS output_name, message_ids, record_count, node_name, node_ip,
       map_from_entries([(s.key, s.value ->> '$') FOR s IN {members("config")} IF (s.value ->> '$') IS NOT NULL])
           AS settings
FROM collected JOIN agents USING (agent_id) JOIN marks USING (agent_id)
JOIN (SELECT agent_id, place, config FROM outputs) USING (agent_id, place)
WHERE active AND marked AND input_name = measurement AND name IS NOT NULL AND collected_at <= {NOW}
"""
