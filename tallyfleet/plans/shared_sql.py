"""DuckDB SQL fragments shared by the reference queries. CTE fragments belong in a WITH clause."""

NOW = "TIMESTAMPTZ '2025-06-30 12:07:30+00'"

DEVICE_TAG_COLUMNS = """
    coalesce(tags['mount_point'], '') AS mount_point,
    coalesce(tags['device_name'], '') AS device_name,
    coalesce(tags['interface'], '') AS interface
"""

CHART_TAG_COLUMNS = """
    if(measurement = 'filesystem', coalesce(tags['mount_point'], ''), '') AS mount_point,
    if(measurement = 'filesystem', coalesce(tags['device_name'], ''), '') AS device_name,
    if(measurement = 'interfaces', coalesce(tags['interface'], ''), '') AS interface
"""

HOST_CHART_ROUTES = (
    "'cpu', 'memory', 'interfaces', 'filesystem', 'process', 'net', 'page'"
)

CHART_VALUE_AGG = """
    CASE WHEN any_value(measurement) IN ('cpu', 'memory', 'interfaces') THEN avg(point_value)
         WHEN any_value(measurement) IN ('filesystem', 'process') THEN max(point_value)
         ELSE sum(point_value) END
"""

CHARTABLE_FILTER = "node_ip <> '' AND instance <> '' AND point_value IS NOT NULL"


def bucket(time_expr: str, seconds: int | str) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned bucket."""
    return f"to_timestamp(epoch_us({time_expr}) // ({seconds}::BIGINT * 1000000) * {seconds})"


def utc_date(time_expr: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({time_expr}))::DATE"


def format_utc(time_expr: str, time_format: str) -> str:
    """Return SQL that formats a timestamp as a UTC string."""
    return f"strftime(make_timestamp(epoch_us({time_expr})), '{time_format}')"


def members(json: str) -> str:
    """Return SQL that lists a JSON object's key-value pairs. Non-objects yield an empty list."""
    return f"coalesce(map_entries(TRY_CAST(if(json_type({json}) = 'OBJECT', {json}, NULL) AS MAP(VARCHAR, JSON))), [])"


def json_array_elements(json: str) -> str:
    """Return SQL that lists a JSON array's elements. Non-arrays yield an empty list."""
    return f"coalesce(json_extract({json}, '$[*]'), [])"


def is_json_number(json: str) -> str:
    """Return a SQL predicate that checks whether a JSON value is a number."""
    return f"coalesce(json_type({json}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)"


CONFIG_CTES = f"""
files AS (SELECT *, if(json_valid(config_json), config_json, NULL)::JSON AS doc FROM agent_configs),
agents AS (
    SELECT agent_id, doc,
           CASE WHEN (doc ->> '$.node.name') = '' THEN host_name
                ELSE coalesce(doc ->> '$.node.name', 'unknown') END AS node_name,
           coalesce(nullif(doc ->> '$.node.ip', ''), local_ip) AS node_ip
    FROM files WHERE json_type(doc) = 'OBJECT'
),
plugins AS (
    SELECT agent_id, kind, (place - 1)::INTEGER AS place, plugin, plugin ->> 'plugin_name' AS name,
           coalesce((plugin -> 'active')::VARCHAR = 'true', false) AS active, plugin -> 'config' AS config
    FROM agents, unnest(['input', 'output']) kinds(kind),
         unnest({json_array_elements("doc -> (kind || '_plugin')")}) WITH ORDINALITY listed(plugin, place)
),
inputs AS (SELECT * FROM plugins WHERE kind = 'input'),
outputs AS (SELECT * FROM plugins WHERE kind = 'output'),
first_inputs AS (
    SELECT agent_id, name, string_split(config ->> 'include', ';') AS include FROM inputs WHERE active
    QUALIFY row_number() OVER (PARTITION BY agent_id, name ORDER BY place) = 1
),
marks AS (
    SELECT agent_id, place, name, active, mark.key AS input_name, nullif(mark.value::VARCHAR, 'null') = 'true' AS marked
    FROM outputs, unnest({members("plugin -> 'inputs'")}) listed(mark)
)"""

PARSED_DATAGRAM_CTES = r"""
judged AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'missing'
                   WHEN strlen(payload) > 4096 THEN 'too_long'
                   WHEN len(string_split(payload, '|')) <> 2 THEN 'bad_shape'
                   WHEN NOT regexp_full_match(split_part(payload, '|', 2), '[+-]?[0-9]+') THEN 'bad_number'
                   WHEN TRY_CAST(split_part(payload, '|', 2) AS BIGINT) IS NULL THEN 'out_of_range'
                   ELSE 'ok' END AS status
    FROM datagrams
),
parsed AS (
    SELECT *, if(status = 'ok', split_part(payload, '|', 1), NULL) AS counter_key,
           if(status = 'ok', TRY_CAST(split_part(payload, '|', 2) AS BIGINT), NULL) AS amount
    FROM judged
)"""


def build_envelope_ctes(source: str) -> str:
    """Build the bodies, messages (parseable only), records and fields CTEs from a query over the envelope queue."""
    return f"""
bodies AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM ({source})),
messages AS (
    SELECT *, doc ->> 'name' AS measurement, json_array_length(doc -> 'data')::INTEGER AS record_count FROM bodies
    WHERE json_type(doc -> 'name') = 'VARCHAR' AND (doc ->> 'name') <> '' AND json_type(doc -> 'data') = 'ARRAY'
),
records AS (
    SELECT message_id, agent_id, published_at, measurement, (place - 1)::INTEGER AS record_no,
           record ->> 'time' AS record_time,
           if(strftime(try_strptime(record_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = record_time,
              to_timestamp(epoch(try_strptime(record_time, '%Y-%m-%d %H:%M:%S'))), NULL) AS sample_time,
           record ->> '$.tag.node_ip' AS node_ip, record ->> '$.tag.node_name' AS node_name,
           {members("record -> 'tag'")} AS tag_members, {members("record -> 'field'")} AS field_members,
           map_from_entries([(tag.key, tag.value ->> '$') FOR tag IN tag_members IF (tag.value ->> '$') IS NOT NULL])
               AS all_tags,
           map_from_entries([
               (if(tag.key = 'instance', 'interface', tag.key), tag.value) FOR tag IN map_entries(all_tags)
               IF tag.key NOT IN ('node_ip', 'node_name') AND (tag.key <> 'interface' OR all_tags['instance'] IS NULL)
           ]) AS tags,
           map_from_entries([
               (field.key, field.value::DOUBLE) FOR field IN field_members IF {is_json_number("field.value")}
           ]) AS numbers
    FROM messages, unnest({json_array_elements("doc -> 'data'")}) WITH ORDINALITY listed(record, place)
),
fields AS (
    SELECT records.*, field.key AS instance, field.value AS point_value
    FROM records, unnest(map_entries(numbers)) listed(field)
)"""


ENVELOPE_CTES = build_envelope_ctes("SELECT DISTINCT * FROM envelopes")

MODULE_INSTANCES_CTE = """
holdings AS (
    SELECT DISTINCT project, service, module, instance FROM view_entries, unnest(instances) listed(instance)
    WHERE entity = 'module'
)"""

TREE_COMMAND_CTES = """
calls AS (
    SELECT seq, op, entity, project, if(entity = 'project', '', service) AS service,
           if(entity = 'module', module, '') AS module, coalesce(instances, []) AS instances
    FROM admin_commands WHERE entity IN ('project', 'service', 'module')
)"""


def scope_matches(scope: str, entry: str) -> str:
    """Return a SQL predicate that checks whether a wildcard path matches an entry of the same entity type."""
    path_match = " AND ".join(
        f"{scope}.{col} IN ('all', {entry}.{col})"
        for col in ("project", "service", "module")
    )
    return f"{scope}.entity = {entry}.entity AND {path_match}"
