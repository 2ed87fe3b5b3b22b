"""DuckDB SQL equivalents of the API read request jobs."""

from tallyfleet.plans.shared_sql import (
    CHART_TAG_COLUMNS,
    CHART_VALUE_AGG,
    HOST_CHART_ROUTES,
    bucket,
    scope_matches,
    format_utc,
)

_VALIDATED_REQUESTS_CTE = f"""
checked AS (
    SELECT *, route IN ({HOST_CHART_ROUTES}, 'application') AS is_chart,
           CASE WHEN route = 'application' THEN [ip, time_range, instance] WHEN is_chart THEN [ip, time_range]
                WHEN route IN ('nodes', 'node_instances') THEN [ip] WHEN route = 'instance_nodes' THEN [instance]
                WHEN route = 'projects' THEN [project] WHEN route = 'services' THEN [project, service]
                WHEN route = 'modules' THEN [project, service, module]
                WHEN route IN ('instances', 'search') THEN [] END AS required,
           CASE WHEN required IS NULL THEN 'unknown_route'
                WHEN len([given FOR given IN required IF coalesce(given, '') = '']) > 0 THEN 'missing_parameter'
                WHEN is_chart AND NOT regexp_full_match(time_range, '[0-9]{{1,4}}[smhdw]') THEN 'bad_range'
                ELSE 'ok' END AS status
    FROM api_requests
),
chart_calls AS (
    SELECT *, TRY_CAST(time_range[:-2] AS BIGINT)
              * CASE time_range[-1] WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 WHEN 'd' THEN 86400
                     ELSE 604800 END AS range_seconds,
           CASE time_range WHEN '1h' THEN 60 WHEN '1d' THEN 60 WHEN '30d' THEN 600 WHEN '90d' THEN 1800
                ELSE 300 END AS bucket_seconds,
           CASE WHEN route IN ('cpu', 'memory', 'interfaces') THEN 'mean'
                WHEN route IN ('filesystem', 'process') THEN 'max' ELSE 'sum' END AS method
    FROM checked WHERE is_chart AND status = 'ok'
)"""

_IN_RANGE = """
    point_value IS NOT NULL AND ingest_time <= requested_at
    AND epoch_us(ingest_time) > epoch_us(requested_at) - range_seconds * 1000000
"""

VALIDATE_API_REQUESTS = f"""
WITH {_VALIDATED_REQUESTS_CTE}
SELECT request_id, checked.status, range_seconds, bucket_seconds, method
FROM checked LEFT JOIN chart_calls USING (request_id)
"""

ANSWER_NODE_METRIC_REQUESTS = f"""
WITH {_VALIDATED_REQUESTS_CTE}
SELECT request_id, p.instance, {CHART_TAG_COLUMNS}, {bucket("ingest_time", "bucket_seconds")} AS bucket_start,
       {CHART_VALUE_AGG} AS bucket_value
FROM chart_calls JOIN points p ON measurement = route AND node_ip = ip
WHERE route <> 'application' AND p.instance <> '' AND {_IN_RANGE} GROUP BY ALL
"""

ANSWER_APPLICATION_REQUESTS = f"""
WITH {_VALIDATED_REQUESTS_CTE}
SELECT request_id, p.instance, {bucket("ingest_time", "bucket_seconds")} AS bucket_start, sum(point_value) AS sum_value
FROM chart_calls c JOIN points p ON measurement = route AND ip IN ('all', node_ip) AND c.instance IN ('all', p.instance)
WHERE route = 'application' AND p.instance IS NOT NULL AND {_IN_RANGE} GROUP BY ALL
"""

PACKED_CHART_REPLIES = f"""
WITH {_VALIDATED_REQUESTS_CTE},
filled AS (
    FROM ({ANSWER_NODE_METRIC_REQUESTS})
    UNION ALL SELECT request_id, instance, '', '', '', bucket_start, sum_value FROM ({ANSWER_APPLICATION_REQUESTS})
),
series AS (
    SELECT * EXCLUDE (bucket_start, bucket_value), map_from_entries(list((bucket_start, bucket_value))) AS found
    FROM filled GROUP BY ALL
)
SELECT request_id, method, instance, mount_point, device_name, interface, bucket_seconds, chunk_no::INTEGER AS chunk_no,
       starts[chunk_no * 5000 + 1] AS newest_bucket,
       [found[start] FOR start IN starts[chunk_no * 5000 + 1 : chunk_no * 5000 + 5000]] AS bucket_values
FROM (
    SELECT series.*, method, bucket_seconds, list_reverse(generate_series(
               {bucket("requested_at - to_seconds(range_seconds)", "bucket_seconds")},
               requested_at, to_seconds(bucket_seconds)
           )) AS starts
    FROM series JOIN chart_calls USING (request_id)
), unnest(range((len(starts) + 4999) // 5000)) chunks(chunk_no)
"""

ANSWER_NODE_LIST_REQUESTS = f"""
SELECT request_id, node_catalog.*, {format_utc("requested_at", "%Y-%m-%dT%H:%M:%S.%f000Z")} AS server_time
FROM api_requests JOIN node_catalog ON ip IN ('all', node_ip) WHERE route = 'nodes' AND ip <> ''
"""

ANSWER_MAPPING_REQUESTS = """
SELECT request_id, m.* FROM api_requests r JOIN instance_mapping m ON r.ip = m.node_ip
WHERE route = 'node_instances' AND r.ip <> ''
UNION ALL
SELECT request_id, m.* FROM api_requests r JOIN instance_mapping m ON r.instance = m.instance
WHERE route = 'instance_nodes' AND r.instance <> ''
"""

ANSWER_VIEW_REQUESTS = f"""
WITH {_VALIDATED_REQUESTS_CTE},
lookups AS (
    SELECT request_id, route[:-2] AS entity, project, if(route = 'projects', '', service) AS service,
           if(route = 'modules', module, '') AS module
    FROM checked WHERE status = 'ok' AND route IN ('projects', 'services', 'modules')
)
SELECT request_id, e.* FROM lookups l JOIN view_entries e ON {scope_matches("l", "e")}
"""

ANSWER_INSTANCE_REQUESTS = """
SELECT request_id, c.instance, NULL::BOOLEAN AS literal_match
FROM api_requests r JOIN instance_catalog c ON r.instance IN ('all', c.instance) WHERE route = 'instances'
UNION ALL
SELECT request_id, c.instance, contains(c.instance, coalesce(search_text, ''))
FROM api_requests JOIN instance_catalog c ON try(regexp_matches(c.instance, coalesce(search_text, '')))
WHERE route = 'search'
"""

BUILD_SEARCH_INDEX = """
SELECT substring(instance, place, 3) AS trigram, count(DISTINCT instance) AS name_count
FROM instance_catalog, range(1, length(instance) - 1) places(place) GROUP BY ALL
"""
