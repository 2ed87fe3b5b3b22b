"""DuckDB SQL reference queries for the catalog jobs."""

from tallyfleet.plans.shared_sql import NOW, format_utc

_LATEST_HEARTBEATS_CTE = """
beats AS (
    SELECT * FROM points WHERE measurement = 'node' AND node_ip <> ''
    QUALIFY row_number() OVER (PARTITION BY node_ip ORDER BY ingest_time DESC, point_id DESC) = 1
)"""

_COUNTER_POINTS = (
    "points WHERE measurement = 'application' AND node_ip <> '' AND instance <> ''"
)
_IN_LAST_MINUTE = f"ingest_time > {NOW} - INTERVAL 1 MINUTE AND ingest_time <= {NOW}"

STREAM_SYNC_NODES = f"""
WITH {_LATEST_HEARTBEATS_CTE}
SELECT * FROM node_catalog ANTI JOIN beats USING (node_ip)
UNION ALL
SELECT node_ip, node_name, tags['host_name'], tags['platform'], tags['os'], tags['os_version'], tags['os_release'],
       tags['max_cpus'], tags['ncpus'], tags['bitwidth'], {format_utc("ingest_time", "%Y-%m-%dT%H:%M:%SZ")}
FROM beats
"""

SYNC_NODE_CATALOG = f"""
SELECT synced.*, CASE WHEN stored.node_ip IS NULL THEN 'added'
                      WHEN synced IS NOT DISTINCT FROM stored THEN 'kept' ELSE 'replaced' END AS action
FROM ({STREAM_SYNC_NODES}) synced LEFT JOIN node_catalog stored USING (node_ip)
"""

STREAM_SYNC_MAPPING = f"""
SELECT instance, node_ip, coalesce(m.mapping_key, instance || '@' || node_ip) AS mapping_key,
       m.mapping_key IS NULL AS is_new
FROM instance_mapping m FULL JOIN (SELECT DISTINCT instance, node_ip FROM {_COUNTER_POINTS}) USING (instance, node_ip)
"""

SYNC_INSTANCE_CATALOG = f"""
WITH active AS (SELECT instance, count(DISTINCT node_ip) AS nodes FROM {_COUNTER_POINTS} AND {_IN_LAST_MINUTE} GROUP BY ALL)
SELECT instance, CASE WHEN c.instance IS NULL THEN 'added' WHEN nodes > 0 THEN 'refreshed' ELSE 'kept' END AS action,
       coalesce(nodes, 0) AS node_count
FROM instance_catalog c FULL JOIN active USING (instance)
"""

APPLY_CATALOG_DELETES = """
WITH stored(entity, entry_name) AS (
    SELECT 'node', node_ip FROM node_catalog UNION ALL SELECT 'instance', instance FROM instance_catalog
)
SELECT s.entity, entry_name, min(seq) AS removed_by
FROM stored s LEFT JOIN admin_commands c ON op = 'delete' AND c.entity = s.entity AND target_name IN ('all', entry_name)
GROUP BY ALL
"""

LATEST_NODE_INFO = f"""
WITH {_LATEST_HEARTBEATS_CTE},
attributes AS (
    SELECT node_ip, unnest(map_entries(map_concat(
        MAP {{'node_ip': node_ip, 'node_name': node_name, 'instance': instance,
              'time': {format_utc("ingest_time", "%Y-%m-%dT%H:%M:%S.%fZ")}}},
        coalesce(tags, MAP {{}})
    ))) AS attribute
    FROM beats
)
SELECT node_ip, attribute.key AS attribute_name, attribute.value AS attribute_value
FROM attributes WHERE attribute.value IS NOT NULL
"""

ACTIVE_INSTANCE_PAIRS = f"""
SELECT node_ip, instance, max(ingest_time) AS last_time, instance = max(instance) OVER (PARTITION BY node_ip) AS is_last
FROM {_COUNTER_POINTS} AND {_IN_LAST_MINUTE} GROUP BY node_ip, instance
"""

MEASUREMENT_INSTANCES = """
WITH seen AS (SELECT DISTINCT node_ip, measurement, instance FROM points),
scopes AS (SELECT 'all' AS node_ip UNION SELECT node_ip FROM seen WHERE node_ip <> ''),
wanted AS (
    SELECT node_ip,
           unnest((SELECT list(DISTINCT measurement) FROM seen WHERE measurement <> 'application')) AS measurement
    FROM scopes
)
SELECT w.node_ip, w.measurement, list_sort(list_distinct(list(s.instance))) AS instances
FROM wanted w LEFT JOIN seen s ON s.measurement = w.measurement AND w.node_ip IN ('all', s.node_ip) AND s.instance <> ''
GROUP BY ALL
"""

APPLICATION_INSTANCES = f"""
SELECT node_ip, instance FROM {_COUNTER_POINTS}
UNION SELECT 'all', instance FROM points WHERE measurement = 'application' AND instance <> ''
"""

PAGE_NODE_CATALOG = """
SELECT node_ip, node_name, row_number() OVER (ORDER BY node_ip) - 1 AS row_no, row_no // 20 * 20 AS page_begin,
       count(*) OVER () AS total_rows
FROM node_catalog
"""

FLEET_INVENTORY = """
SELECT os, os_release, platform, count(*) AS node_count, coalesce(sum(cpus), 0)::BIGINT AS cpu_total,
       count(*) - count(cpus) AS unreadable_count
FROM (
    SELECT coalesce(nullif(os, ''), 'unknown') AS os, coalesce(nullif(os_release, ''), 'unknown') AS os_release,
           coalesce(nullif(platform, ''), 'unknown') AS platform,
           if(regexp_full_match(ncpus, '[0-9]{1,9}'), TRY_CAST(ncpus AS BIGINT), NULL) AS cpus
    FROM node_catalog
)
GROUP BY CUBE (os, os_release, platform) HAVING count(*) > 0
"""

MAPPING_DRIFT_REPORT = f"""
WITH reported AS (
    SELECT instance, node_ip, max(ingest_time) AS last_reported, last_reported > {NOW} - INTERVAL 24 HOUR AS active
    FROM {_COUNTER_POINTS} AND ingest_time <= {NOW} GROUP BY instance, node_ip
)
SELECT instance, node_ip, last_reported,
       CASE WHEN mapping_key IS NULL THEN 'unmapped' WHEN active THEN 'current' ELSE 'stale' END AS status,
       node_ip IN (SELECT node_ip FROM node_catalog) AS node_known
FROM instance_mapping FULL JOIN reported USING (instance, node_ip) WHERE mapping_key IS NOT NULL OR active
"""
