"""DuckDB SQL equivalents of the module, service and project ownership reports."""

from tallyfleet.plans.catalog_sql import STREAM_SYNC_MAPPING, STREAM_SYNC_NODES
from tallyfleet.plans.shared_sql import MODULE_INSTANCES_CTE, NOW, bucket, utc_date
from tallyfleet.plans.tree_sql import APPLY_VIEW_COMMANDS, REPLAY_CTES

_COUNTERS_CTE = "counters AS (SELECT * FROM points WHERE measurement = 'application' AND point_value IS NOT NULL)"

_ENTITY_LEVELS = "unnest(['project', 'service', 'module']) levels(entity)"
_OWNER_COLUMNS = "entity, project, if(entity = 'project', '', service) AS service, if(entity = 'module', module, '') AS module"

_MODULE_NODES_CTES = f"""{MODULE_INSTANCES_CTE},
reached AS (
    SELECT project, service, module, instance, node_ip
    FROM (SELECT project, service, module FROM view_entries WHERE entity = 'module')
    LEFT JOIN (FROM holdings JOIN instance_mapping USING (instance)) USING (project, service, module)
)"""

MODULE_DRILLDOWN_SERIES = f"""
WITH {MODULE_INSTANCES_CTE}, {_COUNTERS_CTE}
SELECT project, service, module, instance, node_ip, {bucket("ingest_time", 300)} AS bucket_start,
       sum(point_value) AS sum_value
FROM holdings JOIN instance_mapping USING (instance) JOIN counters USING (instance, node_ip)
WHERE ingest_time > {NOW} - INTERVAL 168 HOUR AND ingest_time <= {NOW} GROUP BY ALL
"""

VIEW_COUNTER_ROLLUP = f"""
WITH {MODULE_INSTANCES_CTE}, {_COUNTERS_CTE}
SELECT entity, project, service, module, {utc_date("ingest_time")} AS ingest_date, sum(point_value) AS sum_value,
       count(DISTINCT instance) AS instance_count, count(DISTINCT nullif(node_ip, '')) AS node_count
FROM (SELECT DISTINCT {_OWNER_COLUMNS}, instance FROM holdings, {_ENTITY_LEVELS}) JOIN counters USING (instance) GROUP BY ALL
"""

COUNTERS_BY_HISTORIC_OWNER = f"""
WITH {REPLAY_CTES}, {_COUNTERS_CTE},
credited AS (
    SELECT DISTINCT {_OWNER_COLUMNS}, point_id, instance, ingest_time, point_value
    FROM timed_spells JOIN counters USING (instance), {_ENTITY_LEVELS}
    WHERE ingest_time >= valid_from AND ingest_time < valid_to
)
SELECT entity, project, service, module, {utc_date("ingest_time")} AS ingest_date, sum(point_value) AS sum_value,
       count(*) AS point_count, count(DISTINCT instance) AS instance_count
FROM credited GROUP BY ALL
"""

MODULE_HOST_LOAD = f"""
WITH {_MODULE_NODES_CTES},
loads AS (
    SELECT node_ip, avg(100 - point_value) AS busy FROM points
    WHERE measurement = 'cpu' AND instance = 'idle' AND ingest_time > {NOW} - INTERVAL 1 HOUR AND ingest_time <= {NOW}
    GROUP BY ALL
)
SELECT project, service, module, count(node_ip) AS node_count, count(busy) AS reporting_count,
       avg(busy) AS mean_busy, max(busy) AS max_busy
FROM (SELECT DISTINCT project, service, module, node_ip FROM reached) LEFT JOIN loads USING (node_ip) GROUP BY ALL
"""

MODULE_OUTAGE_IMPACT = f"""
WITH {_MODULE_NODES_CTES},
beating AS (
    SELECT DISTINCT node_ip, true AS alive FROM points
    WHERE measurement = 'node' AND ingest_time > {NOW} - INTERVAL 60 SECOND AND ingest_time <= {NOW}
)
SELECT project, service, module, count(DISTINCT node_ip) AS node_count,
       count(DISTINCT node_ip) FILTER (alive IS NULL) AS silent_count,
       count(DISTINCT instance) - count(DISTINCT instance) FILTER (alive) AS dark_instances,
       CASE WHEN node_count = 0 THEN 'unmapped' WHEN silent_count = node_count THEN 'down'
            WHEN silent_count > 0 THEN 'degraded' ELSE 'up' END AS status
FROM reached LEFT JOIN beating USING (node_ip) GROUP BY project, service, module
"""

INSTANCE_COVERAGE_REPORT = f"""
WITH {MODULE_INSTANCES_CTE}
SELECT instance, c.instance IS NOT NULL AS in_catalog, coalesce(nodes, 0) AS mapped_nodes,
       coalesce(modules, 0) AS module_count, last_reported
FROM instance_catalog c
FULL JOIN (SELECT instance, count(*) AS nodes FROM instance_mapping GROUP BY ALL) USING (instance)
FULL JOIN (SELECT instance, count(*) AS modules FROM holdings GROUP BY ALL) USING (instance)
FULL JOIN (SELECT instance, max(ingest_time) AS last_reported FROM points
           WHERE measurement = 'application' GROUP BY ALL) USING (instance)
WHERE instance <> ''
"""

STREAM_MODULE_COUNTERS = f"""
WITH {MODULE_INSTANCES_CTE}, {_COUNTERS_CTE}
SELECT project, service, module, {bucket("sample_time", 60)} - to_minutes(back) AS window_start,
       sum(point_value) AS sum_value, count(*) AS point_count
FROM counters JOIN holdings USING (instance), unnest(range(5)) windows(back) WHERE sample_time IS NOT NULL GROUP BY ALL
"""

MODULE_HOSTS_AFTER_SYNC = f"""
WITH edited AS ({APPLY_VIEW_COMMANDS}),
reached AS (
    SELECT project, service, module, node_ip, count(DISTINCT instance) AS found
    FROM (SELECT *, unnest(instances) AS instance FROM edited) JOIN ({STREAM_SYNC_MAPPING}) USING (instance)
    GROUP BY ALL
)
SELECT project, service, module, coalesce(reached.node_ip, '') AS node_ip, coalesce(found, 0) AS instance_count,
       synced.node_ip IS NOT NULL AS node_known, node_name, os, os_release, platform, ncpus, last_seen,
       2 > (SELECT count(*) FROM edited above
            WHERE above.entity <> 'module' AND above.project = m.project AND above.service IN ('', m.service))
           AS is_orphan
FROM edited m LEFT JOIN reached USING (project, service, module)
LEFT JOIN ({STREAM_SYNC_NODES}) synced ON synced.node_ip = reached.node_ip
WHERE entity = 'module'
"""

MODULE_AVAILABILITY = f"""
WITH {MODULE_INSTANCES_CTE},
period AS (SELECT epoch_us({NOW}) AS end_us, end_us - 30 * 86400000000 AS start_us),
hosts AS (SELECT DISTINCT project, service, module, node_ip FROM holdings JOIN instance_mapping USING (instance)),
sizes AS (SELECT project, service, module, count(*) AS node_count FROM hosts GROUP BY ALL),
lives AS (
    SELECT node_ip, at_us, least(at_us + 60000000, lead(at_us) OVER (PARTITION BY node_ip ORDER BY at_us)) AS until_us
    FROM (SELECT DISTINCT node_ip, epoch_us(ingest_time) AS at_us FROM points WHERE measurement = 'node')
),
steps AS (
    SELECT node_ip, at_us, sum(step) AS step
    FROM (SELECT node_ip, at_us, 1 AS step FROM lives UNION ALL SELECT node_ip, until_us, -1 FROM lives)
    GROUP BY ALL HAVING sum(step) <> 0
),
moments AS (
    SELECT project, service, module, greatest(at_us, start_us) AS at_us, end_us, sum(step) AS step
    FROM (SELECT project, service, module, at_us, step FROM hosts JOIN steps USING (node_ip)
          UNION ALL
          SELECT project, service, module, (start_us // 86400000000 + day_no) * 86400000000, 0
          FROM sizes, period, range(31) days(day_no)) every, period
    WHERE every.at_us < end_us GROUP BY ALL
),
stretches AS (
    SELECT project, service, module, at_us, make_timestamp(at_us)::DATE AS day, sum(step) OVER along AS alive,
           coalesce(lead(at_us) OVER along, end_us) - at_us AS micros
    FROM moments WINDOW along AS (PARTITION BY project, service, module ORDER BY at_us)
)
SELECT project, service, module, day, sum(if(alive = node_count, micros, 0))::BIGINT AS up_micros,
       sum(if(alive NOT IN (0, node_count), micros, 0))::BIGINT AS degraded_micros,
       sum(if(alive = 0, micros, 0))::BIGINT AS down_micros,
       (up_micros + degraded_micros) / sum(micros) AS availability,
       count(*) FILTER (alive = 0 AND alive_before IS DISTINCT FROM 0) AS outage_count
FROM (SELECT *, lag(alive) OVER (PARTITION BY project, service, module, day ORDER BY at_us) AS alive_before
      FROM stretches)
JOIN sizes USING (project, service, module) GROUP BY project, service, module, day
"""
