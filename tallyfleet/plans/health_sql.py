"""DuckDB SQL equivalents of the host health, identity, clock skew and capacity reports."""

from tallyfleet.plans.agent_sql import FAULTS
from tallyfleet.plans.shared_sql import CONFIG_CTES, NOW, bucket

_HEARTBEAT_POINTS = "points WHERE measurement = 'node' AND node_ip <> ''"
_IS_VALID_SAMPLE = "node_ip <> '' AND node_name <> '' AND sample_time IS NOT NULL AND point_value IS NOT NULL"
_DISK_KEYS = "node_ip, node_name, mount_point, device_name"

_DISK_POINTS_CTE = f"""
disk_points AS (
    SELECT *, tags['mount_point'] AS mount_point, tags['device_name'] AS device_name FROM points
    WHERE measurement = 'filesystem' AND {_IS_VALID_SAMPLE} AND mount_point <> '' AND device_name <> ''
    QUALIFY row_number() OVER (PARTITION BY {_DISK_KEYS}, instance, sample_time ORDER BY point_id DESC) = 1
)"""

NODE_LIVENESS = f"""
SELECT node_ip, c.node_ip IS NOT NULL AS in_catalog, last_heartbeat,
       (epoch_us({NOW}) - epoch_us(last_heartbeat)) // 1000000 AS silent_seconds,
       CASE WHEN silent_seconds < 60 THEN 'alive' WHEN silent_seconds >= 60 THEN 'silent' ELSE 'never' END AS status
FROM node_catalog c
FULL JOIN (SELECT node_ip, max(ingest_time) AS last_heartbeat FROM {_HEARTBEAT_POINTS} AND ingest_time <= {NOW} GROUP BY ALL)
     USING (node_ip)
"""

HEARTBEAT_OUTAGES = f"""
WITH gaps AS (
    SELECT node_ip, ingest_time AS outage_start,
           lead(ingest_time) OVER (PARTITION BY node_ip ORDER BY ingest_time) AS outage_end,
           epoch_us(coalesce(outage_end, {NOW})) - epoch_us(ingest_time) AS micros
    FROM {_HEARTBEAT_POINTS} AND ingest_time <= {NOW}
)
SELECT node_ip, outage_start, outage_end, micros // 1000000 AS outage_seconds FROM gaps WHERE micros > 60000000
"""

NODE_ATTRIBUTE_HISTORY = f"""
WITH marked AS (
    SELECT *, tags['os'] AS os, tags['os_release'] AS os_release, tags['ncpus'] AS ncpus,
           [os, os_release, ncpus] IS DISTINCT FROM
               lag([os, os_release, ncpus]) OVER (PARTITION BY node_ip, node_name ORDER BY ingest_time, point_id)
               AS changed
    FROM {_HEARTBEAT_POINTS} AND node_name <> '' AND os || os_release || ncpus IS NOT NULL
),
numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY node_ip, node_name ORDER BY ingest_time, point_id) AS version
    FROM marked
)
SELECT node_ip, node_name, version::INTEGER AS version_no, os, os_release, ncpus, min(ingest_time) AS valid_from,
       lead(min(ingest_time)) OVER (PARTITION BY node_ip, node_name ORDER BY version) AS valid_to,
       count(*) AS heartbeat_count
FROM numbered GROUP BY node_ip, node_name, version, os, os_release, ncpus
"""

NODE_IDENTITY_CONFLICTS = f"""
WITH counted AS (
    SELECT *, {bucket("ingest_time", 60)} AS minute,
           count(DISTINCT node_name) OVER (PARTITION BY node_ip) AS name_count,
           count(DISTINCT node_name) OVER (PARTITION BY node_ip, minute) AS names_in_minute
    FROM {_HEARTBEAT_POINTS} AND node_name <> ''
)
SELECT node_ip, node_name, name_count, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen,
       count(DISTINCT minute) FILTER (names_in_minute > 1) AS shared_minutes
FROM counted WHERE name_count > 1 GROUP BY ALL
"""

STREAM_UPTIME_SESSIONS = f"""
WITH marked AS (
    SELECT *, epoch(sample_time) - epoch(lag(sample_time) OVER (PARTITION BY node_ip, node_name ORDER BY sample_time))
              AS gap
    FROM (SELECT DISTINCT node_ip, node_name, sample_time FROM {_HEARTBEAT_POINTS} AND node_name <> '' AND sample_time IS NOT NULL)
)
SELECT node_ip, node_name, min(sample_time) AS session_start, max(sample_time) AS session_end,
       count(*) AS heartbeat_count
FROM (SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY node_ip, node_name ORDER BY sample_time) AS run
      FROM marked)
GROUP BY node_ip, node_name, run
"""

STREAM_CPU_ALARMS = f"""
WITH samples AS (
    SELECT node_ip, node_name, sample_time, arg_max(point_value, point_id) AS idle FROM points
    WHERE measurement = 'cpu' AND instance = 'idle' AND {_IS_VALID_SAMPLE} GROUP BY ALL
),
marked AS (
    SELECT *, idle >= 10 OR epoch(sample_time) - epoch(lag(sample_time) OVER in_order) > 120 AS breaks
    FROM samples WINDOW in_order AS (PARTITION BY node_ip, node_name ORDER BY sample_time)
)
SELECT node_ip, node_name, min(sample_time) AS started_at, list(sample_time ORDER BY sample_time)[3] AS raised_at,
       max(sample_time) AS last_hot_at, count(*) AS point_count, min(idle) AS min_idle
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY node_ip, node_name ORDER BY sample_time) AS run FROM marked)
WHERE idle < 10 GROUP BY node_ip, node_name, run HAVING count(*) >= 3
"""

INGEST_LAG_REPORT = """
WITH hosts AS (
    SELECT node_ip, coalesce(node_name, '') AS node_name,
           list_sort(list(epoch_us(ingest_time) - epoch_us(sample_time))) AS lags
    FROM points WHERE node_ip <> '' AND sample_time IS NOT NULL GROUP BY ALL
)
SELECT node_ip, node_name, len(lags) AS point_count, len([one FOR one IN lags IF one > 60000000]) AS late_count,
       len([one FOR one IN lags IF one < 0]) AS ahead_count, lags[(point_count + 1) // 2] AS median_lag_us,
       lags[(99 * point_count + 99) // 100] AS p99_lag_us, lags[-1] AS max_lag_us
FROM hosts
"""

TWO_CLOCK_COMPARISON = f"""
WITH placed AS (
    SELECT instance, point_value, {bucket("sample_time", 300)} AS by_sample, {bucket("ingest_time", 300)} AS by_ingest
    FROM points
    WHERE measurement = 'application' AND instance IS NOT NULL AND sample_time IS NOT NULL AND point_value IS NOT NULL
)
SELECT instance, bucket_start, coalesce(sampled, 0) AS sample_sum, coalesce(written, 0) AS ingest_sum,
       coalesce(moved, 0) AS moved_count
FROM (SELECT instance, by_sample AS bucket_start, sum(point_value) AS sampled,
             count(*) FILTER (by_sample <> by_ingest) AS moved FROM placed GROUP BY ALL)
FULL JOIN (SELECT instance, by_ingest AS bucket_start, sum(point_value) AS written FROM placed GROUP BY ALL)
     USING (instance, bucket_start)
"""

TOP_CPU_NODES = f"""
WITH loads AS (
    SELECT {bucket("ingest_time", 3600)} AS hour_start, node_ip, count(*) AS point_count,
           sum(round((100 - point_value) * 100)::BIGINT) / (100 * count(*)) AS mean_busy
    FROM points WHERE measurement = 'cpu' AND instance = 'idle' AND node_ip <> '' AND point_value BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY mean_busy DESC, node_ip))::INTEGER AS place,
       node_ip, mean_busy, point_count
FROM loads QUALIFY place <= 10
"""

FILESYSTEM_USAGE = f"""
WITH {_DISK_POINTS_CTE},
samples AS (
    PIVOT disk_points ON instance IN ('size', 'used', 'inodes_size', 'inodes_used') USING max(point_value)
    GROUP BY {_DISK_KEYS}, sample_time
)
SELECT {_DISK_KEYS}, sample_time, size AS size_kib, used / size AS used_share,
       if(inodes_size > 0, inodes_used / inodes_size, NULL) AS inode_share
FROM samples WHERE used IS NOT NULL AND size > 0
QUALIFY row_number() OVER (PARTITION BY {_DISK_KEYS} ORDER BY sample_time DESC) = 1
"""

DISK_FILL_FORECAST = f"""
WITH {_DISK_POINTS_CTE},
fits AS (
    SELECT {_DISK_KEYS}, count(*) AS sample_count,
           regr_slope(change, days) AS growth_per_day, regr_intercept(point_value, days) AS fitted_used
    FROM (SELECT *, (epoch(sample_time) - epoch({NOW})) / 86400 AS days,
                 point_value - first(point_value) OVER (PARTITION BY {_DISK_KEYS}, instance ORDER BY sample_time) AS change
          FROM disk_points)
    WHERE instance = 'used' AND sample_time <= {NOW}
    GROUP BY ALL HAVING count(*) >= 3 AND epoch(max(sample_time)) - epoch(min(sample_time)) >= 86400
),
sizes AS (
    SELECT {_DISK_KEYS}, arg_max(point_value, sample_time) AS size FROM disk_points
    WHERE instance = 'size' AND sample_time <= {NOW} GROUP BY ALL
)
SELECT fits.*,
       if(size IS NULL OR growth_per_day < 1, NULL, greatest((size - fitted_used) / growth_per_day, 0)) AS days_to_full
FROM fits LEFT JOIN sizes USING ({_DISK_KEYS})
"""

INTERFACE_UTILISATION = f"""
WITH kept AS (
    SELECT *, tags['interface'] AS interface FROM points WHERE {_IS_VALID_SAMPLE} AND interface <> ''
    QUALIFY row_number() OVER (
        PARTITION BY node_ip, node_name, interface, measurement, instance, sample_time ORDER BY point_id DESC) = 1
),
rates AS (
    SELECT node_ip, node_name, interface, instance, sample_time, point_value,
           epoch(sample_time) - epoch(lag(sample_time) OVER (
               PARTITION BY node_ip, node_name, interface, instance ORDER BY sample_time)) AS gap
    FROM kept WHERE measurement = 'net' AND instance IN ('tx', 'rx')
),
speeds AS (
    SELECT node_ip, node_name, interface, sample_time,
           if(regexp_full_match(tags['factor'], '[0-9]{{1,12}}'),
              point_value * TRY_CAST(tags['factor'] AS BIGINT), NULL) AS link_bits
    FROM kept WHERE measurement = 'interfaces' AND instance = 'speed'
)
SELECT node_ip, node_name, interface, instance, sample_time,
       if(gap <= 300, 8 * point_value / gap, NULL) AS bits_per_second, link_bits,
       if(link_bits > 0, bits_per_second / link_bits, NULL) AS utilisation
FROM rates ASOF LEFT JOIN speeds USING (node_ip, node_name, interface, sample_time)
"""

STREAM_SILENCE_EVENTS = f"""
WITH lapses AS (
    SELECT node_ip, ingest_time, lead(ingest_time) OVER (PARTITION BY node_ip ORDER BY ingest_time) AS next_time
    FROM (SELECT DISTINCT node_ip, ingest_time FROM {_HEARTBEAT_POINTS})
    QUALIFY coalesce(next_time, max(ingest_time) OVER ()) > ingest_time + INTERVAL 60 SECOND
)
SELECT node_ip, ingest_time + INTERVAL 60 SECOND AS event_time, 'silent' AS event, ingest_time AS last_heartbeat
FROM lapses
UNION ALL SELECT node_ip, next_time, 'back', ingest_time FROM lapses WHERE next_time IS NOT NULL
"""

COLLECTION_LOSS_AUDIT = f"""
WITH {CONFIG_CTES}, {FAULTS},
expected AS (
    SELECT agent_id, node_ip, node_name, name AS measurement, (plugin ->> 'duration')::INTEGER AS duration_seconds
    FROM inputs JOIN agents USING (agent_id) ANTI JOIN faults USING (agent_id)
    WHERE active AND duration_seconds > 0 AND name <> 'application'
      AND (agent_id, name) IN (SELECT (agent_id, input_name) FROM marks WHERE active AND marked AND name = 'tsdb')
),
samples AS (
    SELECT *, epoch_us(sample_time) - lag(epoch_us(sample_time)) OVER along AS gap_us
    FROM (SELECT DISTINCT measurement, node_ip, node_name, sample_time FROM points WHERE sample_time IS NOT NULL)
    WINDOW along AS (PARTITION BY measurement, node_ip, node_name ORDER BY sample_time)
),
gaps AS (
    SELECT *, gap_us / (duration_seconds * 1000000::BIGINT) AS intervals
    FROM expected LEFT JOIN samples USING (measurement, node_ip, node_name)
)
SELECT agent_id, measurement, duration_seconds, count(sample_time) AS sample_count,
       count(*) FILTER (intervals > 10) AS pause_count,
       coalesce(sum(greatest(floor(intervals + 0.5) - 1, 0)) FILTER (intervals <= 10), 0)::BIGINT AS missed_count,
       missed_count / nullif(missed_count + sample_count, 0) AS loss_share, max(sample_time) AS last_sample
FROM gaps GROUP BY agent_id, measurement, duration_seconds
"""
