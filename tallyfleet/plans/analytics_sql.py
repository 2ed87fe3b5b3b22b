"""DuckDB SQL for graph algorithms, anomaly scores and the exact values used to validate estimates and models."""

from tallyfleet.plans.shared_sql import (
    CHARTABLE_FILTER,
    NOW,
    PARSED_DATAGRAM_CTES,
    bucket,
    utc_date,
)

_NEIGHBORS_CTE = """
neighbours AS (
    SELECT DISTINCT a.node_ip, b.node_ip AS other FROM instance_mapping a JOIN instance_mapping b USING (instance)
)"""

DEPLOYMENT_COMPONENTS = f"""
WITH RECURSIVE {_NEIGHBORS_CTE},
reaches(node_ip, origin) AS (
    SELECT node_ip, node_ip FROM neighbours GROUP BY node_ip HAVING node_ip = min(other)
    UNION SELECT other, origin FROM reaches JOIN neighbours USING (node_ip) WHERE other > origin
),
grouped AS (SELECT node_ip, min(origin) AS group_ip FROM reaches GROUP BY ALL)
SELECT node_ip, group_ip, node_count, instance_count
FROM grouped JOIN (
    SELECT group_ip, count(DISTINCT node_ip) AS node_count, count(DISTINCT instance) AS instance_count
    FROM grouped JOIN instance_mapping USING (node_ip) GROUP BY ALL
) USING (group_ip)
"""

OUTAGE_SPREAD_HOPS = f"""
WITH RECURSIVE {_NEIGHBORS_CTE},
reached(node_ip, hops, source_ip) USING KEY (node_ip) AS (
    SELECT node_ip, 0, node_ip FROM points WHERE measurement = 'node' AND ingest_time <= {NOW} GROUP BY node_ip
    HAVING max(ingest_time) <= {NOW} - INTERVAL 60 SECOND AND max(ingest_time) > {NOW} - INTERVAL 24 HOUR
    UNION ALL
    SELECT other, min(hops) + 1, min(source_ip) FROM reached JOIN neighbours USING (node_ip)
    WHERE NOT EXISTS (FROM recurring.reached known WHERE known.node_ip = other) GROUP BY other
)
SELECT node_ip, hops, source_ip FROM (SELECT DISTINCT node_ip FROM instance_mapping) LEFT JOIN reached USING (node_ip)
"""

COUNTER_ANOMALY_SCORES = f"""
WITH counters AS (
    SELECT *, ingest_time <= {NOW} - INTERVAL 1 HOUR AS is_history FROM points
    WHERE measurement = 'application' AND {CHARTABLE_FILTER} AND ingest_time <= {NOW}
),
norms AS (
    SELECT node_ip, instance, median(point_value) AS baseline, mad(point_value) AS spread
    FROM counters WHERE is_history GROUP BY ALL HAVING count(*) >= 10
)
SELECT point_id, node_ip, instance, baseline, spread, (point_value - baseline) / greatest(spread, 1) AS score,
       abs(score) > 6 AS is_anomaly
FROM counters JOIN norms USING (node_ip, instance) WHERE NOT is_history
"""

EXACT_SERIES_CARDINALITY = f"""
WITH seen AS (
    SELECT measurement, {utc_date("ingest_time")} AS ingest_date, count(*) AS written,
           (node_ip, node_name, instance, list_sort(coalesce(map_entries(tags), []))) AS series
    FROM points GROUP BY ALL
),
days AS (
    SELECT measurement, ingest_date, sum(written)::BIGINT AS point_count, count(*) AS day_series FROM seen GROUP BY ALL
)
SELECT d.*, count(DISTINCT series) AS week_series
FROM days d JOIN seen s ON s.measurement = d.measurement AND s.ingest_date BETWEEN d.ingest_date - 6 AND d.ingest_date
GROUP BY ALL
"""

SORTED_DAILY_VALUES = f"""
SELECT measurement, instance, {utc_date("ingest_time")} AS ingest_date, list_sort(list(point_value)) AS sorted_values
FROM points WHERE measurement <> 'node' AND instance <> '' AND point_value IS NOT NULL GROUP BY ALL
"""

HOURLY_KEY_COUNTS = f"""
WITH {PARSED_DATAGRAM_CTES}
SELECT {bucket("received_at", 3600)} AS hour_start, counter_key, count(*) AS true_count,
       (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_total
FROM parsed WHERE status = 'ok' GROUP BY hour_start, counter_key
"""

HOST_WORKLOADS = """
SELECT * FROM (
    SELECT node_ip, node_name,
           avg(point_value) FILTER (field = ['cpu', 'user']) AS mean_user,
           avg(point_value) FILTER (field = ['cpu', 'kernel']) AS mean_kernel,
           avg(point_value) FILTER (field = ['cpu', 'iowait']) AS mean_iowait,
           avg(point_value) FILTER (field = ['memory', 'used']) / avg(point_value) FILTER (field = ['memory', 'total'])
               AS memory_share
    FROM (SELECT *, [measurement, instance] AS field FROM points WHERE node_ip <> '' AND node_name <> '')
    GROUP BY ALL HAVING avg(point_value) FILTER (field = ['memory', 'total']) > 0
)
WHERE mean_user + mean_kernel + mean_iowait + memory_share IS NOT NULL
"""

LOAD_EXAMPLES = f"""
WITH minutes AS (
    SELECT node_ip, node_name, {bucket("sample_time", 60)} AS minute_start, avg(100 - point_value) AS busy FROM points
    WHERE measurement = 'cpu' AND instance = 'idle' AND node_ip <> '' AND node_name <> ''
      AND point_value BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT node_ip, node_name, this.minute_start, this.busy AS actual_busy, previous.busy AS previous_busy
FROM minutes this JOIN minutes previous USING (node_ip, node_name)
WHERE previous.minute_start + INTERVAL 1 MINUTE = this.minute_start
"""

COUNTER_LOAD_CORRELATION = f"""
WITH samples AS (
    SELECT node_ip, node_name, measurement, instance, sample_time, {bucket("sample_time", 60)} AS minute,
           arg_max(point_value, point_id) AS value
    FROM points WHERE {CHARTABLE_FILTER} AND node_name <> '' AND sample_time IS NOT NULL GROUP BY ALL
),
minutes AS (
    SELECT node_ip, node_name, minute, avg(100 - value) AS busy FROM samples
    WHERE measurement = 'cpu' AND instance = 'idle' GROUP BY ALL
),
amounts AS (
    SELECT node_ip, node_name, instance, minute, sum(value) AS amount
    FROM samples SEMI JOIN minutes USING (node_ip, node_name, minute) WHERE measurement = 'application' GROUP BY ALL
),
grid AS (
    SELECT node_ip, node_name, instance, busy, coalesce(amount, 0) AS amount
    FROM (SELECT DISTINCT node_ip, node_name, instance FROM amounts) JOIN minutes USING (node_ip, node_name)
    LEFT JOIN amounts USING (node_ip, node_name, instance, minute)
)
SELECT node_ip, node_name, instance, count(*) AS minute_count,
       if(least(stddev_pop(amount), stddev_pop(busy)) >= 1e-6, corr(busy, amount), NULL) AS correlation,
       if(least(stddev_pop(amount), stddev_pop(busy)) >= 1e-6, regr_slope(busy, amount), NULL) AS busy_per_unit
FROM grid GROUP BY ALL HAVING count(*) >= 10
"""
