"""DuckDB SQL equivalents of the points store maintenance jobs."""

from tallyfleet.plans.shared_sql import (
    CHART_TAG_COLUMNS,
    CHART_VALUE_AGG,
    CHARTABLE_FILTER,
    DEVICE_TAG_COLUMNS,
    ENVELOPE_CTES,
    HOST_CHART_ROUTES,
    NOW,
    bucket,
    utc_date,
)

_DEDUP_KEY = """
    struct_pack(measurement, node_ip, node_name, instance, sample_time,
                tags := list_sort(coalesce(map_entries(tags), [])))
"""

_CPU_FIELDS = (
    "user",
    "kernel",
    "idle",
    "iowait",
    "swap",
    "nice",
    "loadmin1",
    "loadmin5",
    "loadmin15",
)
_CPU_COLUMNS = [
    f"arg_max(point_value, point_id) FILTER (instance = '{name}') AS cpu_{name}"
    for name in _CPU_FIELDS
]

COMPACT_POINTS = f"""
SELECT point_id, measurement, sample_time, ingest_time, node_ip, node_name, instance, tags, point_value,
       count(*) OVER same_sample AS write_count
FROM points WINDOW same_sample AS (PARTITION BY {_DEDUP_KEY}, if(sample_time IS NULL, point_id, NULL))
QUALIFY point_id = max(point_id) OVER same_sample
"""

EXPIRE_OLD_POINTS = f"""
SELECT measurement, {utc_date("ingest_time")} AS ingest_date,
       count(*) FILTER (ingest_time > {NOW} - INTERVAL 2160 HOUR) AS kept_count,
       count(*) FILTER (ingest_time <= {NOW} - INTERVAL 2160 HOUR) AS expired_count
FROM points GROUP BY ALL
"""

BACKFILL_POINTS_MERGE = f"""
WITH {ENVELOPE_CTES},
winners AS (
    SELECT *, {_DEDUP_KEY} AS identity FROM fields WHERE sample_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identity ORDER BY message_id DESC, record_no DESC) = 1
),
stored AS (
    SELECT {_DEDUP_KEY} AS identity, max(point_id) AS stored_point_id, arg_max_null(point_value, point_id) AS old_value
    FROM (SELECT * REPLACE (map_from_entries([tag FOR tag IN map_entries(tags) IF tag.value IS NOT NULL]) AS tags)
          FROM points)
    GROUP BY ALL
)
SELECT message_id, record_no, instance, measurement, sample_time, point_value AS new_value, stored_point_id, old_value,
       CASE WHEN stored_point_id IS NULL THEN 'inserted' WHEN old_value = point_value THEN 'unchanged'
            ELSE 'updated' END AS action
FROM winners w LEFT JOIN stored s ON w.identity IS NOT DISTINCT FROM s.identity
"""

DOWNSAMPLE_TIERS = f"""
SELECT bucket_seconds, measurement, node_ip, instance, {DEVICE_TAG_COLUMNS},
       {bucket("ingest_time", "bucket_seconds")} AS bucket_start,
       count(*) AS point_count, sum(point_value) AS sum_value, max(point_value) AS max_value
FROM (SELECT *, unnest([60, 300, 600, 1800]) AS bucket_seconds FROM points WHERE {CHARTABLE_FILTER}) GROUP BY ALL
"""

TYPED_WIDE_VIEWS = f"""
SELECT node_ip, coalesce(node_name, '') AS node_name, sample_time,
       {", ".join(_CPU_COLUMNS)},
       count(DISTINCT instance) = 9 AS complete
FROM points WHERE measurement = 'cpu' AND {CHARTABLE_FILTER} AND sample_time IS NOT NULL AND instance IN {_CPU_FIELDS}
GROUP BY ALL
"""

REFRESH_ROLLUP_INCREMENTALLY = f"""
SELECT measurement, node_ip, instance, {bucket("sample_time", 300)} AS bucket_start,
       count(*) AS point_count, sum(point_value) AS sum_value, max(point_value) AS max_value,
       CASE WHEN bool_and(in_first_load) THEN 'kept' WHEN bool_or(in_first_load) THEN 'updated'
            ELSE 'added' END AS action
FROM (SELECT *, ingest_time <= {NOW} - INTERVAL 1 HOUR AS in_first_load FROM points)
WHERE {CHARTABLE_FILTER} AND sample_time IS NOT NULL GROUP BY ALL
"""

STORE_RUN_END_TO_END = f"""
WITH {ENVELOPE_CTES},
survivors AS (
    FROM fields
    QUALIFY sample_time IS NULL OR 1 = row_number() OVER (
        PARTITION BY measurement, instance, node_ip, node_name, list_sort(map_entries(tags)), sample_time
        ORDER BY message_id DESC, record_no DESC
    )
)
SELECT measurement, node_ip, instance, {CHART_TAG_COLUMNS}, {bucket("published_at", 60)} AS bucket_start,
       {CHART_VALUE_AGG} AS bucket_value, count(*) AS point_count
FROM survivors
WHERE {CHARTABLE_FILTER} AND measurement IN ({HOST_CHART_ROUTES}, 'application')
  AND published_at > {NOW} - INTERVAL 24 HOUR AND published_at <= {NOW}
GROUP BY ALL
"""

EXPORT_IMPORT_POINT_LINES = r"""
WITH tagged AS (
    SELECT *, [tag FOR tag IN coalesce(map_entries(tags), []) IF tag.key NOT IN ('node_ip', 'node_name', 'instance', '')
               AND tag.value <> ''] AS further,
           list_sort(further || [tag FOR tag IN map_entries(MAP {
               'node_ip': node_ip, 'node_name': node_name, 'instance': instance
           }) IF tag.value <> '']) AS written
    FROM points WHERE isfinite(point_value) AND measurement <> ''
)
SELECT array_to_string([regexp_replace(measurement, '[, ]', '\\\0', 'g')] || [
           regexp_replace(tag.key, '[, =]', '\\\0', 'g') || '=' || regexp_replace(tag.value, '[, =]', '\\\0', 'g')
           FOR tag IN written
       ], ',') AS series_key,
       measurement, nullif(node_ip, '') AS node_ip, nullif(node_name, '') AS node_name,
       nullif(instance, '') AS instance, map_from_entries(further) AS tags, point_value, ingest_time
FROM tagged
WHERE NOT regexp_matches(array_to_string([measurement] || [tag.key || tag.value FOR tag IN written], ''), '[\\\r\n]')
"""
