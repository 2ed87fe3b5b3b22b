"""DuckDB SQL reference queries for the chart jobs."""

from tallyfleet.plans.shared_sql import (
    CHART_TAG_COLUMNS,
    CHART_VALUE_AGG,
    CHARTABLE_FILTER,
    DEVICE_TAG_COLUMNS,
    HOST_CHART_ROUTES,
    NOW,
    bucket,
)


def _gap_filled_sql(
    condition: str,
    series_keys: str,
    range_hours: int,
    bucket_minutes: int,
    aggregates: str,
) -> str:
    """Build a query returning every bucket in the last `range_hours` for each series with a point in that window."""
    start = f"{NOW} - INTERVAL {range_hours} HOUR"
    bucket_seconds = bucket_minutes * 60
    return f"""
WITH filled AS (
    SELECT {series_keys}, {bucket("ingest_time", bucket_seconds)} AS bucket_start, {aggregates}
    FROM (SELECT *, {CHART_TAG_COLUMNS} FROM points)
    WHERE {condition} AND ingest_time > {start} AND ingest_time <= {NOW} GROUP BY ALL
),
grid AS (
    SELECT *, unnest(generate_series({bucket(start, bucket_seconds)}, {NOW}, INTERVAL {bucket_minutes} MINUTE)) AS bucket_start
    FROM (SELECT DISTINCT {series_keys} FROM filled)
)
SELECT * FROM grid LEFT JOIN filled USING ({series_keys}, bucket_start)
"""


def _node_chart_sql(
    measurement: str,
    range_hours: int,
    bucket_minutes: int,
    aggregates: str,
    tag_columns: str = "",
) -> str:
    return _gap_filled_sql(
        f"measurement = '{measurement}' AND {CHARTABLE_FILTER}",
        f"node_ip, instance{tag_columns}",
        range_hours,
        bucket_minutes,
        aggregates,
    )


_MEAN = "avg(point_value) AS mean_value"
_SUM = "sum(point_value) AS sum_value"
_MAX = "max(point_value) AS max_value"

NODE_CPU_SERIES = _node_chart_sql("cpu", 1, 1, _MEAN)
NODE_MEMORY_SERIES = _node_chart_sql("memory", 24, 1, _MEAN)
NODE_NET_SERIES = _node_chart_sql("net", 3, 5, _SUM)
NODE_PAGE_SERIES = _node_chart_sql("page", 30 * 24, 10, _SUM)
NODE_PROCESS_SERIES = _node_chart_sql("process", 7 * 24, 5, _MAX)
NODE_FILESYSTEM_SERIES = _node_chart_sql(
    "filesystem", 12, 5, _MAX, ", mount_point, device_name"
)
NODE_INTERFACES_SERIES = _node_chart_sql(
    "interfaces", 90 * 24, 30, _MEAN, ", interface"
)

APPLICATION_SERIES = _gap_filled_sql(
    "measurement = 'application' AND instance IS NOT NULL AND point_value IS NOT NULL",
    "instance",
    24,
    1,
    _SUM,
)

APPLICATION_NODE_SERIES = f"""
SELECT * REPLACE (coalesce(sum_value, 0) AS sum_value, coalesce(point_count, 0) AS point_count)
FROM ({_node_chart_sql("application", 1, 1, f"{_SUM}, count(*) AS point_count")})
"""

GAUGE_SERIES_CARRY_FORWARD = f"""
SELECT measurement, node_ip, instance, bucket_start, known AS mean_value, own IS NULL AND known IS NOT NULL AS carried
FROM (
    SELECT *, mean_value AS own,
           last_value(mean_value IGNORE NULLS) OVER (PARTITION BY measurement, node_ip, instance ORDER BY bucket_start)
               AS known
    FROM ({_gap_filled_sql(f"measurement IN ('cpu', 'memory') AND {CHARTABLE_FILTER}", "measurement, node_ip, instance", 6, 5, _MEAN)})
)
"""

_SERIES_KEYS = "node_ip, measurement, instance, mount_point, device_name, interface"

PACKED_CHART_SERIES = f"""
SELECT {_SERIES_KEYS}, max(bucket_start) AS newest_bucket, list(bucket_value ORDER BY bucket_start DESC) AS bucket_values
FROM ({_gap_filled_sql(f"measurement IN ({HOST_CHART_ROUTES}) AND {CHARTABLE_FILTER}", _SERIES_KEYS, 1, 1, f"{CHART_VALUE_AGG} AS bucket_value")})
GROUP BY ALL
"""

LATEST_SERIES_VALUES = f"""
SELECT measurement, node_ip, instance, {DEVICE_TAG_COLUMNS}, node_name, ingest_time, point_value
FROM points WHERE {CHARTABLE_FILTER} AND ingest_time <= {NOW}
QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEYS} ORDER BY ingest_time DESC, point_id DESC) = 1
"""

STREAM_METRIC_BUCKETS = f"""
SELECT measurement, node_ip, instance, {CHART_TAG_COLUMNS}, {bucket("sample_time", 60)} AS bucket_start,
       {CHART_VALUE_AGG} AS bucket_value, count(*) AS point_count
FROM points WHERE {CHARTABLE_FILTER} AND sample_time IS NOT NULL AND measurement IN ({HOST_CHART_ROUTES}, 'application') GROUP BY ALL
"""

STREAM_LATE_POINT_SPLIT = f"""
WITH judged AS (
    SELECT *, CASE WHEN ingest_time > sample_time + INTERVAL 60 SECOND THEN 'late'
                   WHEN ingest_time < sample_time - INTERVAL 60 SECOND THEN 'ahead' ELSE 'timely' END AS timing,
           row_number() OVER (PARTITION BY timing, node_ip, node_name, instance, sample_time, point_value) AS copy_no
    FROM points WHERE measurement = 'application' AND {CHARTABLE_FILTER} AND sample_time IS NOT NULL
)
SELECT instance, {bucket("sample_time", 60)} AS bucket_start,
       count(*) FILTER (timing = 'timely' AND copy_no = 1) AS accepted_count,
       coalesce(sum(point_value) FILTER (timing = 'timely' AND copy_no = 1), 0) AS sum_value,
       count(*) FILTER (timing = 'timely' AND copy_no > 1) AS resent_count,
       count(*) FILTER (timing = 'late') AS late_count, count(*) FILTER (timing = 'ahead') AS ahead_count
FROM judged GROUP BY ALL
"""

LONG_RANGE_CHARTS_FROM_TIERS = f"""
SELECT time_range, measurement, node_ip, instance, {CHART_TAG_COLUMNS}, {bucket("ingest_time", "width")} AS bucket_start,
       {CHART_VALUE_AGG} AS bucket_value, count(*) AS point_count
FROM points, (VALUES ('7d', 7, 300), ('30d', 30, 600), ('90d', 90, 1800)) ranges(time_range, length, width)
WHERE {CHARTABLE_FILTER} AND measurement IN ({HOST_CHART_ROUTES}, 'application')
  AND bucket_start BETWEEN {bucket(f"{NOW} - to_days(length)", "width")} AND {NOW}
GROUP BY ALL
"""
