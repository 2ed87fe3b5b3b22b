"""DuckDB SQL equivalents of the envelope ingestion jobs."""

from tallyfleet.plans.shared_sql import (
    CHART_TAG_COLUMNS,
    CHART_VALUE_AGG,
    CHARTABLE_FILTER,
    DEVICE_TAG_COLUMNS,
    ENVELOPE_CTES,
    HOST_CHART_ROUTES,
    bucket,
    utc_date,
)

STREAM_TIMESERIES_SINK = f"""
WITH {ENVELOPE_CTES}
SELECT message_id, record_no, instance, measurement, sample_time, published_at AS ingest_time,
       node_ip, node_name, tags, point_value
FROM fields
"""

# Deduplicated samples. Which duplicate supplies message_id and ingest_time is unspecified.
SAMPLES_STORED_ONCE = f"""
WITH {ENVELOPE_CTES}
SELECT measurement, node_ip, node_name, instance, sample_time, tags, point_value,
       coalesce(abs(epoch_us(sample_time) - epoch_us(published_at)) <= 3600000000, false) AS checked
FROM fields
QUALIFY NOT checked OR row_number() OVER (
    PARTITION BY checked, measurement, node_ip, node_name, instance, sample_time, point_value,
                 list_sort(map_entries(tags))
) = 1
"""

STREAM_SERIES_DIRECTORY = f"""
SELECT measurement, coalesce(node_ip, '') AS node_ip, coalesce(instance, '') AS instance, {DEVICE_TAG_COLUMNS},
       min(ingest_time) AS first_time, max(ingest_time) AS last_time,
       list_sort(list(DISTINCT {utc_date("ingest_time")})) AS days, count(*) AS point_count
FROM points GROUP BY ALL
"""

STREAM_DOCUMENT_SINK = f"""
WITH {ENVELOPE_CTES}
SELECT message_id, record_no, measurement AS collection_name, node_name AS node, node_ip AS ip,
       record_time, all_tags AS tags, numbers AS fields
FROM records
"""

STREAM_ENVELOPES_TO_CHARTS = f"""
WITH {ENVELOPE_CTES}
SELECT measurement, node_ip, instance, {CHART_TAG_COLUMNS}, {bucket("published_at", 300)} AS bucket_start,
       {CHART_VALUE_AGG} AS bucket_value
FROM fields WHERE {CHARTABLE_FILTER} AND measurement IN ({HOST_CHART_ROUTES}, 'application') GROUP BY ALL
"""

AUDIT_ENVELOPE_SCHEMAS = f"""
WITH {ENVELOPE_CTES},
declared(measurement, further_tags, field_names) AS (VALUES
    ('node', ['os', 'os_release', 'os_version', 'platform', 'host_name', 'ncpus', 'max_cpus', 'bitwidth'],
     ['heartbeat']),
    ('cpu', [], ['user', 'kernel', 'idle', 'iowait', 'swap', 'nice', 'loadmin1', 'loadmin5', 'loadmin15']),
    ('memory', [], ['total', 'free', 'used', 'cache', 'swap_total', 'swap_free', 'swap_used']),
    ('page', [], ['page_in', 'page_out']),
    ('process', [], ['total', 'running', 'sleeping', 'stopped', 'zombie']),
    ('filesystem', ['device_name', 'fs_type', 'mount_point'],
     ['size', 'used', 'free', 'available', 'inodes_size', 'inodes_used', 'inodes_free', 'inodes_available']),
    ('net', ['instance'], ['tx', 'rx', 'ipackets', 'opackets', 'ierrors', 'oerrors', 'collisions']),
    ('interfaces', ['interface', 'factor', 'duplex', 'state'], ['speed']),
    ('application', [], NULL)
),
counted AS (
    SELECT message_id, (sample_time IS NULL)::BIGINT AS bad_time,
           len(field_members) - cardinality(numbers)::BIGINT AS bad_value,
           len([name FOR name IN tag_names IF coalesce(all_tags[name], '') = '']) AS missing_tag,
           len([tag FOR tag IN tag_members IF NOT list_contains(tag_names, tag.key)]) AS extra_tag,
           len(field_names) - len([f FOR f IN field_members IF list_contains(field_names, f.key)]) AS missing_field,
           len([f FOR f IN field_members IF NOT list_contains(field_names, f.key)]) AS extra_field
    FROM records LEFT JOIN (SELECT *, further_tags || ['node_name', 'node_ip'] AS tag_names FROM declared)
         USING (measurement)
),
found AS (
    SELECT message_id, issue, hits FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE message_id) INTO NAME issue VALUE hits)
    UNION ALL SELECT message_id, 'unreadable', 1 FROM bodies ANTI JOIN messages USING (message_id)
    UNION ALL SELECT message_id, 'unknown_measurement', 1 FROM messages ANTI JOIN declared USING (measurement)
    UNION ALL SELECT message_id, 'bad_version', 1 FROM messages
              WHERE TRY_CAST((doc -> 'version')::VARCHAR AS DOUBLE) IS DISTINCT FROM 1
)
SELECT message_id, issue, sum(hits)::BIGINT AS hits FROM found WHERE found.hits > 0 GROUP BY ALL
"""
