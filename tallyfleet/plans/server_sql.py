"""DuckDB reference query for the end-to-end server job.

Each base request query is reused with a CTE that shadows its source table with the table's full history.
The results are then filtered to the rows that existed at request time.
"""

from tallyfleet.plans import requests_sql
from tallyfleet.plans.tree_sql import REPLAY_CTES

SERVER_RUN_END_TO_END = f"""
WITH {REPLAY_CTES},
counters AS (SELECT * FROM points WHERE measurement = 'application' AND node_ip <> '' AND instance <> ''),
sightings(entity, name, seen_at) AS (
    SELECT 'node', node_ip, ingest_time FROM points WHERE measurement = 'node' AND node_ip <> ''
    UNION SELECT 'instance', instance, ingest_time FROM counters
    UNION SELECT 'node', node_ip, to_timestamp(0) FROM node_catalog
    UNION SELECT 'instance', instance, to_timestamp(0) FROM instance_catalog
),
pairs AS (
    SELECT instance, node_ip, min(ingest_time) AS first_seen
    FROM (SELECT instance, node_ip, ingest_time FROM counters
          UNION ALL SELECT instance, node_ip, to_timestamp(0) FROM instance_mapping)
    GROUP BY ALL
),
moments AS (SELECT request_id, requested_at FROM api_requests),
listings AS (
    SELECT request_id, 'node' AS entity, node_ip AS name FROM (
        WITH node_catalog AS (SELECT DISTINCT name AS node_ip FROM sightings WHERE entity = 'node')
        FROM ({requests_sql.ANSWER_NODE_LIST_REQUESTS})
    )
    UNION ALL SELECT request_id, 'instance', instance FROM (
        WITH instance_catalog AS (SELECT DISTINCT name AS instance FROM sightings WHERE entity = 'instance')
        FROM ({requests_sql.ANSWER_INSTANCE_REQUESTS})
    )
),
replies AS (
    SELECT request_id FROM ({requests_sql.PACKED_CHART_REPLIES})
    UNION ALL SELECT request_id
              FROM (WITH instance_mapping AS (FROM pairs) FROM ({requests_sql.ANSWER_MAPPING_REQUESTS}))
              JOIN moments USING (request_id) WHERE first_seen <= requested_at
    UNION ALL SELECT request_id FROM listings l JOIN moments USING (request_id)
              ASOF JOIN sightings s ON s.entity = l.entity AND s.name = l.name AND requested_at >= seen_at
              WHERE NOT EXISTS (FROM effects d WHERE d.op = 'delete' AND d.entity = l.entity
                                AND d.target_name IN ('all', l.name) AND effective_at BETWEEN seen_at AND requested_at)
    UNION ALL SELECT request_id
              FROM (WITH view_entries AS (SELECT DISTINCT entity, project, service, module FROM states)
                    FROM ({requests_sql.ANSWER_VIEW_REQUESTS}))
              JOIN moments USING (request_id) JOIN states USING (entity, project, service, module)
              LEFT JOIN (SELECT seq, effective_at FROM effects) USING (seq)
              WHERE effective_at IS NULL OR effective_at <= requested_at
              GROUP BY request_id, project, service, module HAVING arg_max(present, seq)
)
SELECT request_id, requested_at, route, status, coalesce(found, 0) AS reply_rows
FROM api_requests JOIN ({requests_sql.VALIDATE_API_REQUESTS}) USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS found FROM replies GROUP BY ALL) USING (request_id)
"""
