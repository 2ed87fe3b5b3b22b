"""DuckDB reference queries for the tree jobs."""

from tallyfleet.plans.shared_sql import TREE_COMMAND_CTES, scope_matches

INITIAL_SEQ = "(-9223372036854775807)"


def _build_level_events_sql(entity: str, upsert_source: str) -> str:
    """Build the CTEs that list the create and delete events for one tree level."""
    return f"""
{entity}_creations AS (
    SELECT {INITIAL_SEQ} AS seq, entity, project, service, module FROM view_entries WHERE entity = '{entity}'
    UNION ALL SELECT c.seq, c.entity, c.project, c.service, c.module
              FROM {upsert_source} AND c.op = 'upsert' AND c.entity = '{entity}'
),
{entity}_states AS (
    SELECT *, true AS present FROM {entity}_creations
    UNION ALL SELECT d.seq, e.*, false
              FROM (SELECT DISTINCT entity, project, service, module FROM {entity}_creations) e
              JOIN calls d ON d.op = 'delete' AND {scope_matches("d", "e")}
)"""


# `replayed` holds every command with its outcome; `module_acts` holds each module's sequenced change events.
REPLAY_CTES = f"""{TREE_COMMAND_CTES},
screened AS (
    SELECT *, CASE
        WHEN NOT coalesce(op IN ('upsert', 'set', 'delete')
                          OR entity = 'module' AND op IN ('add_instances', 'remove_instances'), false) THEN 'unknown_op'
        WHEN op <> 'delete' AND (coalesce(project, '') IN ('', 'all')
                                 OR entity <> 'project' AND coalesce(service, '') IN ('', 'all')
                                 OR entity = 'module' AND coalesce(module, '') IN ('', 'all')) THEN 'invalid_name'
        WHEN op IN ('add_instances', 'remove_instances') AND len(instances) = 0 THEN 'empty_list' END AS fault
    FROM calls
),
valid AS (SELECT * FROM screened WHERE fault IS NULL),
{_build_level_events_sql("project", "valid c WHERE true")},
{_build_level_events_sql("service", "valid c ASOF JOIN project_states p USING (project, seq) WHERE p.present")},
{_build_level_events_sql("module", "valid c ASOF JOIN service_states p USING (project, service, seq) WHERE p.present")},
states AS (FROM project_states UNION ALL FROM service_states UNION ALL FROM module_states),
replayed AS (
    SELECT c.*, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN op = 'upsert' THEN if(c.seq IN (SELECT seq FROM states WHERE present), 'ok', 'parent_missing')
        WHEN op = 'delete' AND (c.entity <> 'project' OR c.project = 'all') THEN 'ok'
        WHEN s.present THEN 'ok' ELSE 'not_found' END AS outcome
    FROM screened c ASOF LEFT JOIN states s
         ON c.entity = s.entity AND c.project = s.project AND c.service = s.service AND c.module = s.module
            AND c.seq > s.seq
),
module_acts AS (
    SELECT project, service, module, seq, op, instances FROM replayed
    WHERE entity = 'module' AND outcome = 'ok' AND op <> 'delete'
    UNION ALL SELECT project, service, module, {INITIAL_SEQ}, 'upsert', coalesce(instances, []) FROM view_entries
              WHERE entity = 'module'
    UNION ALL SELECT project, service, module, seq, 'delete', [] FROM module_states WHERE NOT present
),
verdicts AS (
    SELECT project, service, module, instance, seq,
           list_contains(instances, instance) AND op <> 'remove_instances' AS is_member
    FROM module_acts JOIN (SELECT DISTINCT project, service, module, unnest(instances) AS instance FROM module_acts)
         USING (project, service, module)
    WHERE op IN ('upsert', 'set', 'delete') OR list_contains(instances, instance)
),
turns AS (
    SELECT * FROM verdicts
    QUALIFY is_member <> lag(is_member, 1, false) OVER (PARTITION BY project, service, module, instance ORDER BY seq)
),
spells AS (
    SELECT project, service, module, instance, (count(*) FILTER (is_member) OVER in_order)::INTEGER AS spell_no,
           nullif(seq, {INITIAL_SEQ}) AS from_seq, lead(seq) OVER in_order AS to_seq
    FROM turns WINDOW in_order AS (PARTITION BY project, service, module, instance ORDER BY seq) QUALIFY is_member
),
effects AS (SELECT *, max(issued_at) OVER (ORDER BY seq) AS effective_at FROM admin_commands),
timed_spells AS (
    SELECT s.*, coalesce(began.effective_at, '-infinity') AS valid_from,
           coalesce(ended.effective_at, 'infinity') AS valid_to
    FROM spells s LEFT JOIN effects began ON began.seq = from_seq LEFT JOIN effects ended ON ended.seq = to_seq
)"""

VIEW_COMMAND_OUTCOMES = f"WITH {REPLAY_CTES} SELECT seq, outcome FROM replayed"

MODULE_MEMBERSHIP_HISTORY = f"WITH {REPLAY_CTES} SELECT * FROM spells"

STREAM_VIEW_COMMANDS = f"WITH {REPLAY_CTES} SELECT project, service, module, instance FROM spells WHERE to_seq IS NULL"

APPLY_VIEW_COMMANDS = f"""
WITH {REPLAY_CTES},
resets AS (
    SELECT project, service, module, max(seq) AS reset_seq FROM module_acts WHERE op IN ('upsert', 'set') GROUP BY ALL
),
mentions AS (SELECT *, unnest(instances) AS instance, generate_subscripts(instances, 1) AS place FROM module_acts),
standing AS (
    SELECT project, service, module, instance, seq, place
    FROM spells JOIN resets USING (project, service, module) JOIN mentions USING (project, service, module, instance)
    WHERE to_seq IS NULL AND seq = greatest(reset_seq, from_seq)
    QUALIFY op <> 'add_instances' OR place = min(place) OVER (PARTITION BY project, service, module, instance)
),
lists AS (SELECT project, service, module, list(instance ORDER BY seq, place) AS names FROM standing GROUP BY ALL)
SELECT entity, project, service, module, if(entity = 'module', coalesce(names, []), NULL) AS instances
FROM (SELECT entity, project, service, module FROM states GROUP BY ALL HAVING arg_max(present, seq))
LEFT JOIN lists USING (project, service, module)
"""

VIEW_DELETE_IMPACT = f"""
WITH {TREE_COMMAND_CTES},
families AS (
    SELECT e.entity, e.project, e.service, e.module, count(c.entity) AS children
    FROM view_entries e LEFT JOIN view_entries c ON c.project = e.project AND (
        e.entity = 'project' AND c.entity = 'service'
        OR e.entity = 'service' AND c.entity = 'module' AND c.service = e.service)
    GROUP BY ALL
)
SELECT seq, d.entity, count(f.entity) AS removed_count, coalesce(sum(children), 0)::BIGINT AS children_left
FROM calls d LEFT JOIN families f ON {scope_matches("d", "f")} WHERE op = 'delete' GROUP BY ALL
"""

ORPHAN_VIEW_ENTRIES = """
SELECT * FROM (
    SELECT entity, project, service, module,
           NOT EXISTS (FROM view_entries p WHERE p.entity = 'project' AND p.project = e.project) AS project_missing,
           entity = 'module' AND NOT EXISTS (
               FROM view_entries s WHERE s.entity = 'service' AND s.project = e.project AND s.service = e.service
           ) AS service_missing
    FROM view_entries e WHERE entity IN ('service', 'module')
)
WHERE project_missing OR service_missing
"""
