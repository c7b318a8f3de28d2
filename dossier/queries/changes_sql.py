"""DuckDB reference SQL for the change feed queries."""

from dossier.queries.shared_sql import (
    FEED_CTE,
    TEXT_COLUMNS_SQL,
    VALUE_COLUMNS_SQL,
    DEDUPLICATED_CTE,
    diff_columns,
    ranking,
    synced,
)

_OUTCOMES_CTE = f"""{FEED_CTE},
outcomes AS (
    SELECT *, CASE WHEN op = 'DELETE' AND original_id IS NOT NULL THEN 'deleted' WHEN status = 'usable' THEN 'synced'
                   WHEN status IN ('malformed_json', 'bad_boolean') THEN 'failed' ELSE 'skipped' END AS outcome
    FROM feed)"""

_UPDATES_CTE = f"""{FEED_CTE},
states AS (SELECT {TEXT_COLUMNS_SQL}, seq, op FROM effective UNION ALL SELECT {TEXT_COLUMNS_SQL}, NULL, 'stored' FROM profiles_flat),
steps AS (SELECT s AS later, lag(s) OVER (PARTITION BY original_id ORDER BY seq NULLS FIRST) AS earlier FROM states s),
updates AS (SELECT * FROM steps WHERE later.seq IS NOT NULL AND later.op <> 'DELETE' AND earlier.op <> 'DELETE')"""

SYNC_STREAM = f"WITH {FEED_CTE}, {synced('profiles_flat')} SELECT * FROM synced"

LOAD_THEN_SYNC = (
    f"WITH {DEDUPLICATED_CTE}, {FEED_CTE}, {synced('winners')} SELECT * FROM synced"
)

SYNC_OUTCOME_LOG = f"""WITH {_OUTCOMES_CTE}
SELECT seq, op, original_id, outcome, CASE WHEN outcome IN ('skipped', 'failed') THEN status END AS reason,
       CASE WHEN outcome = 'synced' THEN full_name END AS full_name,
       CASE WHEN outcome = 'synced' THEN coalesce(label, 'none') END AS label_note
FROM outcomes"""

SYNC_ACTIVITY_STREAM = f"""WITH {_OUTCOMES_CTE}
SELECT date_trunc('hour', changed_at) AS hour_start, outcome, count(*) AS changes,
       count(DISTINCT original_id) AS profile_count
FROM outcomes GROUP BY ALL"""

TOP_COMPANIES_STREAM = f"""WITH {FEED_CTE}, {synced("profiles_flat")}
{ranking("synced", "current_company", "employee_count", 20)}"""

TABLE_MAINTENANCE = f"WITH {FEED_CTE}, {synced('profiles_flat')} SELECT *, true AS has_vector FROM synced"

CDC_LATEST = f"""WITH {FEED_CTE}
SELECT original_id, seq AS last_seq, op = 'DELETE' AS deleted,
       CASE WHEN NOT deleted THEN profile END AS profile, CASE WHEN NOT deleted THEN label END AS label
FROM effective QUALIFY seq = max(seq) OVER (PARTITION BY original_id)"""

CDC_APPLY = f"""WITH {FEED_CTE}
SELECT e.original_id,
       CASE WHEN op = 'DELETE' AND f.original_id IS NULL THEN 'none' WHEN op = 'DELETE' THEN 'deleted'
            WHEN f.original_id IS NULL THEN 'inserted' ELSE 'updated' END AS effect,
       seq AS last_seq, count(*) OVER (PARTITION BY e.original_id) AS effective_changes,
       CASE WHEN op <> 'DELETE' THEN e.full_name END AS full_name, CASE WHEN op <> 'DELETE' THEN e.label END AS label
FROM effective e LEFT JOIN profiles_flat f ON f.original_id = e.original_id
QUALIFY seq = max(seq) OVER (PARTITION BY e.original_id)"""

CDC_CHANGED_COLUMNS = f"""WITH {_UPDATES_CTE}
SELECT later.seq AS seq, later.original_id AS original_id, earlier.seq AS previous_seq,
       {diff_columns("earlier", "later", VALUE_COLUMNS_SQL)} AS changed_columns
FROM updates"""

CDC_LABEL_MOVES = f"""WITH {_UPDATES_CTE}
SELECT earlier.label AS old_label, later.label AS new_label, count(*) AS moves,
       count(DISTINCT later.original_id) AS profile_count,
       count(*) FILTER (earlier.full_json = later.full_json) AS label_only_moves
FROM updates WHERE earlier.label IS DISTINCT FROM later.label GROUP BY ALL"""

CDC_CONFLICTS = f"""WITH {FEED_CTE},
met AS (
    SELECT seq, original_id, op, lag(seq) OVER history AS previous_seq,
           coalesce(lag(op) OVER history <> 'DELETE',
                    EXISTS (FROM profiles_flat f WHERE f.original_id = e.original_id)) AS had_row
    FROM effective e WINDOW history AS (PARTITION BY original_id ORDER BY seq))
SELECT seq, original_id, op, if(had_row, 'row_exists', 'row_missing') AS conflict, previous_seq
FROM met WHERE (op = 'INSERT' AND had_row) OR (op <> 'INSERT' AND NOT had_row)"""

PROFILE_VERSIONS = f"""WITH {FEED_CTE}
SELECT original_id, seq, current_company, current_title_from_workexp, label, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, lead(if(op = 'DELETE', 'deletion', 'update')) OVER history AS ended_by
FROM effective WINDOW history AS (PARTITION BY original_id ORDER BY seq) QUALIFY op <> 'DELETE'"""

SYNC_STALE_KEYS = f"""WITH {FEED_CTE}, {synced("profiles_flat")},
causes AS (
    SELECT original_id, seq, 'unusable_update' AS reason FROM feed WHERE op <> 'DELETE' AND status <> 'usable'
    UNION ALL SELECT old_id, seq, 'id_changed' FROM feed WHERE op <> 'DELETE' AND id <> old_id)
SELECT original_id, last_seq, max(seq) AS stale_seq, arg_max(reason, seq) AS reason
FROM synced JOIN causes USING (original_id) WHERE last_seq IS NULL OR seq > last_seq GROUP BY ALL"""

KEY_RENAME_CHAINS = """WITH RECURSIVE
renames AS (SELECT DISTINCT seq, old_id, id FROM profile_changes WHERE op <> 'DELETE' AND old_id <> id),
linked AS MATERIALIZED (
    SELECT *, (SELECT min(n.seq) FROM renames n WHERE n.old_id = r.id AND n.seq > r.seq) AS successor FROM renames r),
walk AS (
    SELECT seq, old_id, id AS final_id, seq AS final_seq, 1::BIGINT AS hops, successor FROM linked
    UNION ALL
    SELECT w.seq, w.old_id, n.id, n.seq, hops + 1, n.successor FROM walk w JOIN linked n ON n.seq = w.successor)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL"""
