"""DuckDB reference SQL for the wide table batch jobs."""

from dossier.queries.shared_sql import (
    DERIVED_COLUMNS_SQL,
    HAS_CONTENT,
    TEXT_COLUMNS_SQL,
    DEDUPLICATED_CTE,
    diff_columns,
)

_UPSERTED_ROWS = f"""
SELECT {TEXT_COLUMNS_SQL}, CASE WHEN EXISTS (FROM profiles_flat f WHERE f.original_id = w.original_id)
                     THEN 'updated' ELSE 'inserted' END AS action
FROM winners w"""

_UNCHANGED_ROWS = f"SELECT {TEXT_COLUMNS_SQL}, 'kept' FROM profiles_flat ANTI JOIN winners USING (original_id)"

BULK_LOAD = f"WITH {DEDUPLICATED_CTE} {_UPSERTED_ROWS} UNION ALL {_UNCHANGED_ROWS}"

BULK_REBUILD = f"WITH {DEDUPLICATED_CTE} SELECT {TEXT_COLUMNS_SQL} FROM winners"

LOAD_REPORT = f"""WITH {DEDUPLICATED_CTE},
counts AS (
    SELECT (SELECT count(*) FROM source WHERE {HAS_CONTENT}) AS source_count, count(*) AS target_count,
           (SELECT count(*) FROM source WHERE status <> 'usable') AS rejected_count,
           count(full_name) AS profiles_with_names, count(current_company) AS profiles_with_companies
    FROM ({_UPSERTED_ROWS} UNION ALL {_UNCHANGED_ROWS}))
SELECT source_count, target_count, source_count - target_count AS failed_count,
       CASE WHEN failed_count > 0 THEN 'WARN' ELSE 'OK' END AS verdict,
       rejected_count, profiles_with_names, profiles_with_companies
FROM counts"""

LABEL_BACKFILL = f"""WITH {DEDUPLICATED_CTE}
SELECT f.* EXCLUDE (label, created_at, last_updated), coalesce(f.label, w.label) AS label,
       f.label IS NULL AND w.label IS NOT NULL AS backfilled
FROM profiles_flat f LEFT JOIN winners w ON f.original_id = w.original_id"""

UPSERT_PARTIAL = f"""WITH
latest AS (SELECT * FROM profile_edits WHERE original_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY original_id ORDER BY edit_id DESC) = 1),
edited AS (SELECT e.original_id, e.full_name, e.full_json, f.* EXCLUDE (original_id, full_name, full_json),
                  CASE WHEN f.original_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
           FROM latest e LEFT JOIN profiles_flat f ON f.original_id = e.original_id)
SELECT {TEXT_COLUMNS_SQL}, action FROM edited
UNION ALL SELECT {TEXT_COLUMNS_SQL}, 'kept' FROM profiles_flat ANTI JOIN latest USING (original_id)"""

RECONCILE_REPORT = f"""WITH {DEDUPLICATED_CTE},
pairs AS (
    SELECT coalesce(w.original_id, f.original_id) AS original_id,
           w.original_id IS NOT NULL AS is_expected, f.original_id IS NOT NULL AS is_stored,
           CASE WHEN w.original_id = f.original_id THEN {diff_columns("w", "f", f"{DERIVED_COLUMNS_SQL}, label")} ELSE [] END AS names
    FROM winners w FULL JOIN profiles_flat f ON f.original_id = w.original_id)
SELECT original_id,
       CASE WHEN NOT is_stored THEN 'missing' WHEN len(names) > 0 THEN 'drifted' WHEN is_expected THEN 'in_sync'
            WHEN original_id IN (SELECT original_id FROM source) THEN 'unusable_source' ELSE 'orphan' END AS state,
       names AS differing_columns
FROM pairs WHERE original_id IS NOT NULL"""

RECONCILE_REPAIR = f"""WITH {DEDUPLICATED_CTE}
{_UPSERTED_ROWS} UNION ALL {_UNCHANGED_ROWS} WHERE original_id IN (SELECT original_id FROM source)"""
