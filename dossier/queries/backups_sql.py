"""DuckDB reference SQL for the backup queries."""

from dossier.queries.shared_sql import FEED_CTE, VALUE_COLUMNS_SQL, diff_columns, synced

_BACKUPS_CTE = """
backups AS (SELECT *, (SELECT count(*) FROM profile_backups WHERE backup_name = table_name) AS record_count
            FROM backup_catalog WHERE starts_with(table_name, 'profiles_flat_backup_'))"""

BACKUP_CREATE = """
SELECT 'profiles_flat_backup_2025_03_01_00_00_00' AS backup_name, count(*) OVER () AS record_count, *
FROM profiles_flat"""

BACKUP_RESTORE = """
SELECT * EXCLUDE (backup_name), (SELECT count(*) FROM profiles_flat) AS previous_count FROM profile_backups
WHERE backup_name = 'profiles_flat_backup_2025_02_14_02_00_00'
  AND backup_name IN (SELECT table_name FROM backup_catalog)"""

EMERGENCY_RESTORE = f"""WITH {_BACKUPS_CTE},
counts AS (SELECT max(table_name) AS backup_name, arg_max(record_count, table_name) AS restored_count,
                  (SELECT count(*) FROM profiles_flat) AS previous_count FROM backups)
SELECT *, coalesce('Emergency restore completed using ' || backup_name || ': Restored ' || restored_count
                   || ' records from ' || backup_name || ' (previous count: ' || previous_count || ')',
                   'No backup tables found for emergency restore') AS message
FROM counts"""

RECOVER_TO_TIME = f"""WITH {_BACKUPS_CTE}, {FEED_CTE},
newest AS (SELECT * FROM profile_backups WHERE backup_name = (SELECT max(table_name) FROM backups)),
in_time AS (SELECT * FROM effective WHERE changed_at <= TIMESTAMP '2025-03-08 00:00:00'),
{synced("newest", "in_time")}
SELECT * FROM synced"""

BACKUP_LIST = f"""WITH {_BACKUPS_CTE}
SELECT *, row_number() OVER (ORDER BY table_name DESC)::INTEGER AS position FROM backups"""

BACKUP_HEALTH = f"""WITH {_BACKUPS_CTE}
SELECT table_name, record_count AS total_profiles, record_count - count(DISTINCT original_id) AS duplicates,
       count(backup_name) FILTER (coalesce(full_name, '') = '') AS missing_essential,
       count(backup_name) FILTER (full_json IS NULL) AS missing_document, max(last_updated) AS latest_update
FROM backups LEFT JOIN profile_backups ON backup_name = table_name GROUP BY table_name, record_count"""

BACKUP_CLEANUP = rf"""WITH {_BACKUPS_CTE}
SELECT table_name,
       try_strptime(regexp_extract(table_name, 'backup_(\d{{4}}_\d\d_\d\d)', 1), '%Y_%m_%d')::DATE AS backup_date,
       CASE WHEN backup_date < DATE '2025-01-30' THEN 'dropped' WHEN backup_date IS NULL THEN 'unparsable'
            ELSE 'kept' END AS action,
       record_count
FROM backups"""

BACKUP_DIFF = f"""WITH
saved AS (SELECT * FROM profile_backups WHERE backup_name = 'profiles_flat_backup_2025_02_27_02_00_00')
SELECT b.original_id, 'changed' AS change,
       list_sort(list_distinct(flatten(list({diff_columns("b", "f", VALUE_COLUMNS_SQL)})))) AS changed_columns
FROM saved b JOIN profiles_flat f ON f.original_id = b.original_id GROUP BY 1 HAVING len(changed_columns) > 0
UNION SELECT original_id, 'added', [] FROM profiles_flat ANTI JOIN saved USING (original_id)
      WHERE original_id IS NOT NULL
UNION SELECT original_id, 'removed', [] FROM saved ANTI JOIN profiles_flat USING (original_id)
      WHERE original_id IS NOT NULL"""
