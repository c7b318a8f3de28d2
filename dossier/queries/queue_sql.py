"""DuckDB reference SQL for the queue reports."""

QUEUE_BACKLOG = """
SELECT profile_id, count(*) OVER (PARTITION BY profile_id) AS pending_jobs,
       job_id AS oldest_job_id, created_at AS oldest_created_at,
       EXISTS (FROM profiles_flat WHERE original_id = profile_id) AS profile_exists
FROM vector_jobs WHERE status = 'pending' AND profile_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY created_at NULLS LAST, job_id) = 1"""

QUEUE_GAPS = """WITH
judged AS (
    SELECT original_id, last_updated,
           EXISTS (FROM vector_jobs WHERE profile_id = original_id) AS was_queued,
           EXISTS (FROM vector_jobs WHERE profile_id = original_id AND status = 'completed') AS was_completed,
           (SELECT max(j.created_at) FROM vector_jobs j
            WHERE profile_id = original_id AND status = 'completed') AS embedded_as_of
    FROM profiles_flat
    WHERE original_id IS NOT NULL
      AND NOT EXISTS (FROM vector_jobs WHERE profile_id = original_id AND status IN ('pending', 'processing')))
SELECT original_id,
       CASE WHEN was_completed THEN 'outdated' WHEN was_queued THEN 'never_completed' ELSE 'never_queued' END AS gap,
       last_updated, embedded_as_of
FROM judged WHERE NOT was_completed OR embedded_as_of < last_updated"""

QUEUE_LOG_AUDIT = """WITH
counted AS (
    SELECT coalesce(j.job_id, l.job_id) AS job_id, j.job_id IS NULL AS is_unknown, profile_id,
           count(l.job_id) AS log_rows,
           count(*) FILTER (starts_with(message, 'Vectorization job queued for profile: ')) AS queued_rows
    FROM vector_jobs j FULL JOIN vector_logs l ON l.job_id = j.job_id GROUP BY ALL)
SELECT job_id,
       CASE WHEN is_unknown THEN 'unknown_job' WHEN queued_rows = 0 THEN 'not_logged'
            ELSE 'logged_twice' END AS problem,
       profile_id, log_rows, queued_rows
FROM counted WHERE job_id IS NOT NULL AND (is_unknown OR queued_rows <> 1)"""
