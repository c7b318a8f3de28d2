"""DuckDB reference SQL for the document queries."""

from dossier.queries.shared_sql import (
    SCALAR_COLUMNS_SQL,
    SOURCE_CTE,
    TEXT_COLUMNS_SQL,
    DEDUPLICATED_CTE,
    at,
    percent,
    text,
)

RESOLVE_KEY = f"""WITH {SOURCE_CTE}
SELECT id, label, original_id,
       CASE WHEN id IS NOT NULL THEN 'column' WHEN {text("doc", "id")} IS NOT NULL THEN 'document_id'
            WHEN original_id IS NOT NULL THEN 'document_original_id' ELSE 'none' END AS key_source
FROM source_documents"""

SCREEN_PROFILES = (
    f"WITH {SOURCE_CTE} SELECT original_id, status, profile, label FROM source"
)

REJECTION_SUMMARY = f"""WITH {SOURCE_CTE}
SELECT label, status, count(*) AS rejected_rows, min(original_id) AS example_id
FROM source WHERE status <> 'usable' GROUP BY ALL"""

FLATTEN_SCALARS = f"WITH {SOURCE_CTE} SELECT original_id, {SCALAR_COLUMNS_SQL}, label FROM source WHERE status = 'usable'"

FLATTEN_SKILLS = (
    f"WITH {SOURCE_CTE} SELECT original_id, skills FROM source WHERE status = 'usable'"
)

FLATTEN_EXPERIENCE_ITEMS = f"""WITH {SOURCE_CTE}
SELECT original_id, position, layout, company, title, start_date, end_date, is_current
FROM source JOIN source_items USING (row_id) WHERE status = 'usable'"""

FLATTEN_CURRENT_JOB = f"""WITH {SOURCE_CTE}
SELECT original_id, current_company, current_title_from_workexp FROM source WHERE status = 'usable'"""

FLATTEN_PAST_EXPERIENCE = f"WITH {SOURCE_CTE} SELECT original_id, past_experience FROM source WHERE status = 'usable'"

FLATTEN_FULL = (
    f"WITH {SOURCE_CTE} SELECT {TEXT_COLUMNS_SQL} FROM source WHERE status = 'usable'"
)

DEDUPE_BY_KEY = f"WITH {DEDUPLICATED_CTE} SELECT original_id, profile, label, candidates FROM winners"

FLATTEN_ONE = f"""WITH {SOURCE_CTE}
SELECT {TEXT_COLUMNS_SQL} FROM source WHERE status = 'usable' AND id = '5f3c9a7e1b2d4c6a8e0f1d37'
ORDER BY profile, label NULLS LAST LIMIT 1"""

DOCUMENT_MEMBER_CENSUS = f"""WITH {SOURCE_CTE},
objects AS (SELECT row_id, 'top' AS scope, doc AS object FROM source_documents
            UNION ALL SELECT row_id, 'candidate', {at("doc", "candidate")} FROM source_documents),
members AS (SELECT row_id, scope, unnest(json_keys(object)) AS member, unnest(json_type(object, '$.*')) AS kind,
                   generate_subscripts(json_keys(object), 1) AS place
            FROM objects WHERE json_type(object) = 'OBJECT')
SELECT scope, member,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS documents
FROM (SELECT scope, member, arg_max(kind, place) AS kind FROM members GROUP BY row_id, scope, member) GROUP BY ALL"""

QUALITY_BY_LABEL = f"""WITH {SOURCE_CTE}
SELECT label, count(*) AS source_rows, count(*) FILTER (status = 'usable') AS usable_rows,
       count(DISTINCT original_id) FILTER (status = 'usable') AS distinct_keys,
       {percent("full_name IS NOT NULL", "status = 'usable'")} AS pct_with_name,
       {percent("current_company IS NOT NULL", "status = 'usable'")} AS pct_with_company,
       {percent("past_experience IS NOT NULL", "status = 'usable'")} AS pct_with_past_experience,
       {percent("skills <> ''", "status = 'usable'")} AS pct_with_skills
FROM source GROUP BY label"""

COMPANY_HEADCOUNTS = f"""WITH {DEDUPLICATED_CTE}
SELECT company, count(*) AS job_count, count(DISTINCT original_id) FILTER (is_current) AS current_profiles,
       count(DISTINCT original_id) - current_profiles AS former_profiles
FROM winners JOIN source_items USING (row_id) WHERE company <> '' GROUP BY company"""

IDENTITY_CLUSTERS = f"""WITH RECURSIVE {SOURCE_CTE},
marks AS (
    SELECT DISTINCT original_id, unnest(['id', 'id', 'id', 'link']) AS kind,
           unnest([original_id, {text("doc", "id")}, {text("doc", "original_id")}, lower(trim(linkedin, ' '))]) AS mark
    FROM source WHERE status = 'usable'),
ties AS MATERIALIZED (
    SELECT DISTINCT a.original_id AS one, b.original_id AS other
    FROM marks a JOIN marks b USING (kind, mark) WHERE mark <> ''),
reach(original_id, other) AS (
    SELECT original_id, original_id FROM marks
    UNION SELECT original_id, ties.other FROM reach JOIN ties ON one = reach.other)
SELECT original_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY original_id"""
