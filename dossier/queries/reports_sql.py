"""DuckDB reference SQL for the reports."""

from dossier.queries.shared_sql import (
    HAS_CONTENT,
    SOURCE_CTE,
    TEXT_COLUMNS_SQL,
    VECTORS_CTE,
    percent,
    ranking,
    explode_skills,
    text,
)

_MISSING_ROWS = f"""
SELECT original_id AS missing_original_id, {text("doc", "name")} AS profile_name
FROM source_documents ANTI JOIN profiles_flat USING (original_id) WHERE original_id IS NOT NULL AND {HAS_CONTENT}"""

_PRESENCE_COUNTS = """count(full_name) AS with_name, count(current_company) AS with_current_company,
count(current_title_from_workexp) AS with_current_title, count(nullif(skills, '')) AS with_skills"""
_MISSING_NAME_COUNT = "count(*) - count(nullif(full_name, '')) AS missing_essential"
_DUPLICATE_COUNT = "count(*) - count(DISTINCT original_id) AS duplicates"
_SEARCHABLE_COUNTS = "count(lexemes[1]) AS with_search_text, count(*) - count(lexemes[1]) AS without_search_text"

DQ_SOURCE_TARGET = """
SELECT *, source_count - target_count AS difference
FROM (SELECT count(profile) AS source_count FROM profiles), (SELECT count(*) AS target_count FROM profiles_flat)"""

VALIDATION_SUITE = f"""WITH {SOURCE_CTE}, {VECTORS_CTE}
SELECT * FROM ({DQ_SOURCE_TARGET}), (SELECT count(*) AS missing_count FROM ({_MISSING_ROWS})),
              (SELECT {_MISSING_NAME_COUNT}, {_PRESENCE_COUNTS}, {_DUPLICATE_COUNT}, {_SEARCHABLE_COUNTS} FROM vectors)"""

RESTORE_INTEGRITY = f"""WITH {VECTORS_CTE}
SELECT 'Record Count' AS check_name, if(count(*) > 0, 'PASS', 'FAIL') AS status, count(*) AS row_count,
       count(*) || ' records found' AS details
FROM vectors
UNION ALL
SELECT 'Essential Fields', if(count(*) = 0, 'PASS', 'FAIL'), count(*), count(*) || ' profiles missing essential data'
FROM vectors WHERE original_id IS NULL OR coalesce(full_name, '') = ''
UNION ALL
SELECT 'Search Vectors', if(count(*) = 0, 'PASS', 'WARN'), count(*), count(*) || ' profiles missing search vectors'
FROM vectors WHERE len(lexemes) = 0
UNION ALL
SELECT 'Original Data', if(count(*) = 0, 'PASS', 'WARN'), count(*), count(*) || ' profiles missing original data'
FROM vectors WHERE full_json IS NULL
UNION ALL
SELECT 'Recent Activity', if(count(*) > 0, 'PASS', 'WARN'), count(*),
       'Latest update: ' || coalesce(strftime(max(last_updated), '%Y-%m-%d %H:%M:%S'), 'No records')
FROM vectors"""

DQ_MISSING_ROWS = f"WITH {SOURCE_CTE} {_MISSING_ROWS}"

DQ_MISSING_COUNT = (
    f"WITH {SOURCE_CTE} SELECT count(*) AS missing_count FROM ({_MISSING_ROWS})"
)

DQ_MISSING_ESSENTIAL_ROWS = """
SELECT original_id, full_name, current_company, current_title_from_workexp FROM profiles_flat
WHERE coalesce(full_name, '') = ''"""

DQ_WORK_EXPERIENCE = """
SELECT original_id, full_name, current_company, current_title_from_workexp,
       if(past_experience IS NULL, 'No', 'Yes') AS has_past_experience
FROM profiles_flat WHERE coalesce(current_company, past_experience) IS NOT NULL"""

DQ_COMPLETENESS = f"""
SELECT count(*) AS total_profiles,
       {percent("full_name IS NOT NULL")} AS pct_with_name,
       {percent("current_title IS NOT NULL")} AS pct_with_title,
       {percent("location IS NOT NULL")} AS pct_with_location,
       {percent("about_me IS NOT NULL")} AS pct_with_about_me,
       {percent("linkedin IS NOT NULL")} AS pct_with_linkedin,
       {percent("skills <> ''")} AS pct_with_skills
FROM profiles_flat"""

DQ_PRESENCE = f"SELECT count(*) AS total_profiles, {_PRESENCE_COUNTS}, {_MISSING_NAME_COUNT} FROM profiles_flat"

DQ_SKILLS_PCT = f"""
SELECT count(nullif(skills, '')) AS with_skills, count(*) AS total_profiles,
       {percent("skills <> ''")} AS pct_with_skills
FROM profiles_flat"""

DQ_DUPLICATES = (
    f"SELECT count(*) AS total_profiles, {_DUPLICATE_COUNT} FROM profiles_flat"
)

DQ_SEARCH_TEXT = f"WITH {VECTORS_CTE} SELECT count(*) AS total_profiles, {_SEARCHABLE_COUNTS} FROM vectors"

TOP_SKILLS = ranking(explode_skills("profiles_flat"), "skill", "frequency", 20)

TOP_COMPANIES = ranking("profiles_flat", "current_company", "employee_count", 20)

TOP_LOCATIONS = ranking("profiles_flat", "location", "profile_count", 15)

LABEL_STATUS = """
SELECT original_id, full_name, current_company, skills, label,
       if(label IS NULL, 'No Label', 'Has Label: ' || label) AS label_status
FROM profiles_flat"""

LABEL_COUNTS = """
SELECT count(*) AS total_profiles, count(label) AS profiles_with_labels,
       count(*) - count(label) AS profiles_without_labels
FROM profiles_flat"""

LABEL_FILTER = """
SELECT original_id, full_name, current_title, label FROM profiles_flat WHERE label = 'Platform hiring round'"""

SYNC_LATENCY = """
SELECT count(*) AS profiles_updated_last_hour,
       avg(epoch_us(last_updated) - epoch_us(created_at)) / 1e6 AS avg_processing_time_seconds
FROM profiles_flat WHERE last_updated > TIMESTAMP '2025-02-28 23:00:00' AND last_updated <> created_at"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
               count(*) FILTER ({column} = '') AS empty_count, count(DISTINCT {column}) AS distinct_count
        FROM profiles_flat"""
    for column in TEXT_COLUMNS_SQL.split(", ")
)

COLUMN_TOP_VALUES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS position,
       value, count(*) AS frequency
FROM profiles_flat UNPIVOT (value FOR column_name IN ({TEXT_COLUMNS_SQL}))
GROUP BY column_name, value HAVING frequency > 1 QUALIFY position <= 5"""
