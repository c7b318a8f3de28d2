"""DuckDB reference SQL for the search queries."""

from dossier.queries.shared_sql import (
    FEED_CTE,
    VECTORS_CTE,
    build_lexeme_ctes,
    ranking,
    explode_skills,
    synced,
)

_HIT_COLUMNS = "original_id, full_name, current_title, current_company"
_KEY_RANGE = "min(original_id) AS first_id, max(original_id) AS last_id"
_SKILL_VECTORS_CTE = build_lexeme_ctes("profiles_flat", "skills", "skill_vectors")

_FIELDS_CTE = f"""{VECTORS_CTE}, {_SKILL_VECTORS_CTE},
fields AS (SELECT 'document' AS field, original_id, lexemes FROM vectors WHERE original_id IS NOT NULL
           UNION ALL SELECT 'skills', original_id, lexemes FROM skill_vectors WHERE original_id IS NOT NULL)"""

SEARCH_VECTORS = f"WITH {VECTORS_CTE} SELECT original_id, lexemes FROM vectors"

SEARCH_FULLTEXT = f"""WITH {VECTORS_CTE}
SELECT {_HIT_COLUMNS} FROM vectors WHERE list_has_all(lexemes, ['softwar', 'engin', 'postgresql'])"""

SEARCH_BOOLEAN = f"""WITH {VECTORS_CTE}
SELECT {_HIT_COLUMNS} FROM vectors
WHERE ('python' IN lexemes OR 'javascript' IN lexemes) AND 'engin' IN lexemes AND 'traine' NOT IN lexemes"""

SEARCH_FACETS = f"""WITH {VECTORS_CTE},
hits AS (SELECT * FROM vectors WHERE list_has_all(lexemes, ['softwar', 'engin'])),
ranked(facet, value, frequency) AS (
    SELECT 'company', * FROM ({ranking("hits", "current_company", "frequency", 20)})
    UNION ALL SELECT 'location', * FROM ({ranking("hits", "location", "frequency", 15)})
    UNION ALL SELECT 'skill', * FROM ({ranking(explode_skills("hits"), "skill", "frequency", 20)}))
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY frequency DESC, value)::INTEGER AS position,
       value, frequency, (SELECT count(*) FROM hits) AS total_hits
FROM ranked"""

SEARCH_SKILLS_FTS = f"""WITH {_SKILL_VECTORS_CTE}
SELECT original_id, full_name, skills FROM skill_vectors WHERE 'javascript' IN lexemes"""

SEARCH_COMPANY = f"SELECT {_HIT_COLUMNS} FROM profiles_flat WHERE contains(lower(current_company), 'quorvanix')"

SEARCH_SKILLS_LIKE = """
SELECT original_id, full_name, current_company, skills FROM profiles_flat WHERE contains(lower(skills), 'javascript')"""

SEARCH_LOCATION = """
SELECT original_id, full_name, current_title, location FROM profiles_flat
WHERE contains(lower(location), 'new velmarsk')"""

SEARCH_INDEX_BUILD = f"""WITH {_FIELDS_CTE}
SELECT field, lexeme, count(*) AS profile_count, {_KEY_RANGE}
FROM (SELECT field, unnest(lexemes) AS lexeme, original_id FROM fields) GROUP BY ALL"""

SEARCH_BY_INDEX = f"""WITH {_FIELDS_CTE}, {build_lexeme_ctes("search_requests", "query_text", "requests")}
SELECT request_id, kind, count(original_id) AS match_count, {_KEY_RANGE}
FROM requests r LEFT JOIN fields f
  ON f.field = CASE kind WHEN 'fulltext' THEN 'document' ELSE 'skills' END
 AND len(r.lexemes) > 0 AND list_has_all(f.lexemes, r.lexemes)
WHERE kind IN ('fulltext', 'skills_text') GROUP BY ALL"""

SEARCH_PATTERN_BATCH = rf"""WITH
cells AS (SELECT original_id, unnest(['company', 'skills', 'location']) AS kind,
                 unnest([current_company, skills, location]) AS value FROM profiles_flat),
patterns AS MATERIALIZED (
    SELECT request_id, kind, CASE WHEN query_text SIMILAR TO '(?s)([^\\]|\\.)*' THEN lower(query_text) END AS pattern
    FROM search_requests WHERE kind IN ('company', 'skills', 'location'))
SELECT request_id, p.kind, count(value) AS match_count, {_KEY_RANGE}
FROM patterns p LEFT JOIN cells c ON c.kind = p.kind AND lower(value) LIKE pattern ESCAPE '\' GROUP BY ALL"""

SEARCH_INDEX_STREAM = f"""WITH {FEED_CTE}, {synced("profiles_flat")},
{build_lexeme_ctes("synced", "full_json", "vectors", escapes=True)}
SELECT lexeme, count(*) AS profile_count, {_KEY_RANGE}
FROM (SELECT unnest(lexemes) AS lexeme, original_id FROM vectors WHERE original_id IS NOT NULL) GROUP BY ALL"""

FETCH_BY_KEYS = """SELECT row_number() OVER (ORDER BY original_id) AS position, *
FROM profiles_flat WHERE original_id IN (SELECT original_id FROM profile_edits)"""
