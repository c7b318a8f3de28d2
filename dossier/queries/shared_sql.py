"""Shared fragments of the DuckDB reference SQL that the tests compare the Spark queries against.

The SQL favours readability, using windows and nested loops, and shares no expressions with the Spark code.
"""

SCALAR_COLUMNS_SQL = "full_name, current_title, location, about_me, linkedin, gender"
DERIVED_COLUMNS_SQL = f"{SCALAR_COLUMNS_SQL}, skills, current_company, current_title_from_workexp, past_experience"
VALUE_COLUMNS_SQL = f"{DERIVED_COLUMNS_SQL}, full_json, label"
TEXT_COLUMNS_SQL = f"original_id, {VALUE_COLUMNS_SQL}"


def at(json_expr: str, path: str) -> str:
    """Return SQL for the JSON value at a dotted path. Duplicate keys use the last value; DuckDB defaults to the first."""
    for key in path.split("."):
        last_value = f"json_extract(o, '$.*')[-list_position(list_reverse(json_keys(o)), '{key}')]"
        json_expr = f"list_transform([{json_expr}], lambda o: {last_value})[1]"
    return json_expr


def text(json_expr: str, path: str = "") -> str:
    """Return SQL that extracts a JSON value as text, with object keys sorted."""
    return f"json_extract_string(json_normalize({at(json_expr, path) if path else json_expr}), '$')"


def parsed(column: str) -> str:
    """Return SQL that parses a text column as JSON, yielding null for invalid JSON."""
    return f"CASE WHEN json_valid({column}) THEN {column}::JSON END"


def percent(condition: str, row_filter: str = "true") -> str:
    """Return SQL for the percentage of rows matching ``row_filter`` that meet ``condition``, to two decimals."""
    numerator = f"count(*) FILTER ({row_filter} AND {condition})"
    denominator = f"count(*) FILTER ({row_filter})"
    return f"floor({numerator} * 10000 / nullif({denominator}, 0) + 0.5) / 100"


def diff_columns(left: str, right: str, columns: str) -> str:
    """Return SQL for the sorted names of the columns that differ between two rows."""
    diff_exprs = [
        f"if({left}.{name} IS DISTINCT FROM {right}.{name}, '{name}', NULL)"
        for name in columns.split(", ")
    ]
    return f"list_sort(list_filter([{', '.join(diff_exprs)}], lambda name: name IS NOT NULL))"


def build_flatten_ctes(source: str, name: str) -> str:
    """Build CTEs that validate and flatten ``source`` into ``name``, with work experience entries in ``name_items``."""
    return rf"""
{name}_documents AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, {parsed("profile")} AS doc,
           coalesce(id, {text("doc", "id")}, {text("doc", "original_id")}) AS original_id
    FROM {source}),
{name}_elements AS (
    SELECT row_id, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS position
    FROM (SELECT row_id, json_extract(coalesce({at("doc", "workexp")}, {at("doc", "work_experience")}), '$[*]') AS items
          FROM {name}_documents)),
{name}_items AS MATERIALIZED (
    SELECT row_id, position, 'nested' AS layout, {text("item", "company.name")} AS company,
           {text(f"json_extract({at('item', 'projects')}, '$[0]')", "role_and_group.title")} AS title,
           {text("item", "duration.start_date.$date")} AS start_date,
           {text("item", "duration.end_date.$date")} AS end_date,
           lower(regexp_replace({text("item", "duration.to_present")}, '^[\s\v]+|[\s\v]+$', '', 'g')) AS flag,
           coalesce(flag SIMILAR TO 'on|1|t(r(ue?)?)?|y(es?)?', false)
               OR {at("item", "duration.end_date")} IS NULL AS is_current
    FROM {name}_elements WHERE {at("item", "duration")} IS NOT NULL
    UNION ALL
    SELECT row_id, position, 'legacy', {text("item", "company")}, {text("item", "title")},
           {text("item", "start_date")}, {text("item", "end_date")} AS ended, NULL,
           ended IS NULL OR ended = '' OR regexp_matches(lower(ended), 'current|present|ongoing')
    FROM {name}_elements WHERE {at("item", "duration")} IS NULL),
{name}_careers AS (
    SELECT row_id,
           bool_or(flag NOT SIMILAR TO 'on|1|t(r(ue?)?)?|y(es?)?|off?|0|f(a(l(se?)?)?)?|no?') AS bad_flag,
           first(company ORDER BY position) FILTER (is_current) AS employer,
           first(title ORDER BY position) FILTER (is_current) AS role,
           string_agg(concat(title, ' at ', company, CASE WHEN layout = 'legacy' AND start_date IS NOT NULL
                             THEN concat(' (', start_date, ' - ', end_date, ')') END),
                      '; ' ORDER BY position) FILTER (NOT is_current) AS past_experience
    FROM {name}_items GROUP BY row_id),
{name} AS MATERIALIZED (
    SELECT d.*,
           CASE WHEN original_id IS NULL THEN 'no_key' WHEN profile IS NULL THEN 'null_profile'
                WHEN doc IS NULL THEN 'malformed_json' WHEN json(doc)::VARCHAR = '{{}}' THEN 'empty_profile'
                WHEN bad_flag THEN 'bad_boolean' ELSE 'usable' END AS status,
           coalesce({text("doc", "candidate.full_name")}, {text("doc", "name")}) AS full_name,
           coalesce({text("doc", "candidate.title")}, {text("doc", "headline")}) AS current_title,
           coalesce({text("doc", "candidate.location_raw")}, {text("doc", "location")}) AS location,
           coalesce({text("doc", "candidate.about_me")}, {text("doc", "summary")}) AS about_me,
           coalesce({text("doc", "candidate.linkedin")}, {text("doc", "linkedin")}) AS linkedin,
           coalesce({text("doc", "candidate.gender")}, {text("doc", "gender")}) AS gender,
           CASE WHEN json_type({at("doc", "skills")}) = 'ARRAY'
                THEN list_aggregate(list_transform(json_extract({at("doc", "skills")}, '$[*]'),
                                                   lambda skill: {text("skill")}), 'string_agg', ', ')
                ELSE {text("doc", "skills")} END AS skills,
           coalesce(employer, {text("doc", "current_company")}) AS current_company,
           coalesce(role, current_title) AS current_title_from_workexp,
           past_experience, profile AS full_json
    FROM {name}_documents d LEFT JOIN {name}_careers USING (row_id))"""


SOURCE_CTE = build_flatten_ctes("profiles", "source")

HAS_CONTENT = "profile IS NOT NULL AND json(doc)::VARCHAR IS DISTINCT FROM '{}'"

DEDUPLICATED_CTE = f"""{SOURCE_CTE},
winners AS (
    SELECT *, count(*) OVER (PARTITION BY original_id) AS candidates FROM source WHERE status = 'usable'
    QUALIFY row_number() OVER (PARTITION BY original_id ORDER BY profile, label NULLS LAST) = 1)"""

FEED_CTE = f"""{build_flatten_ctes("(SELECT DISTINCT * FROM profile_changes)", "feed")},
effective AS (SELECT * FROM feed WHERE original_id IS NOT NULL AND (op = 'DELETE' OR status = 'usable'))"""


def synced(base_table: str, changes: str = "effective") -> str:
    """Build CTEs that apply ``changes`` to ``base_table``, ending in ``synced``. Must come after ``FEED_CTE``."""
    return f"""
last_changes AS (
    SELECT * FROM {changes} QUALIFY row_number() OVER (PARTITION BY original_id ORDER BY seq DESC) = 1),
synced AS (
    SELECT {TEXT_COLUMNS_SQL}, seq AS last_seq FROM last_changes WHERE op <> 'DELETE'
    UNION ALL
    SELECT {TEXT_COLUMNS_SQL}, NULL FROM {base_table} ANTI JOIN last_changes USING (original_id))"""


def ranking(source: str, column: str, count_alias: str, limit: int) -> str:
    """Return SQL for the most frequent non-empty values of a column."""
    return f"""SELECT {column}, count(*) AS {count_alias} FROM {source} WHERE {column} <> ''
               GROUP BY {column} ORDER BY {count_alias} DESC, {column} LIMIT {limit}"""


def explode_skills(source: str) -> str:
    """Return a subquery that explodes the comma-separated skills into one row per occurrence."""
    return (
        f"(SELECT trim(unnest(string_split(skills, ',')), ' ') AS skill FROM {source})"
    )


def _stemming_steps() -> list[str]:
    """Return one SQL expression per Porter2 step, each rewriting the word ``w`` with regions ``r1`` and ``r2``."""
    short_syllable = "'([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$'"
    stem = "regexp_replace(w, '(ed|ing)(ly)?$', '')"

    def build_suffix_step(rules: list[tuple[str, str, str]]) -> str:
        suffix_expr = (
            f"regexp_extract(w, '({'|'.join(pattern for pattern, _, _ in rules)})$')"
        )
        when_clauses = " ".join(
            f"WHEN ending SIMILAR TO '{pattern}' AND {condition} THEN rest || '{replacement}'"
            for pattern, replacement, condition in rules
        )
        rewrite_expr = f"list_transform([left(w, length(w) - length(ending))], lambda rest: CASE {when_clauses} ELSE w END)[1]"
        return f"list_transform([{suffix_expr}], lambda ending: {rewrite_expr})[1]"

    in_r1 = "length(rest) >= r1"
    in_r2 = "length(rest) >= r2"
    return [
        """CASE WHEN w SIMILAR TO '.*sses|..+ie[ds]' THEN left(w, -2) WHEN w SIMILAR TO '.?ie[ds]' THEN left(w, -1)
                WHEN w SIMILAR TO '.*[aeiouy].*[^us]s' THEN left(w, -1) ELSE w END""",
        "CASE WHEN w SIMILAR TO '(inn|out|cann|herr|earr)ing|(proc|exc|succ)eed' THEN w || '!' ELSE w END",
        f"""CASE WHEN w SIMILAR TO '.*eed(ly)?' THEN CASE WHEN length({stem}) > r1 THEN {stem} || 'e' ELSE w END
                 WHEN w NOT SIMILAR TO '.*[aeiouy].*(ed|ing)(ly)?' THEN w
                 WHEN {stem} SIMILAR TO '.*(at|bl|iz)' THEN {stem} || 'e'
                 WHEN {stem} SIMILAR TO '.*(bb|dd|ff|gg|mm|nn|pp|rr|tt)' THEN left({stem}, -1)
                 WHEN length({stem}) = r1 AND regexp_matches({stem}, {short_syllable}) THEN {stem} || 'e' ELSE {stem} END""",
        r"regexp_replace(w, '(.[^aeiouy])[yY]$', '\1i')",
        build_suffix_step(
            [
                ("tional", "tion", in_r1),
                ("enci", "ence", in_r1),
                ("anci", "ance", in_r1),
                ("abli", "able", in_r1),
                ("entli", "ent", in_r1),
                ("izer|ization", "ize", in_r1),
                ("ational|ation|ator", "ate", in_r1),
                ("alism|aliti|alli", "al", in_r1),
                ("fulness|fulli", "ful", in_r1),
                ("ousli|ousness", "ous", in_r1),
                ("iveness|iviti", "ive", in_r1),
                ("biliti|bli", "ble", in_r1),
                ("ogi", "og", f"{in_r1} AND rest SIMILAR TO '.*l'"),
                ("lessli", "less", in_r1),
                ("li", "", f"{in_r1} AND rest SIMILAR TO '.*[cdeghkmnrt]'"),
            ]
        ),
        build_suffix_step(
            [
                ("tional", "tion", in_r1),
                ("ational", "ate", in_r1),
                ("alize", "al", in_r1),
                ("icate|iciti|ical", "ic", in_r1),
                ("ful|ness", "", in_r1),
                ("ative", "", in_r2),
            ]
        ),
        build_suffix_step(
            [
                (
                    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize",
                    "",
                    in_r2,
                ),
                ("ion", "", f"{in_r2} AND rest SIMILAR TO '.*[st]'"),
            ]
        ),
        f"""CASE WHEN w SIMILAR TO '.*(e|ll)' AND length(w) > r2 THEN left(w, -1)
                 WHEN w SIMILAR TO '.*e' AND length(w) > r1 AND NOT regexp_matches(left(w, -1), {short_syllable})
                 THEN left(w, -1)
                 ELSE w END""",
    ]


def build_lexeme_ctes(
    source: str, column: str, name: str, escapes: bool = False
) -> str:
    """Build CTEs that add the sorted ``lexemes`` of a text column to each ``source`` row, ending in ``name``."""
    text_expr = f"coalesce({column}, '')"
    if escapes:
        surrogate_pair = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
        segments_expr = rf"""regexp_extract_all({text_expr}, '{surrogate_pair}|\\u[0-9a-fA-F]{{4}}|\\["\\/bfnrt]|\\|[^\\]+')"""
        decode_expr = r"""CASE WHEN p[1] = '\' THEN coalesce(try(('"' || p || '"')::JSON ->> '$'), ' ') ELSE p END"""
        text_expr = f"array_to_string(list_transform({segments_expr}, lambda p: {decode_expr}), '')"
    stem_query = rf"""
        SELECT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w,
               length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
               r1 + length(regexp_extract(substr(w, r1 + 1), '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
        FROM (SELECT DISTINCT word FROM {name}_words)"""
    for step in _stemming_steps():
        stem_query = f"SELECT word, r1, r2, {step} AS w FROM ({stem_query})"
    return rf"""
{name}_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS text_id FROM {source}),
{name}_words AS MATERIALIZED (
    SELECT * FROM (SELECT text_id, lower(replace(unnest(regexp_extract_all({text_expr}, '[\p{{L}}\p{{Nd}}]+')),
                                                 chr(304), 'i' || chr(775))) AS word
                   FROM {name}_rows)
    ANTI JOIN stop_words USING (word)),
{name}_stems AS MATERIALIZED (
    SELECT word, CASE WHEN length(word) < 3 OR word SIMILAR TO '.*\p{{Nd}}.*' THEN word
                      WHEN word SIMILAR TO 'sky|news|howe|atlas|cosmos|bias|andes' THEN word
                      WHEN word = 'skis' THEN 'ski' WHEN word = 'skies' THEN 'sky'
                      WHEN word SIMILAR TO '[dlt]ying' THEN word[1] || 'ie'
                      WHEN word SIMILAR TO 'idly|gently|singly' THEN left(word, -1)
                      WHEN word SIMILAR TO 'ugly|early|only' THEN left(word, -1) || 'i'
                      ELSE translate(w, 'Y!', 'y') END AS lexeme
    FROM ({stem_query})),
{name} AS MATERIALIZED (
    SELECT r.* EXCLUDE (text_id), coalesce(lexemes, []) AS lexemes
    FROM {name}_rows r LEFT JOIN (
        SELECT text_id, list_sort(list(DISTINCT lexeme)) AS lexemes
        FROM {name}_words JOIN {name}_stems USING (word) GROUP BY text_id) USING (text_id))"""


VECTORS_CTE = build_lexeme_ctes("profiles_flat", "full_json", "vectors", escapes=True)
