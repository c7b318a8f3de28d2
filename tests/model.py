"""Row-by-row Python reference implementation of the transformation rules, used to verify the Spark jobs."""

import json
import re
import unicodedata
from datetime import datetime
from itertools import groupby

from dossier.functions.stemmer import stem
from dossier.schema import TEXT_COLUMNS, WIDE_COLUMNS

MISSING = object()


def parse_json(raw_json):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(raw_json, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MISSING


def at(value, *path):
    for key in path:
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def text(value, *path):
    value = at(value, *path)
    if value is MISSING or value is None or isinstance(value, str):
        return None if value is MISSING else value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def first(*values):
    return next((value for value in values if value is not None), None)


def boolean(raw_value):
    token = raw_value.strip(" \t\n\r\v\f").lower()
    if (
        token in ("on", "1")
        or token
        and ("true".startswith(token) or "yes".startswith(token))
    ):
        return True
    if (
        token in ("of", "off", "0")
        or token
        and ("false".startswith(token) or "no".startswith(token))
    ):
        return False
    raise ValueError(raw_value)


def jobs(document):
    """Yield (company, title, date suffix, is_current) for each job. Raise ValueError on an invalid boolean."""
    entries = (
        at(document, "workexp")
        if at(document, "workexp") is not MISSING
        else at(document, "work_experience")
    )
    for entry in entries if isinstance(entries, list) else []:
        if at(entry, "duration") is MISSING:
            start, end = text(entry, "start_date"), text(entry, "end_date")
            is_current = not end or any(
                word in end.lower() for word in ("current", "present", "ongoing")
            )
            yield text(entry, "company"), text(entry, "title"), (
                "" if start is None else f" ({start} - {end})"
            ), is_current
        else:
            projects = at(entry, "projects")
            project = projects[0] if isinstance(projects, list) and projects else None
            to_present = boolean(first(text(entry, "duration", "to_present"), "no"))
            is_current = to_present or at(entry, "duration", "end_date") is MISSING
            yield text(entry, "company", "name"), text(
                project, "role_and_group", "title"
            ), "", is_current


def flatten(row):
    """Return a source row's key and validation status, plus its wide columns if the row is usable."""
    document = parse_json(row.get("profile"))
    key = first(row.get("id"), text(document, "id"), text(document, "original_id"))
    validation_errors = {
        "no_key": key is None,
        "null_profile": row.get("profile") is None,
        "malformed_json": document is MISSING,
        "empty_profile": document == {},
    }
    try:
        work_history = list(jobs(document))
    except ValueError:
        work_history, validation_errors["bad_boolean"] = [], True
    if any(validation_errors.values()):
        return {
            "original_id": key,
            "status": next(
                name for name, failed in validation_errors.items() if failed
            ),
        }

    def get_field(nested_key, legacy_key):
        return first(
            text(document, "candidate", nested_key), text(document, legacy_key)
        )

    skills = at(document, "skills")
    skill_names = [
        text(skill)
        for skill in (skills if isinstance(skills, list) else [skills])
        if text(skill) is not None
    ]
    company, title = next(
        (
            (company, title)
            for company, title, _, is_current in work_history
            if is_current
        ),
        (None, None),
    )
    past_jobs = [
        f"{role or ''} at {employer or ''}{dates}"
        for employer, role, dates, is_current in work_history
        if not is_current
    ]
    return {
        "status": "usable",
        "original_id": key,
        "full_name": get_field("full_name", "name"),
        "current_title": get_field("title", "headline"),
        "location": get_field("location_raw", "location"),
        "about_me": get_field("about_me", "summary"),
        "linkedin": get_field("linkedin", "linkedin"),
        "gender": get_field("gender", "gender"),
        "skills": ", ".join(skill_names) if skill_names else None,
        "current_company": first(company, text(document, "current_company")),
        "current_title_from_workexp": first(title, get_field("title", "headline")),
        "past_experience": "; ".join(past_jobs) or None,
        "full_json": row["profile"],
        "label": row.get("label"),
    }


def lexemes(raw_json, stop_words):
    """Compute the search vector of a raw document, tokenizing it character by character."""
    escape_pattern = r'(\\u[0-9a-fA-F]{4})+|\\["\\/bfnrt]'
    decoded = re.sub(
        escape_pattern, lambda match: json.loads(f'"{match[0]}"'), raw_json or ""
    )
    runs = groupby(
        decoded,
        lambda char: unicodedata.category(char) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd"),
    )
    words = {"".join(run).lower() for is_word, run in runs if is_word} - set(stop_words)
    return sorted({word if re.search(r"\d", word) else stem(word) for word in words})


def strip_html_tags(raw_text):
    return re.sub(r"</?[A-Za-z][^<>@]*>", " ", raw_text or "")


def is_applicable_change(change):
    wide_row = flatten(change)
    return wide_row["original_id"] is not None and (
        change["op"] == "DELETE" or wide_row["status"] == "usable"
    )


def replay_changes(existing_rows, changes):
    """Deduplicate changes by ``seq``, apply them in order and return the wide rows with ``last_seq``."""
    rows = [
        {**{name: row.get(name) for name in TEXT_COLUMNS}, "last_seq": None}
        for row in existing_rows
    ]
    for seq, change in sorted({change["seq"]: change for change in changes}.items()):
        wide_row = flatten(change)
        if is_applicable_change(change):
            rows = [
                row for row in rows if row["original_id"] != wide_row["original_id"]
            ]
            if change["op"] != "DELETE":
                rows.append(
                    {**{name: wide_row[name] for name in TEXT_COLUMNS}, "last_seq": seq}
                )
    return rows


def parse_dump_elements(file):
    """Parse a dump file into wide rows with their position and JSON value. Return None if it is not valid JSON."""
    content = parse_json(file.get("content"))
    if content is MISSING:
        return None
    return [
        flatten(
            {
                "id": text(value, "_id", "$oid"),
                "profile": json.dumps(value),
                "label": file.get("label"),
            }
        )
        | {"position": position, "value": value}
        for position, value in enumerate(
            content if isinstance(content, list) else [content], 1
        )
    ]


def get_latest_dump_elements(files):
    """Return the latest usable element for each key, by file landing time."""
    latest_by_key = {}
    for file in sorted(
        files, key=lambda file: (file["landed_at"] or datetime.min, file["file_name"])
    ):
        for element in parse_dump_elements(file) or []:
            if element["status"] == "usable":
                latest_by_key[element["original_id"]] = element | {
                    "file_name": file["file_name"]
                }
    return list(latest_by_key.values())


def parse_csv_rows(content):
    """Parse CSV content into lists of fields, including the header. Return None if the quoting is malformed."""
    records, record, remaining = [], [], content
    while remaining or record:
        field_match = re.match(
            r'(?:"((?:[^"]|"")*)"|([^",\r\n]*))(,|\r?\n|\Z)', remaining
        )
        if not field_match:
            return None
        record.append(
            field_match[1].replace('""', '"')
            if field_match[1] is not None
            else field_match[2] or None
        )
        remaining = remaining[field_match.end() :]
        if field_match[3] != ",":
            records, record = [*records, record], []
    return records


def parse_csv_records(content):
    """Parse CSV content into dictionaries. Return None if the file fails validation."""
    records = parse_csv_rows(content)
    if not records:
        return None
    header, *body = records
    rows = [dict(zip(header, values)) for values in body]
    keys = [row["original_id"] for row in rows if row.get("original_id") is not None]
    is_valid = (
        set(header) <= set(WIDE_COLUMNS)
        and len(set(header)) == len(header)
        and all(len(values) == len(header) for values in body)
        and all(
            row.get("full_json") is None or parse_json(row["full_json"]) is not MISSING
            for row in rows
        )
        and len(set(keys)) == len(keys)
    )
    return rows if is_valid else None
