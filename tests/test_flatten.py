"""Per-rule and fuzz tests for document validation and flattening. All profiles are synthetic."""

import json
import random

import pytest

from dossier.functions.documents import member
from dossier.operators.flatten import flatten
from dossier.operators.screening import screen
from dossier.sources.dumps import is_bad_file, split_dumps
from tests import awkward, model
from tests.awkward import ENDED_DURATION, nested_job
from tests.support import collect_dicts, make_input_df

COMPANY = "current_company"
TITLE = "current_title_from_workexp"
PAST = "past_experience"


def legacy_job(company, title, **dates):
    return {"company": company, "title": title, **dates}


# Maps each rule to an input document (a Python value or raw JSON text) and the expected column values.
FLATTEN_CASES = {
    "nested layout comes first": (
        {"candidate": {"full_name": "New"}, "name": "Old"},
        {"full_name": "New"},
    ),
    "null falls back": (
        {"candidate": {"full_name": None}, "name": "Old"},
        {"full_name": "Old"},
    ),
    "empty text doesn't fall back": (
        {"candidate": {"full_name": ""}, "name": "Old"},
        {"full_name": ""},
    ),
    "other values give compact JSON": (
        '{"location": { "city" : "Kinol" }}',
        {"location": '{"city":"Kinol"}'},
    ),
    "member names are case-sensitive": ({"Name": "Ansa"}, {"full_name": None}),
    "last repeated member counts": (
        '{"name": "first", "name": "last"}',
        {"full_name": "last"},
    ),
    "null workexp hides the legacy list": (
        {
            "workexp": None,
            "work_experience": [legacy_job("Hidden", "Hidden")],
            "headline": "Tutor",
        },
        {COMPANY: None, TITLE: "Tutor"},
    ),
    "null end date is past": (
        {"workexp": [nested_job("C", "T", end_date=None)]},
        {COMPANY: None, PAST: "T at C"},
    ),
    "missing end date is current": (
        {"workexp": [nested_job("C", "T", to_present=False)]},
        {COMPANY: "C", PAST: None},
    ),
    "to_present beats an end date": (
        {"workexp": [nested_job("C", "T", **ENDED_DURATION, to_present=" oN")]},
        {TITLE: "T"},
    ),
    "null duration is nested and current": (
        {"workexp": [{"duration": None, "company": {"name": "C"}}]},
        {COMPANY: "C"},
    ),
    "second current job vanishes": (
        {"workexp": [nested_job("First", "A"), nested_job("Second", "B")]},
        {COMPANY: "First", PAST: None},
    ),
    "gaps are filled from the document, not from later jobs": (
        {
            "work_experience": [7, legacy_job("Second", "B")],
            "current_company": "Stated",
            "headline": "Headline",
        },
        {COMPANY: "Stated", TITLE: "Headline"},
    ),
    "ongoing words match inside others": (
        {"work_experience": [legacy_job("C", "T", end_date="Presently")]},
        {COMPANY: "C"},
    ),
    "blank end date is past": (
        {"work_experience": [{"end_date": " "}]},
        {PAST: " at "},
    ),
    "legacy dates show, nested ones don't": (
        {
            "workexp": [
                legacy_job("C", "T", start_date="", end_date=2020),
                nested_job("D", None, **ENDED_DURATION),
            ]
        },
        {PAST: "T at C ( - 2020);  at D"},
    ),
    "skills skip nulls": (
        {"skills": ["a", None, 3, {"k": 1}]},
        {"skills": 'a, 3, {"k":1}'},
    ),
    "no skill left is null": ({"skills": [None]}, {"skills": None}),
    "one empty skill is empty": ({"skills": [""]}, {"skills": ""}),
    "a text of skills stays": ({"skills": " a;b "}, {"skills": " a;b "}),
    "a late bad boolean rejects": (
        {"workexp": [nested_job("C", "T"), nested_job("D", "U", to_present="maybe")]},
        {"status": "bad_boolean"},
    ),
    "a lone o is no boolean": (
        {"workexp": [nested_job("C", "T", to_present="o")]},
        {"status": "bad_boolean"},
    ),
    "spaced empty object": (" {\n} ", {"status": "empty_profile"}),
    "an array is usable": (
        '[{"name": "inside"}]',
        {"status": "usable", "full_name": None},
    ),
    "JSON null is usable": ("null", {"status": "usable", "full_json": "null"}),
    "trailing text is malformed": ('{"name": "A"} x', {"status": "malformed_json"}),
    "a second value is malformed": ('{"name": "A"},[0]', {"status": "malformed_json"}),
    "a stray bracket is malformed": ('{"name": "A"}]', {"status": "malformed_json"}),
    "NaN is malformed": ('{"name": NaN}', {"status": "malformed_json"}),
    "empty text is malformed": ("", {"status": "malformed_json"}),
}


@pytest.fixture(scope="module")
def wide_rows(spark):
    rows = [
        {
            "id": rule,
            "profile": document if isinstance(document, str) else json.dumps(document),
        }
        for rule, (document, _) in FLATTEN_CASES.items()
    ]
    return {
        row["id"]: row
        for row in collect_dicts(
            flatten(screen(make_input_df(spark, "profiles", rows)))
        )
    }


@pytest.mark.parametrize("rule", FLATTEN_CASES)
def test_flatten_rule(wide_rows, rule):
    expected = FLATTEN_CASES[rule][1]
    assert {name: wide_rows[rule][name] for name in expected} == expected


_LEAF_VALUES = [None, "", " ", "x", "é🙂\n", "Current", "2020-01", "yes", "OFF"]
_LEAF_VALUES += [
    1,
    0,
    -7,
    10**20,
    10**38 - 1,
    True,
    False,
    [],
    {},
    {"k": [10**20, "/é🙂\t"]},
]
_DATE_TEMPLATE = {"$date": None}
_ITEM_TEMPLATE = {
    "company": {"name": None},
    "projects": [{"role_and_group": {"title": None}}],
    "duration": {
        "start_date": _DATE_TEMPLATE,
        "end_date": _DATE_TEMPLATE,
        "to_present": None,
    },
    **dict.fromkeys(["title", "start_date", "end_date"]),
}
_DOCUMENT_TEMPLATE = {
    "candidate": dict.fromkeys(
        ["full_name", "title", "location_raw", "about_me", "linkedin", "gender"]
    ),
    "skills": [None],
    "workexp": [_ITEM_TEMPLATE],
    "work_experience": [_ITEM_TEMPLATE],
    **dict.fromkeys(
        [
            "id",
            "original_id",
            "name",
            "headline",
            "location",
            "summary",
            "linkedin",
            "current_company",
        ]
    ),
}


def _generate_fuzzed_value(template, rng):
    """Generate a random value from a template, where any field may be missing or have a different type."""
    if template is None or rng.random() < 0.15:
        return rng.choice(_LEAF_VALUES)
    if isinstance(template, list):
        return [
            _generate_fuzzed_value(template[0], rng) for _ in range(rng.randrange(5))
        ]
    return {
        name: _generate_fuzzed_value(child, rng)
        for name, child in template.items()
        if rng.random() < 0.55
    }


def test_flatten_matches_reference_model_on_fuzzed_documents(spark):
    rng = random.Random(3)
    rows = [
        {
            "id": rng.choice([None, "key"]),
            "profile": json.dumps(
                _generate_fuzzed_value(_DOCUMENT_TEMPLATE, rng),
                indent=rng.choice([None, 1]),
                ensure_ascii=rng.random() < 0.5,
            ),
            "label": str(i),
        }
        for i in range(4000)
    ]
    results = collect_dicts(flatten(screen(make_input_df(spark, "profiles", rows))))
    assert len(results) == len(rows)
    for result in results:
        expected = model.flatten(rows[int(result["label"])])
        assert {name: result[name] for name in expected} == expected


def test_malformed_json_detection_matches_strict_parser(spark):
    # Intentionally corrupt valid JSON with random mutations.
    rng = random.Random(4)
    valid_texts = [
        r'{"a": [1, -20.5e3, true, null], "b": "x\né"}',
        '[{"a": {}}, "", 0]',
        '"text"',
        "false",
        "-0.5",
    ]
    valid_texts.append(r'"\\A\\us"')
    characters = "{}[]\":,\\/'0123.eE+-_ux \t\n\r\0\v\f\x7f\xa0﻿ é٣"
    fragments = [*characters, "", "NaN", "Infinity", "null", "//", "/**/"]

    def mutate(text):
        offset = rng.randrange(len(text) + 1)
        return text[:offset] + rng.choice(fragments) + text[offset + rng.randrange(2) :]

    texts = {mutate(rng.choice([text, mutate(text)])) for text in valid_texts * 4000}
    malformed = {text for text in texts if model.parse_json(text) is model.MISSING}

    screened_df = screen(
        make_input_df(
            spark, "profiles", [{"id": text, "profile": text} for text in texts]
        )
    )
    assert {
        row.id
        for row in screened_df.where("status = 'malformed_json'").select("id").collect()
    } == malformed
    elements_df = split_dumps(
        make_input_df(
            spark,
            "profile_dumps",
            [{"file_name": text, "content": text} for text in texts],
        )
    )
    assert {
        row.file_name for row in elements_df.where(is_bad_file()).collect()
    } == malformed


def screen_documents(spark, documents):
    return screen(
        make_input_df(
            spark, "profiles", [{"profile": document} for document in documents]
        )
    )


def test_valid_documents_are_usable_regardless_of_size(spark):
    flattened_df = flatten(
        screen_documents(spark, awkward.LARGE_DOCUMENTS.values()).where(
            "status = 'usable'"
        )
    )
    lengths = dict(flattened_df.selectExpr("original_id", "length(about_me)").collect())
    assert lengths == {
        "long string": 21_000_000,
        "long name": None,
        "long number": 1001,
        "deep": None,
    }


def test_long_numbers_preserve_precision(spark):
    keys = [
        "1" * 40,
        "1" * 39 + "2",
        "-" + "3" * 39,
        "0." + "4" * 45,
        "1e400",
        "2e400",
        "1.2345678901234567891e3",
    ]
    documents = [
        f'{{"note": "\\":1e999,", "short": [-1.5e3, true], "id": {key} }}'
        for key in keys
    ]
    result = screen_documents(spark, documents).select(
        "original_id", member("note"), member("short")
    )
    assert result.collect() == [(key, '":1e999,', "[-1500.0,true]") for key in keys]


def test_fallback_parser_is_as_strict_as_primary_parser(spark):
    # These documents are intentionally malformed.
    digits = "1" * 40
    malformed = [
        f"{{{digits}: 1}}",
        f"[0{digits}]",
        f"[{digits}.]",
        f"[{digits}] x",
        f"[{digits}, NaN]",
        f"[{digits}, 'a']",
    ]
    malformed += [
        f'{{"{"n" * 60_000}\\x": 1}}',
        f'{{"{"n" * 60_000}\n": 1}}',
        f"[{digits},]",
        f"[+{digits}]",
    ]
    assert screen_documents(spark, malformed).where("doc IS NOT NULL").count() == 0
