"""Small input tables of edge-case rows. All names, addresses and corrupted texts are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from dossier.schema import TEXT_COLUMNS
from tests import model

STOP_WORDS = frozenset("a and at in of the to is s t".split())


def nested_job(company, title, **duration):
    return {
        "company": {"name": company},
        "projects": [{"role_and_group": {"title": title}}],
        "duration": duration,
    }


ENDED_DURATION = {
    "start_date": {"$date": "2016-04-01"},
    "end_date": {"$date": "2018-09-01"},
}

_PROFILE_OBJECTS = [
    {
        "candidate": {"full_name": None, "title": "", "gender": 3},
        "name": "Ansa Brill",
        "headline": "Unused",
    },
    {
        "candidate": "withheld",
        "name": {"b": [1, None], "a": "é"},
        "location": True,
        "summary": "two\nlines\t\\n",
    },
    {
        "name": "",
        "skills": ["a", None, 3, {"k": 1}, "", "a"],
        "current_company": "Hollowick",
    },
    {"name": " ", "skills": [], "linkedin": " HTTPS://Net.example/in/Ansa "},
    {"skills": [None], "linkedin": "https://net.example/in/ansa", "original_id": "d3"},
    {"skills": [""], "linkedin": "d9", "Name": "wrong case"},
    {"skills": "a;b, JAVASCRIPT Tooling", "linkedin": "  ", "id": ""},
    {"skills": {"main": "Java Script"}, "id": 5, "original_id": "d0"},
    {"skills": None, "id": None, "original_id": ["x"]},
    {"workexp": None, "work_experience": [{"company": "Hidden"}], "headline": "Tutor"},
    {"workexp": [], "work_experience": [{"duration": {"to_present": "maybe"}}]},
    {"workexp": {"company": "No list"}, "current_company": ""},
    {
        "workexp": [
            nested_job("Past", "Clerk", end_date=None),
            nested_job("Now", "Lead", **ENDED_DURATION, to_present=" On\t"),
        ]
    },
    {
        "workexp": [nested_job(None, None), nested_job("Second", "Lost")],
        "current_company": "Fallback",
        "headline": "H",
    },
    {
        "workexp": [
            {"duration": None, "company": "text", "projects": {"0": 1}},
            nested_job("", "", **ENDED_DURATION),
        ]
    },
    {
        "workexp": [
            nested_job("A", "B", **ENDED_DURATION, to_present=spelling)
            for spelling in ("of", 0, "FAL", None, "tru", 1)
        ]
    },
    {"workexp": [nested_job("Fine", "Fine"), nested_job("A", "B", to_present="o")]},
    {"work_experience": [nested_job("A", "B", to_present="")]},
    {"work_experience": [nested_job("A", "B", to_present=[True])]},
    {"work_experience": [7, "duration", None, ["duration"], {"company": "Too late"}]},
    {
        "work_experience": [
            {"end_date": " "},
            {
                "title": "T",
                "company": {"name": "C"},
                "start_date": "",
                "end_date": 2020,
            },
        ]
    },
    {
        "work_experience": [
            {"company": "Quorvanix", "end_date": end}
            for end in ("2020", "Presently", "", "ONGOING")
        ]
    },
    {
        "name": "Zoë 通訳 🙂",
        "headline": "Software ENGINEERS",
        "skills": ["PostgreSQL", "Python", "100%", "tool_kit"],
    },
    {
        "headline": "Trainees in software engineering",
        "skills": ["JavaScript"],
        "location": "Greater NEW VELMARSK Area",
    },
    {
        "headline": "reengineer x²y ٣٤ 𝒜s İlk",
        "location": "New  Velmarsk\nvale\\",
        "current_company": "ZÉPHROLU",
    },
]

_RAW_DOCUMENTS = [
    None,
    "",
    " ",
    "{}",
    " {\n} ",
    "[]",
    "null",
    "42",
    '"withheld"',
    '[{"id": "inside"}]',
    "{pending",
    '{"name": "cut',
    '{"id": "x"} junk',
    '{"id": "x"}{"id": "y"}',
    '{"id": "x"}]',
    "1, 2",
    "1],[2",
    "{'name': 'single'}",
    '{"name": "raw\ttab"}',
    '{"name": "bad \\q \\u12 escape"}',
    '{"name": "first", "name": "last", "candidate": {"title": 1, "title": null}, "id": "a", "id": "b"}',
    '{\r\n "n\\u0061me" : "Escaped \\ud83d\\ude42 na\\u006de", "big": 12345678901234567890 }\n',
]

DOCUMENTS = [
    json.dumps(value, ensure_ascii=i % 2 == 0)
    for i, value in enumerate(_PROFILE_OBJECTS)
] + _RAW_DOCUMENTS

HOT_KEY = "5f3c9a7e1b2d4c6a8e0f1d37"
KEYS = [
    None,
    "",
    " ",
    "k",
    "K",
    "k ",
    "5",
    "é",
    "～",
    "🙂",
    "d0",
    "d1",
    "d2",
    "gone",
    HOT_KEY,
]
LABELS = [None, "", " ", "Platform hiring round", "platform hiring round", "Écoles"]
CELL_VALUES = [
    None,
    "",
    " ",
    " padded ",
    "a, b,,a",
    "\ttab, space",
    'say "hi"',
    '"',
    '""',
    "one\rtwo",
    "one\r\ntwo",
    "end\n",
    "\\",
    '\\"',
    "\\N",
    "NULL",
    "null",
    "#hash",
    "﻿mark",
    ',"full_json":',
    "Quorvanix 100%",
    "long " * 3000,
]

_random_choice = random.Random(7).choice


def _random_timestamp(start, hours):
    return start + timedelta(
        hours=_random_choice(range(hours)), minutes=_random_choice([0, 30])
    )


def _make_wide_row(key):
    row = model.flatten(
        {
            "id": "any",
            "profile": _random_choice(DOCUMENTS),
            "label": _random_choice(LABELS),
        }
    )
    if row.pop("status") != "usable":
        row = {name: _random_choice(CELL_VALUES) for name in TEXT_COLUMNS} | {
            "full_json": _random_choice(DOCUMENTS)
        }
    an_hour_ago = datetime(2025, 2, 28, 23)
    timestamps = [
        None,
        an_hour_ago,
        an_hour_ago.replace(microsecond=1),
        datetime(2025, 3, 9, 2, 30, 5, 999999),
    ]
    return row | {
        "original_id": key,
        "created_at": _random_choice(timestamps),
        "last_updated": _random_choice(timestamps),
    }


def _make_change(seq):
    changed_at = _random_timestamp(datetime(2025, 3, 7, 22), 32)
    return {
        "seq": seq,
        "op": _random_choice(
            ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete"]
        ),
        "id": _random_choice(KEYS + [HOT_KEY] * 15 + [f"d{i}" for i in range(30)]),
        "old_id": _random_choice(KEYS + [None] * 10 + ["w0", "w1"]),
        "profile": _random_choice(DOCUMENTS),
        "label": _random_choice(LABELS),
        "changed_at": changed_at,
        "logged_at": _random_choice(
            [
                None,
                changed_at - timedelta(microseconds=1),
                _random_timestamp(changed_at, 72),
            ]
        ),
    }


PROFILES = (
    [
        {"id": f"d{i}", "profile": profile, "label": _random_choice(LABELS)}
        for i, profile in enumerate(DOCUMENTS)
    ]
    + [{"id": None, "profile": profile, "label": None} for profile in DOCUMENTS]
    + [
        {
            "id": _random_choice(KEYS[:10] + [HOT_KEY]),
            "profile": _random_choice(DOCUMENTS),
            "label": _random_choice(LABELS),
        }
        for _ in range(40)
    ]
    * 2
    + [
        {"id": "tie", "profile": DOCUMENTS[0], "label": label}
        for label in (None, "b", "a")
    ]
)

WIDE_ROWS = (
    [
        _make_wide_row(key)
        for key in [
            None,
            None,
            *KEYS[:8],
            "gone",
            "d16",
            "d26",
            *(f"w{i}" for i in range(40)),
        ]
    ]
    + [
        {name: model.flatten(row)[name] for name in TEXT_COLUMNS}
        for row in PROFILES[:5] + PROFILES[19:25]
    ]
    + [{name: cell for name in TEXT_COLUMNS} for cell in [None, *CELL_VALUES[3:]]]
)

CHANGES = [_make_change(seq) for seq in [-3, *range(0, 800, 5), 2**62, 2**62 + 1]]
CHANGES = random.Random(1).sample(
    CHANGES + CHANGES[::9], k=len(CHANGES) + len(CHANGES[::9])
)

_BACKUP_TIMESTAMPS = [
    "2025_02_27_02_00_00",
    "2025_02_14_02_00_00",
    "2025_01_29_23_59_59",
    "2025_01_30",
    "2024_02_30_00",
    "0/../'by hand",
    "1_backup_2020_01_011",
]
_BACKUP_NAMES = [
    *(f"profiles_flat_backup_{timestamp}" for timestamp in _BACKUP_TIMESTAMPS),
    "PROFILES_FLAT_BACKUP_2020_01_01",
    "profiles_flat",
]

_ELEMENTS = [
    profile for profile in DOCUMENTS if model.parse_json(profile) is not model.MISSING
]
_KEYED_ELEMENTS = [
    json.dumps({"_id": {"$oid": _random_choice(["k", "", 5, None, "d1"])}, **value})
    for value in _PROFILE_OBJECTS
]
_DUMPS = [
    None,
    "",
    " ",
    "[]",
    "null",
    '"text"',
    "[1,]",
    '[{"id": "x"}',
    '[{"id": "x"}] junk',
    "﻿[]",
    _KEYED_ELEMENTS[0],
    f"[{','.join(_ELEMENTS)}]",
    *(
        f"[{', '.join(_random_choice(_KEYED_ELEMENTS) for _ in range(6))}]\n"
        for _ in range(8)
    ),
]

_CSV_FILES = [
    None,
    "",
    "\n",
    "label",
    "label\n\n",
    "original_id,label\n\n",
    "label,label\n",
    "label,\n",
    "Label\n",
    "age\n1\n",
    '"original_id",full_name\r\nk,""\r\n,\r\n," a,""b""\r\nc "',
    "original_id,full_name\nk,",
    "﻿label\nx\n",
    'original_id\nk\n"k"\n',
    'original_id\n""\n""\n',
    "original_id\noriginal_id\nK\nk\nk \n",
    "label\na,b\n",
    'label\n"open\n',
    'label\n"a"b\n',
    'label\na"b"\n',
    'label\n "a"\n',
    "label\na\rb\n",
    "label\na\r",
    '"label\n',
    'full_json\n"{""a"": 1} x"\n',
    'full_json\n""\n',
    'full_json,created_at\nnull,soon\n"{""a"": ""é\\n""}",\n',
    'about_me\n"' + 'x""' * 20000 + '"\n',
]

_FILE_NAMES = [
    "",
    "_hidden",
    ".dot",
    "a/b",
    "../up",
    "a b",
    "a:b",
    "A.json",
    "a.json",
    "é*",
    "x=1",
    "n" * 400,
    "z.gz",
]


def _make_file_name(index):
    return _FILE_NAMES[-index] if 0 < index <= len(_FILE_NAMES) else f"file_{index}.txt"


_JOB_TIMES = [None, datetime(2025, 2, 1), datetime(2025, 2, 2)]
_MESSAGES = [
    None,
    "Vectorization job queued for profile: k",
    "vectorization job queued for profile: k",
    "Timed out",
]

TABLES = {
    "profiles": PROFILES,
    "profiles_flat": WIDE_ROWS,
    "profile_changes": CHANGES,
    "profile_edits": [
        {
            "edit_id": 7 * i % 31,
            "original_id": _random_choice(KEYS),
            "full_name": _random_choice(CELL_VALUES),
            "full_json": _random_choice(DOCUMENTS),
        }
        for i in range(30)
    ],
    "profile_dumps": [
        {
            "file_name": _make_file_name(i),
            "label": _random_choice(LABELS),
            "landed_at": _random_choice(_JOB_TIMES),
            "content": content,
        }
        for i, content in enumerate(reversed(_DUMPS))
    ],
    "csv_files": [
        {"file_name": _make_file_name(i), "content": content}
        for i, content in enumerate(reversed(_CSV_FILES))
    ],
    "profile_backups": [
        {"backup_name": _BACKUP_NAMES[0], **row}
        for row in WIDE_ROWS[:30] + WIDE_ROWS[25:35]
    ]
    + [
        {
            "backup_name": _random_choice([*_BACKUP_NAMES, "unlisted"]),
            **_make_wide_row(_random_choice(KEYS)),
        }
        for _ in range(80)
    ],
    "backup_catalog": [
        {"table_name": name, "description": _random_choice(CELL_VALUES[:4])}
        for name in _BACKUP_NAMES
    ]
    + [{"table_name": "profiles_flat_backup_2024_01_01_no_rows"}],
    "vector_jobs": [
        {
            "job_id": f"job {i}",
            "profile_id": _random_choice(KEYS),
            "status": _random_choice(
                ["pending", "pending", "PENDING", "completed", None]
            ),
            "created_at": _random_choice(_JOB_TIMES),
        }
        for i in range(80)
    ],
    "vector_logs": [
        {
            "job_id": _random_choice([None, *(f"job {i}" for i in range(50, 90))]),
            "message": _random_choice(_MESSAGES),
        }
        for _ in range(120)
    ],
    "search_requests": [
        {"request_id": i, "kind": kind, "query_text": query}
        for i, (kind, query) in enumerate(
            (kind, query)
            for kind in (
                "fulltext",
                "skills_text",
                "company",
                "skills",
                "location",
                "Company",
                None,
            )
            for query in (
                None,
                "",
                "the of",
                "ENGINEERING engineers software",
                "javascript",
                "通訳",
                "na\\u006de",
                "a",
                "%",
                "_",
                "%_%",
                "%\\%%",
                "%\\_kit%",
                "%\\\\",
                "%vale\\",
                "%\\\\\\",
                "%\\q\\uor%",
                "%ZÉPH%",
                "one_two",
                "one%two",
                "%.%",
                "%a,_b%",
                "%java%script%",
            )
        )
    ],
    "stop_words": [{"word": word} for word in sorted(STOP_WORDS)],
}

# Valid documents that exceed the default limits of Spark's JSON parser, keyed by ID.
LARGE_DOCUMENTS = {
    "long string": f'{{"id": "long string", "summary": "{"x" * 21_000_000}"}}',
    "long name": f'{{"a\\"": ":", "{"n" * 50_001}": 1, "{"m" * 60_000}" : 2, "id": "long name"}}',
    "long number": f'{{"id": "long number", "summary": {"9" * 1001}}}',
    "deep": f'{{"id": "x", "id": "deep", "nest": {"[" * 1999}{"]" * 1999}}}',
}
