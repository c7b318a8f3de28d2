"""Test that exports round-trip losslessly and imports match the reference parser."""

import csv
import gzip
import json
import pickle
import random
from pathlib import Path

import pytest
from pyarrow.fs import S3FileSystem

from dossier.plans import exchange
from dossier.queries import files
from dossier.schema import TEXT_COLUMNS, WIDE_COLUMNS
from dossier.session import overridden
from dossier.sources import large_files
from dossier.sources.csv_files import read_csv
from dossier.sources.folders import get_arrow_filesystem
from dossier.sources.landing import LandingZone
from dossier.streaming.sync import watch_dumps
from tests import awkward, model
from tests.awkward import STOP_WORDS
from tests.support import (
    assert_fresh_vectors,
    assert_same_rows,
    collect_by_key,
    normalize_json_column,
    collect_dicts,
    make_input_df,
    load_table,
    only,
    write_parquet,
    write_table,
)


def expected_json_value(text):
    """Return the expected export value: the parsed JSON, or the raw text if parsing fails."""
    value = model.parse_json(text)
    return text if value is model.MISSING else value


def list_exported_files(export_dir):
    return Path(export_dir.removeprefix("file:")).glob("part-*")


# Fragments that often break file formats, combined below into random strings for fuzzing.
EDGE_CASE_FRAGMENTS = [
    *"a1 ,\"'\\\r\n\t\0#{}[]:\x1a\x7f\x85\u2028\ufeff\uffff🙂",
    '""',
    "\r\n",
    "null",
    "\\N",
    "\\u0041",
]


@pytest.fixture(scope="module")
def fuzzed_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("fuzzed")
    rng = random.Random(11)

    def random_text(fragments=EDGE_CASE_FRAGMENTS, max_fragments=5):
        return "".join(rng.choices(fragments, k=rng.randrange(max_fragments + 1)))

    def generate_files(prefix, fragments):
        contents = (
            prefix + random_text(fragments, max_fragments=9) for _ in range(400)
        )
        return [
            {"file_name": f"f{index}", "content": content}
            for index, content in enumerate(contents)
        ]

    rows = [
        {
            name: rng.choice([None, random_text(), random_text()])
            for name in TEXT_COLUMNS
        }
        for _ in range(4000)
    ]
    write_table(folder, "profiles_flat", rows)
    write_table(folder, "stop_words", [])
    write_table(
        folder,
        "csv_files",
        generate_files(
            "original_id,label\n", [*'ab,,""\n\r\0é', '"",', "\r\n", "x,y\n"]
        ),
    )
    write_table(
        folder,
        "profile_dumps",
        generate_files("[", [*"],,[ 1", '{"id":"k"}', '{"id":7}]', '"s",', "null]"]),
    )
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty", "fuzzed"])
def data_dir(request, data_dirs, fuzzed_dir):
    return fuzzed_dir if request.param == "fuzzed" else data_dirs[request.param]


def test_csv_export_round_trip(spark, data_dir):
    assert_same_rows(
        collect_dicts(files.export_csv(spark, data_dir)),
        load_table(data_dir, "profiles_flat"),
    )


def test_json_export_round_trip(spark, data_dir):
    rows = load_table(data_dir, "profiles_flat")
    values = [expected_json_value(row["full_json"]) for row in rows]
    expected = [
        row
        | {
            "full_json": None if value is None else json.dumps(value),
            "record_count": len(rows),
        }
        for row, value in zip(rows, values)
    ]
    assert_same_rows(
        normalize_json_column(
            collect_dicts(files.export_json(spark, data_dir)), "full_json"
        ),
        normalize_json_column(expected, "full_json"),
    )


def test_json_export_is_readable_by_stdlib(spark, given, tmp_path):
    export_dir, count = exchange.export_json(
        spark, given["profiles_flat"], str(tmp_path)
    )
    records = [
        json.loads(line)
        for path in list_exported_files(export_dir)
        for line in gzip.open(path)
    ]
    assert len(records) == count == len(awkward.WIDE_ROWS)
    for exported, row in zip(records, awkward.WIDE_ROWS):
        assert set(exported) == set(WIDE_COLUMNS)
        assert exported["full_json"] == expected_json_value(row["full_json"])
        assert exported["created_at"] == (
            row.get("created_at")
            and row["created_at"].isoformat(timespec="microseconds")
        )


def test_csv_export_is_readable_by_stdlib_and_replaced_on_rerun(spark, given, tmp_path):
    destination = str(tmp_path / "export")
    (path,) = list_exported_files(
        exchange.export_csv(spark, given["profiles_flat"], destination)
    )
    with open(path, newline="", encoding="utf-8") as file:
        assert len(list(csv.DictReader(file, strict=True))) == len(awkward.WIDE_ROWS)
    for record in model.parse_csv_rows(path.read_bytes().decode())[1:]:
        assert dict(zip(TEXT_COLUMNS, record)) in only(awkward.WIDE_ROWS, *TEXT_COLUMNS)

    single_row_path = write_parquet(
        tmp_path / "smaller.parquet", "profiles_flat", [{"original_id": "only"}]
    )
    exchange.export_csv(spark, single_row_path, destination)
    latest_df = read_csv(spark, exchange.get_latest_export_path(spark, destination))
    assert [row.original_id for row in latest_df.collect()] == ["only"]


def test_csv_import_takes_each_file_whole_or_refuses_it(spark, data_dir):
    expected = []
    for file in load_table(data_dir, "csv_files"):
        records = model.parse_csv_records(file["content"])
        if records is None:
            expected.append(file | {"position": 0, "status": "refused"})
        for position, record in enumerate(records or [], 1):
            expected.append(
                file | record | {"position": position, "status": "imported"}
            )
    result_df = files.import_csv(spark, data_dir)
    assert result_df.columns == ["file_name", "position", "status", *TEXT_COLUMNS]
    assert_same_rows(collect_dicts(result_df), only(expected, *result_df.columns))


def test_accepted_csv_records_are_upserted_into_the_wide_table(spark, data_dir):
    sorted_files = sorted(
        load_table(data_dir, "csv_files"), key=lambda file: file["file_name"]
    )
    records = [
        record
        for file in sorted_files
        for record in model.parse_csv_records(file["content"]) or []
    ]
    latest_by_key = {
        record["original_id"]: record
        for record in records
        if record.get("original_id") is not None
    }
    unchanged_rows = [
        row
        for row in load_table(data_dir, "profiles_flat")
        if row["original_id"] not in latest_by_key
    ]
    assert_same_rows(
        collect_dicts(files.import_csv_merge(spark, data_dir)),
        only([*unchanged_rows, *latest_by_key.values()], *TEXT_COLUMNS),
    )


def test_csv_import_records_rejection_reasons_and_skips_processed_files(
    spark, tmp_path
):
    # Synthetic files; all but the first are intentionally invalid.
    contents = {
        "sound": 'original_id,full_json\nk,"{""name"": ""Running""}"\n',
        "empty_file": "",
        "unknown_column": "age\n1\n",
        "repeated_column": "label,label\n",
        "broken_quoting": 'label\n"open\n',
        "wrong_field_count": "label\na,b\n",
        "malformed_json": "full_json\n{\n",
        "repeated_key": "original_id\nk\nk\n",
    }
    landing = str(tmp_path / "landing")
    destination = str(tmp_path / "imported")
    input_files = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    LandingZone(spark, landing).deliver(make_input_df(spark, "csv_files", input_files))
    exchange.import_csv(spark, landing, destination, STOP_WORDS)
    (tmp_path / "landing/files/by hand.csv").write_text("original_id\nlater\n")
    store = exchange.import_csv(spark, landing, destination, STOP_WORDS)

    imported_df = store.read(exchange.IMPORTED_ROWS)
    assert sorted(
        (row.file_name, row.original_id) for row in imported_df.collect()
    ) == [
        ("by hand.csv", "later"),
        ("sound", "k"),
    ]
    assert_fresh_vectors(imported_df, STOP_WORDS)
    rejections = sorted(
        (row.file_name, row.reason)
        for row in store.read(exchange.REFUSED_FILES).collect()
    )
    assert rejections == sorted((name, name) for name in contents if name != "sound")


def test_dump_files_become_screened_source_rows(spark, data_dir):
    expected = []
    for file in load_table(data_dir, "profile_dumps"):
        elements = model.parse_dump_elements(file)
        if elements is None:
            expected.append(file | {"position": 0, "status": "bad_file"})
        expected += [
            file | element | {"profile": json.dumps(element["value"])}
            for element in elements or []
        ]
    result_df = files.ingest_dump_files(spark, data_dir)
    assert_same_rows(
        normalize_json_column(collect_dicts(result_df), "profile"),
        normalize_json_column(only(expected, *result_df.columns), "profile"),
    )


def test_watched_folder_keeps_the_newest_document_of_each_key(spark, data_dir):
    result_df = files.dump_ingest_stream(spark, data_dir)
    expected = only(
        model.get_latest_dump_elements(load_table(data_dir, "profile_dumps")),
        *result_df.columns,
    )
    assert_same_rows(
        normalize_json_column(collect_dicts(result_df), "full_json"),
        normalize_json_column(expected, "full_json"),
    )


def set_split_size(monkeypatch, block_bytes):
    """Lower the size thresholds so that any file larger than `block_bytes` is split."""
    monkeypatch.setattr(large_files, "MAX_WHOLE_BYTES", block_bytes)
    monkeypatch.setattr(large_files, "BLOCK_BYTES", block_bytes)


@pytest.mark.parametrize(
    ("folder", "block_bytes"), [("sample", 1500), ("awkward", 7), ("fuzzed", 2)]
)
@pytest.mark.parametrize(
    "check",
    [
        test_csv_import_takes_each_file_whole_or_refuses_it,
        test_dump_files_become_screened_source_rows,
        test_watched_folder_keeps_the_newest_document_of_each_key,
    ],
    ids=["csv", "dumps", "watched dumps"],
)
def test_file_splitting_does_not_change_results(
    spark, data_dirs, fuzzed_dir, monkeypatch, check, folder, block_bytes
):
    set_split_size(monkeypatch, block_bytes)
    with overridden(spark, {"spark.sql.sources.binaryFile.maxLength": block_bytes}):
        check(spark, fuzzed_dir if folder == "fuzzed" else data_dirs[folder])


def test_dump_is_split_at_element_boundaries_regardless_of_content(
    spark, tmp_path, monkeypatch
):
    set_split_size(monkeypatch, 1)
    elements = ["\\", '\\\\",', {"],[": ["{", 1]}, [[], ","], '"', "é🙂"]
    landing = LandingZone(spark, tmp_path)
    landing.deliver(
        make_input_df(
            spark, "csv_files", [{"file_name": "dump", "content": json.dumps(elements)}]
        )
    )
    splits = landing.files(layout=large_files.JSON_ELEMENTS).collect()
    assert {split.records_before: json.loads(split.content) for split in splits} == {
        index: [element] for index, element in enumerate(elements)
    }


def test_file_with_unterminated_record_is_rejected_as_unreadable(
    spark, tmp_path, monkeypatch
):
    set_split_size(monkeypatch, 10)
    monkeypatch.setattr(large_files, "MAX_PIECE_BYTES", 100)
    # The quote is intentionally left unclosed.
    malformed_file = {
        "file_name": "endless",
        "content": 'label\nsound\n"stray\n' + "more\n" * 50,
    }
    LandingZone(spark, tmp_path / "landing").deliver(
        make_input_df(spark, "csv_files", [malformed_file])
    )
    store = exchange.import_csv(
        spark, str(tmp_path / "landing"), str(tmp_path / "imported"), STOP_WORDS
    )
    assert [row.reason for row in store.read(exchange.REFUSED_FILES).collect()] == [
        "unreadable_file"
    ]
    assert store.read(exchange.IMPORTED_ROWS).isEmpty()


def test_oversized_valid_record_fails_job_instead_of_rejecting_file(
    spark, tmp_path, monkeypatch
):
    set_split_size(monkeypatch, 10)
    valid_file = {"file_name": "sound", "content": f'label\n"{"long " * 50}"\n'}
    LandingZone(spark, tmp_path / "landing").deliver(
        make_input_df(spark, "csv_files", [valid_file])
    )
    paths = str(tmp_path / "landing"), str(tmp_path / "imported")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="sound has a record too long"
    ):
        patch.setattr(large_files, "MAX_PIECE_BYTES", 100)
        exchange.import_csv(spark, *paths, STOP_WORDS)
    assert (
        exchange.import_csv(spark, *paths, STOP_WORDS)
        .read(exchange.IMPORTED_ROWS)
        .count()
        == 1
    )


def write_raw_files(landing_dir, contents):
    (landing_dir / "files").mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (landing_dir / "files" / name).write_text(content)
    return str(landing_dir)


def test_empty_and_underscore_prefixed_files_are_not_skipped(spark, tmp_path):
    contents = {
        "empty.json": "",
        "_x.json": '[{"id": "x"}]',
        "_a=b": '{"id": "y"}',
        ".partial": "[",
        "z._COPYING_": "",
    }
    landing = write_raw_files(tmp_path / "dumps", contents)
    for _ in range(2):
        store = exchange.ingest_dumps(spark, landing, str(tmp_path / "source"))
        assert sorted(
            row.file_name for row in store.read(exchange.PROFILES).collect()
        ) == ["_a=b", "_x.json"]
        assert [
            row.file_name for row in store.read(exchange.REFUSED_FILES).collect()
        ] == ["empty.json"]
    assert set(
        collect_by_key(watch_dumps(spark, landing, str(tmp_path / "wide"), STOP_WORDS))
    ) == {"x", "y"}
    write_raw_files(tmp_path / "dumps", {"_later.json": '{"id": "z"}'})
    assert set(
        collect_by_key(watch_dumps(spark, landing, str(tmp_path / "wide"), STOP_WORDS))
    ) == {"x", "y", "z"}

    landing = write_raw_files(
        tmp_path / "csv", {"empty.csv": "", "_x.csv": "original_id\nx\n"}
    )
    store = exchange.import_csv(spark, landing, str(tmp_path / "imported"), STOP_WORDS)
    assert set(collect_by_key(store.read(exchange.IMPORTED_ROWS))) == {"x"}
    assert [row.reason for row in store.read(exchange.REFUSED_FILES).collect()] == [
        "empty_file"
    ]


def test_dump_ingestion_preserves_raw_json_regardless_of_size(spark, tmp_path):
    elements = [
        '{"id": "a", "n": [1e400, 1.2345678901234567891e3, 1.50]}',
        *awkward.LARGE_DOCUMENTS.values(),
    ]
    elements.append(f'{{"_id": {{"$oid": {"7" * 40}}}}}')
    landing = write_raw_files(
        tmp_path / "dumps", {"dump.json": f" [ {' , '.join(elements)} ] "}
    )
    store = exchange.ingest_dumps(spark, landing, str(tmp_path / "source"))
    rows = sorted(
        store.read(exchange.PROFILES).select("position", "profile", "id").collect()
    )
    assert [row.profile == element for row, element in zip(rows, elements)] == [
        True
    ] * len(elements)
    assert rows[-1].id == "7" * 40


def test_arrow_filesystem_uses_session_s3a_config():
    # Dummy endpoints and credentials; no connection is made.
    settings = {
        "endpoint": "all.invalid",
        "bucket.lake.endpoint": "lake.invalid",
        "endpoint.region": "nowhere-1",
    }
    settings |= {"access.key": "name", "secret.key": "word"}
    file_system, path = get_arrow_filesystem(
        "s3a://lake/new%20files", {f"fs.s3a.{k}": v for k, v in settings.items()}
    )
    expected = S3FileSystem(
        access_key="name",
        secret_key="word",
        endpoint_override="lake.invalid",
        region="nowhere-1",
    )
    assert (
        pickle.loads(pickle.dumps(file_system)) == expected and path == "lake/new files"
    )
