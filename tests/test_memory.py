"""Python memory usage must not grow with batch size. All documents and files here are synthetic."""

import json
import tracemalloc
from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from dossier.functions import text
from dossier.operators.catalog import BackupTables
from dossier.operators.index import build_posting_lists
from dossier.operators.search import with_search_vectors
from dossier.plans import backups
from dossier.queries.search import search_facets
from dossier.sources import landing
from dossier.sources.wide_table import read_wide
from tests import awkward, model
from tests.awkward import STOP_WORDS
from tests.support import assert_fresh_vectors, make_input_df, write_table

MEGABYTE = 1024 * 1024


def document(number):
    """Return a JSON document with about 8 KB of short words."""
    return json.dumps(
        {
            "name": f"Person {number}",
            "summary": "Software engineers mend the old engines. " * 200,
        }
    )


def make_wide_rows(documents, **columns):
    return [
        {"original_id": f"k{i:04}", "full_json": doc, **columns}
        for i, doc in enumerate(documents)
    ]


def measure_peak_bytes(results):
    """Return the peak bytes allocated by Python and NumPy while iterating over the results without retaining them."""
    tracemalloc.start()
    try:
        for _ in results:
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def little_memory(monkeypatch):
    """Fail any task that tokenizes more than 1 MB of text at once. The patch is serialized with the UDFs."""
    original_pieces = text._pieces

    def size_limited_pieces(texts, *args, **kwargs):
        if texts.nbytes > MEGABYTE:
            raise MemoryError(f"{texts.nbytes} bytes of text at once")
        return original_pieces(texts, *args, **kwargs)

    monkeypatch.setattr(text, "_pieces", size_limited_pieces)


@pytest.fixture
def documents():
    return [document(number) for number in range(400)]


def test_lexeme_udf_memory_does_not_grow_with_batch_size(spark):
    vectorize = text.make_lexeme_udf(STOP_WORDS, json_escapes=True).func
    small_peak, large_peak = (
        measure_peak_bytes(vectorize([pa.array(map(document, range(count)))]))
        for count in (200, 2000)
    )
    assert large_peak < 1.5 * small_peak


@pytest.mark.parametrize(
    "piece",
    [lambda i: f"{i:024}", lambda i: chr(0x4E00 + i) * 60],
    ids=["ids", "long runs"],
)
def test_unique_tokens_are_not_cached(spark, piece):
    vectorize = text.make_lexeme_udf(STOP_WORDS).func
    batches = [
        pa.array(map(piece, range(start, start + 500)))
        for start in range(0, 10_000, 500)
    ]
    assert measure_peak_bytes(vectorize(batches)) < 1.5 * measure_peak_bytes(
        vectorize(batches[:2])
    )


@pytest.mark.parametrize("slice_bytes", [1, 700])
def test_vectors_and_positions_are_independent_of_slice_size(
    spark, monkeypatch, slice_bytes
):
    df = make_input_df(
        spark,
        "profiles_flat",
        make_wide_rows(
            [None, "", *awkward.DOCUMENTS, document(0), *awkward.CELL_VALUES]
        ),
    )
    expected = df.select(text.lexeme_positions("full_json", STOP_WORDS)).collect()
    monkeypatch.setattr(text, "SLICE_BYTES", slice_bytes)
    assert_fresh_vectors(with_search_vectors(df, STOP_WORDS), STOP_WORDS)
    assert (
        df.select(text.lexeme_positions("full_json", STOP_WORDS)).collect() == expected
    )


def test_recovery_stores_all_vectors_within_memory_limit(
    spark, tmp_path, documents, little_memory
):
    backup_name = "profiles_flat_backup_2025_02_14_02_00_00"
    recovery_time = datetime(2025, 3, 1)
    backup_tables = BackupTables(
        make_input_df(spark, "backup_catalog", [{"table_name": backup_name}]),
        make_input_df(
            spark, "profile_backups", make_wide_rows(documents, backup_name=backup_name)
        ),
    )
    insert = {"op": "INSERT", "changed_at": recovery_time}
    changes = [
        insert | {"seq": i, "id": f"new{i}", "profile": doc}
        for i, doc in enumerate(documents)
    ]
    feed = write_table(tmp_path, "profile_changes", changes)
    target = str(tmp_path / "wide")
    assert backups.recover_to_time(
        spark, backup_tables, feed, recovery_time, target, STOP_WORDS
    ).count() == 2 * len(documents)
    assert_fresh_vectors(read_wide(spark, target), STOP_WORDS)


def test_index_builds_one_posting_list_per_lexeme_and_batch_within_memory_limit(
    spark, documents, little_memory
):
    rows, expected = make_wide_rows(documents), {}
    for row in rows:
        for lexeme in model.lexemes(row["full_json"], STOP_WORDS):
            expected.setdefault(lexeme, []).append(row["original_id"])
    posting_lists = build_posting_lists(
        make_input_df(spark, "profiles_flat", rows).coalesce(1), STOP_WORDS
    ).collect()
    assert [(entry.lexeme, entry.original_ids) for entry in posting_lists] == sorted(
        expected.items()
    )


@pytest.mark.parametrize("slice_bytes", [1, 700])
def test_index_is_independent_of_slice_size(spark, monkeypatch, slice_bytes):
    df = make_input_df(spark, "profiles_flat", awkward.WIDE_ROWS)
    expected = build_posting_lists(df, STOP_WORDS).collect()
    monkeypatch.setattr(text, "SLICE_BYTES", slice_bytes)
    assert build_posting_lists(df, STOP_WORDS).collect() == expected


def test_landing_files_are_written_without_copying_the_batch(tmp_path):
    contents = {f"part{i}.csv": bytes([i]) * MEGABYTE for i in range(8)} | {
        "empty.csv": b"",
        "null.csv": None,
    }
    batch = pa.record_batch(
        {"stored_as": list(contents), "content": list(contents.values())}
    )
    mock_df = Mock()
    landing._write_files(mock_df, LocalFileSystem(), str(tmp_path))
    write_batches, _ = mock_df.mapInArrow.call_args.args
    assert measure_peak_bytes(write_batches([batch])) < MEGABYTE
    written = {file.name: file.read_bytes() for file in tmp_path.iterdir()}
    assert written == {name: content or b"" for name, content in contents.items()}


def test_facets_count_all_hits_within_memory_limit(
    spark, tmp_path, documents, little_memory
):
    write_table(
        tmp_path,
        "profiles_flat",
        make_wide_rows([*documents, "software reengineering"], location="Port Yisei"),
    )
    write_table(tmp_path, "stop_words", [{"word": word} for word in STOP_WORDS])
    hit_count = len(documents)
    assert search_facets(spark, str(tmp_path)).collect() == [
        ("location", 1, "Port Yisei", hit_count, hit_count)
    ]
