"""End-to-end test of inserts, updates and deletes through a running streaming sync. All profiles are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count

import pytest

from dossier.operators.quality import label_status
from dossier.operators.search import FullTextQuery, search_documents
from dossier.sources.wide_table import read_wide
from dossier.streaming.feed import TriggerConfig
from dossier.streaming.sync import sync
from tests.awkward import STOP_WORDS
from tests.support import collect_by_key, write_parquet

DRAFTER_PROFILE = json.dumps(
    {
        "name": "Ansa Brill",
        "skills": ["Mapping", "Drafting"],
        "work_experience": [
            {
                "company": "Hollowick",
                "title": "Drafter",
                "start_date": "2022-01",
                "end_date": "present",
            },
            {
                "company": "Kinol Works",
                "title": "Trainee",
                "start_date": "2019-06",
                "end_date": "2021-12",
            },
        ],
    }
)
MIDWIFE_PROFILE = json.dumps(
    {"candidate": {"full_name": "Tovo Rask", "title": "Midwife"}}
)


@pytest.fixture
def commit(spark, tmp_path):
    """Start a sync and yield a function that writes changes to its feed and returns the table once they are applied."""
    feed_dir = tmp_path / "feed"
    target = str(tmp_path / "wide")
    counter = count()
    feed_dir.mkdir()

    def send_changes(*changes):
        rows = [
            change | {"seq": next(counter), "changed_at": datetime(2025, 3, 2)}
            for change in changes
        ]
        write_parquet(feed_dir / ".draft", "profile_changes", rows)
        (feed_dir / ".draft").rename(feed_dir / f"{next(counter)}.parquet")
        query.processAllAvailable()
        return read_wide(spark, target)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            sync,
            spark,
            str(feed_dir),
            target,
            STOP_WORDS,
            TriggerConfig(interval="200 milliseconds"),
        )
        while not spark.streams.active:
            assert not future.done(), future.exception()
        (query,) = spark.streams.active
        yield send_changes
        query.stop()
        future.result()


def test_sync_applies_inserts_updates_and_deletes(commit):
    def get_statuses(df):
        return {
            key: row["label_status"]
            for key, row in collect_by_key(label_status(df)).items()
        }

    df = commit(
        {
            "op": "INSERT",
            "id": "ansa",
            "profile": DRAFTER_PROFILE,
            "label": "Site crews",
        },
        {"op": "INSERT", "id": "tovo", "profile": MIDWIFE_PROFILE},
    )
    assert get_statuses(df) == {"ansa": "Has Label: Site crews", "tovo": "No Label"}
    (hit,) = search_documents(df, FullTextQuery("drafted maps"), STOP_WORDS).collect()
    assert (hit.current_company, hit.past_experience) == (
        "Hollowick",
        "Trainee at Kinol Works (2019-06 - 2021-12)",
    )

    df = commit(
        {"op": "UPDATE", "id": "tovo", "profile": MIDWIFE_PROFILE, "label": "Care"},
        {"op": "UPDATE", "id": "ansa"},
    )
    assert get_statuses(df) == {
        "ansa": "Has Label: Site crews",
        "tovo": "Has Label: Care",
    }

    assert get_statuses(commit({"op": "DELETE", "id": "ansa"})) == {
        "tovo": "Has Label: Care"
    }
