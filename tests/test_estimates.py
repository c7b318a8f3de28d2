"""Tests for the error bounds of approximate statistics and the holdout accuracy of label suggestions."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, when

from dossier.operators import labels, statistics
from dossier.queries import changes, reports
from dossier.schema import TEXT_COLUMNS
from dossier.sources.inputs import read_table, table_location
from tests.support import (
    assert_same_rows,
    collect_dicts,
    load_table,
    write_parquet,
    write_table,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables whose cardinality far exceeds the sketch capacity and return their directory."""
    folder = tmp_path_factory.mktemp("crowded")
    rng = random.Random(5)
    start = datetime(2025, 3, 9)
    rows = [
        {
            "original_id": str(i),
            "location": f"town {int(rng.paretovariate(0.2))}",
            "label": (
                "just common" if i >= 59_400 else "just rare" if i < 299 else str(i)
            ),
        }
        for i in range(60_000)
    ]
    change_rows = [
        {
            "seq": seq,
            "changed_at": start,
            "logged_at": start + timedelta(seconds=rng.lognormvariate(1, 2)),
        }
        for seq in range(60_000)
    ]
    for part in range(2):
        write_parquet(
            f"{table_location(folder, 'profiles_flat')}/{part}.parquet",
            "profiles_flat",
            rows[part::2],
        )
    write_table(folder, "profile_changes", change_rows + [change_rows[0]] * 30_000)
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def any_dir(request, data_dirs, crowded_dir):
    return data_dirs.get(request.param, crowded_dir)


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    rows = load_table(any_dir, "profiles_flat")
    profiles = reports.column_profile_approx(spark, any_dir).collect()
    assert sorted(profile.column_name for profile in profiles) == sorted(TEXT_COLUMNS)
    for profile in profiles:
        values = [row[profile.column_name] for row in rows]
        distinct_count = len(set(values) - {None})
        assert (profile.row_count, profile.null_count) == (
            len(rows),
            values.count(None),
        )
        assert abs(profile.approx_distinct - distinct_count) <= 0.05 * distinct_count


def test_reports_frequent_values_and_excludes_rare_values(spark, any_dir):
    rows = load_table(any_dir, "profiles_flat")
    reported = reports.common_values_approx(spark, any_dir).collect()
    counts = Counter(
        (name, row[name])
        for row in rows
        for name in statistics.CATEGORY_COLUMNS
        if row[name] is not None
    )
    estimates = {(row.column_name, row.value): row.approx_frequency for row in reported}
    assert len(estimates) == len(reported) and {row.row_count for row in reported} <= {
        len(rows)
    }
    assert {
        value for value, count in counts.items() if count >= len(rows) / 100
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert abs(estimate - counts[value]) <= len(rows) / 200 <= counts[value]


def test_lag_quantiles_are_within_rank_error_bound(spark, any_dir):
    lags_by_date = defaultdict(list)
    for change in {
        change["seq"]: change for change in load_table(any_dir, "profile_changes")
    }.values():
        if change["logged_at"]:
            lags_by_date[change["changed_at"].date()].append(
                (change["logged_at"] - change["changed_at"]).total_seconds()
            )
    reported = changes.feed_lag_quantiles(spark, any_dir).collect()
    assert sorted(row.change_date for row in reported) == sorted(lags_by_date)
    for row in reported:
        lags = sorted(lags_by_date[row.change_date])
        assert (row.changes, row.max_lag) == (len(lags), lags[-1])
        for name, quantile in statistics.LAG_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags)) + 1, len(lags))
            assert lags[min_rank - 1] <= row[name] <= lags[max_rank - 1]


def get_most_common_label(rows):
    return min(
        Counter(row["label"] for row in rows).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )[0]


def compute_accuracies(spark, data_dir):
    """Return the holdout accuracy of the suggestions and of a baseline using each job title's most common label."""
    labelled = [
        row
        for row in load_table(data_dir, "profiles_flat")
        if row["label"] and row["original_id"] is not None
    ]
    suggestions = {
        row.original_id: row.suggested_label
        for row in reports.label_suggest(spark, data_dir).collect()
    }
    holdout_rows = [row for row in labelled if row["original_id"] in suggestions]
    train_rows = [row for row in labelled if row["original_id"] not in suggestions]

    def predict_by_title(row):
        title = row["current_title_from_workexp"]
        matches = [
            other
            for other in train_rows
            if title is not None and other["current_title_from_workexp"] == title
        ]
        return get_most_common_label(matches or train_rows)

    accuracy = mean(
        suggestions[row["original_id"]] == row["label"] for row in holdout_rows
    )
    return accuracy, mean(predict_by_title(row) == row["label"] for row in holdout_rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggestions_outperform_job_title_baseline(spark, scale):
    accuracy, baseline_accuracy = compute_accuracies(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    )
    assert accuracy > max(baseline_accuracy, 0.5)


def test_suggestions_meet_baseline_when_only_job_title_is_predictive(
    spark, data_dirs, tmp_path
):
    rng = random.Random(8)
    rows = load_table(data_dirs["sample"], "profiles_flat")
    label_by_key = defaultdict(lambda: rng.choice("abcdef"))
    for row in rows:
        row["label"] = label_by_key[
            (
                row["current_title_from_workexp"]
                if rng.random() < 0.8
                else row["original_id"]
            )
        ]
    write_table(tmp_path, "profiles_flat", rows)
    accuracy, baseline_accuracy = compute_accuracies(spark, str(tmp_path))
    assert accuracy >= baseline_accuracy


def test_unlabelled_and_holdout_rows_get_label_from_training_set(spark, data_dir):
    keyed_rows = [
        row
        for row in load_table(data_dir, "profiles_flat")
        if row["original_id"] is not None
    ]
    train_rows = [
        row
        for row in keyed_rows
        if row["label"] and not row["original_id"].endswith(("0", "1", "2"))
    ]
    suggestions = reports.label_suggest(spark, data_dir).collect()
    expected = [
        (row["original_id"], bool(row["label"]))
        for row in keyed_rows
        if row not in train_rows
    ]
    assert sorted((row.original_id, row.held_out) for row in suggestions) == sorted(
        expected
    )
    assert {row.suggested_label for row in suggestions} <= {
        row["label"] for row in train_rows
    }
    assert all(0 <= row.confidence <= 1 for row in suggestions)


def test_suggestions_are_independent_of_holdout_labels_and_query_plan(
    spark, data_dirs, request
):
    df = read_table(spark, data_dirs["sample"], "profiles_flat")
    expected = collect_dicts(labels.suggest_with_holdout(df))
    is_held_out = col("original_id").rlike("[012]\\z") & (col("label") != "")
    masked_df = df.withColumn(
        "label", when(is_held_out, "masked").otherwise(col("label"))
    ).repartition(5)
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(collect_dicts(labels.suggest_with_holdout(masked_df)), expected)


def test_suggestions_are_null_without_training_rows(spark, data_dirs):
    unlabelled_df = read_table(spark, data_dirs["awkward"], "profiles_flat").withColumn(
        "label", lit("")
    )
    suggestions = labels.suggest_with_holdout(unlabelled_df).collect()
    assert {(row.suggested_label, row.confidence) for row in suggestions} == {
        (None, None)
    }
