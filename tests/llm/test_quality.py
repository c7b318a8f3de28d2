import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, avg, col, expr

from dossier.llm import queries
from dossier.llm.boosting import BoostingParams, fit_forest
from dossier.llm.labels import deduplicate_labels, collect_training_sample
from dossier.llm.quality import compute_document_statistics, fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    collect_sorted_tuples,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_document_statistics_match_known_values():
    statistics = compute_document_statistics(pa.array(["", "Go on.\nGo on.\n### 42"]))
    assert not any(values[0] for values in statistics.values())
    expected = {
        "words": 6,
        "words_per_line": 2,
        "word_length": 2.5,
        "symbols": 0.15,
        "digits": 0.1,
        "capitals": 0.1,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "repeated_words": 1 / 3,
        "commonest_word": 1 / 3,
        "repeated_triples": 0,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    feature_matrix = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((feature_matrix[:, 0] > 0.3) ^ (feature_matrix[:, 2] > -0.2)).astype(
        float
    )
    forest = fit_forest(feature_matrix[:2000], labels[:2000], BoostingParams(trees=30))
    predictions = forest.predict(feature_matrix[2000:])
    assert ((predictions > 0.5) == labels[2000:]).mean() > 0.97
    for row, expected in zip(feature_matrix[2000:2020], predictions):
        log_odds = forest.base
        for features, thresholds, leaves in zip(*forest[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(expected)


def test_single_class_and_constant_features():
    assert fit_forest(np.ones((50, 2)), np.ones(50)).predict(np.zeros((1, 2)))[0] > 0.9


def test_edge_case_rows_and_labels(spark):
    # The synthetic low-quality documents consist of a single repeated line.
    rows = [
        (n, generate_text(n, 80) if n % 2 else f"{generate_text(n, 3)} $$$\n" * 20)
        for n in range(80)
    ]
    labels = [
        *((n, n % 2) for n in range(60)),
        (1, 1),
        (1, 0),
        (900, 0),
        (901, None),
        (None, 1),
        (5555, 1),
    ]
    docs = make_corpus_df(spark, [*rows, *EDGE_CASE_ROWS])
    scores = collect_sorted_tuples(
        fit_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA)).score(docs)
    )
    assert len(scores) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all((dict(scores)[n] >= 0.7) == n % 2 for n in range(60, 80))


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, either_way):
    labels_df = deduplicate_labels(
        spark.createDataFrame([(n, n % 2) for n in range(500)], LABEL_SCHEMA), "quality"
    )
    corpus_dfs = (
        make_corpus_df(spark, [(n, "text") for n in range(500)], n_partitions)
        for n_partitions in (1, 5)
    )
    sample_a, sample_b = (
        collect_training_sample(df, labels_df, array(col("doc_id") * 1.0), 100)[0]
        for df in corpus_dfs
    )
    assert 70 < len(sample_a) <= 100 and (sample_a == sample_b).all()


def test_empty_tables(spark):
    model = fit_quality_model(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score(make_corpus_df(spark, [])).count() == 0
    assert collect_sorted_tuples(model.score(make_corpus_df(spark, [(1, "text")]))) == [
        (1, 0.5)
    ]


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    assert predictions_df.agg(avg(expr("int(quality = predicted)"))).first()[0] > 0.96
