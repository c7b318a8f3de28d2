from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from dossier.llm import language, queries
from dossier.llm.language import fit_language_model, count_ngrams
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus_df,
    generate_text,
    collect_sorted_tuples,
)

# Synthetic languages for testing.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "scht ür pf ack eng öl".split(),
    "cc": "жа ро ми ку ле ны".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(10)
    ]
    return fit_language_model(
        spark.createDataFrame(
            [*rows, (None, "aa"), ("qqq", None)], "text string, lang string"
        )
    )


def test_ngram_counts_match_naive_implementation():
    buckets, counts = count_ngrams(pa.array([" Abab, ÄB! ", " 12 ", " c "]))
    for row, normalized in enumerate([" abab äb ", "", " c "]):
        ngram_counts = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(
            counts[buckets.offsets[row] : buckets.offsets[row + 1]]
        ) == sorted(ngram_counts.values())


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 500, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + generate_text(2, 2000, SYLLABLES_BY_LANGUAGE["cc"]).upper()
    )
    assert collect_sorted_tuples(
        model.identify(make_corpus_df(spark, [(1, text)])), "lang_pred"
    ) == [("cc",)]


def test_edge_case_rows(spark, model):
    rows = model.identify(make_corpus_df(spark, EDGE_CASE_ROWS)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and model.languages == ["aa", "bb", "cc"]
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        900,
        901,
        902,
        903,
    }
    assert {
        row.lang_pred for row in rows if row.doc_id in (906, 907, None, -(2**63))
    } == {"aa"}
    assert all(0 <= row.score <= 1 for row in rows)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        spark.createDataFrame(
            [("same", "zz"), ("same", "yy")], "text string, lang string"
        )
    )
    assert collect_sorted_tuples(
        tied_model.identify(make_corpus_df(spark, [(1, "same")]))
    ) == [(1, "yy", 0.5)]


def test_empty_tables(spark, model):
    assert model.identify(make_corpus_df(spark, [])).count() == 0
    untrained_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert collect_sorted_tuples(
        untrained_model.identify(make_corpus_df(spark, [(1, "word")]))
    ) == [(1, "und", 0.0)]


def test_rejects_too_many_languages(spark):
    docs = spark.range(language.MAX_LANGUAGES + 1).select(
        lit("a").alias("text"), F.hex("id").alias("lang")
    )
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(docs)


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        queries.read_corpus_table(spark, sample_dir), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.98
    )
