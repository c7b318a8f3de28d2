from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from dossier.llm import queries
from dossier.llm.deobfuscation import Deobfuscator, readings
from dossier.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ["idiot", "moron", "worthless", "stupid", "blöder"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "M0R0N": "moron",
    "worthle$$": "worthless",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "stuuuupid": "stupid",
    "worthlesssss": "worthless",
    "i d i o t": "idiot",
    "b l ö d e r": "blöder",
    "m.o.r.o.n": "moron",
    "stu-pid": "stupid",
    "s t u p 1 d m 0 r o n": "stupid moron",
    "m0000r0nnn": "moron",
}


@pytest.fixture(scope="module")
def model(spark):
    insults = [
        f"{INSULTS[n % 5]} {INSULTS[n % 3 + 1]}" if n % 4 == 0 else ""
        for n in range(400)
    ]
    rows = [
        (n, f"{generate_text(n, 5 + n % 90)} {insult} in 2024, {generate_text(-n, 5)}")
        for n, insult in enumerate(insults)
    ]
    labels = [
        *((n, int(bool(insult))) for n, insult in enumerate(insults)),
        (0, 1),
        (900, 0),
        (901, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        make_corpus_df(spark, [*rows, *EDGE_CASE_ROWS[:-2]]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_restores_obfuscated_words(spark, model):
    docs = make_corpus_df(
        spark,
        [
            (n, f"kalo {obfuscated}, mira")
            for n, obfuscated in enumerate(OBFUSCATED_INSULTS)
        ],
    )
    expected = [
        (n, f"kalo {word}, mira") for n, word in enumerate(OBFUSCATED_INSULTS.values())
    ]
    assert collect_sorted_tuples(docs, "doc_id", model.restored("text")) == sort_rows(
        expected
    )


# These obfuscated variants are synthetic test data.
@pytest.mark.parametrize(
    "disguise, word",
    [
        ("iiddiioott", "idiot"),
        ("blööder", "blöder"),
        ("blöööder", "blöder"),
        ("i  d  i  o  t", "idiot"),
        ("b  l   ö d  e  r", "blöder"),
        ("m--o--r--o--n", "moron"),
    ],
)
def test_restores_words_with_repeated_ascii_and_non_ascii_characters(
    model, disguise, word
):
    restored = Deobfuscator(model.costs.value).restore(
        pa.array([f"東京 😀  kalo  {disguise}, worthless!", disguise])
    )
    assert restored.to_pylist() == [f"東京 😀  kalo  {word}, worthless!", word]


def test_plain_text_is_unchanged(model):
    texts = [
        "",
        "in 2024, kalo paid $5.50!",
        "mira!!! kalo*** | 東京 😀",
        "a",
        "b",
        "c",
    ]
    assert Deobfuscator(model.costs.value).restore(pa.array(texts)).to_pylist() == texts


def test_character_model_probabilities_sum_to_one(model):
    assert np.exp(-model.costs.value.reshape(-1, 32)).sum(axis=1) == pytest.approx(
        1, abs=1e-4
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["m", "ooo", "r", "0", "1", "$$", ".", "*", " "]),
        min_size=1,
        max_size=5,
        unique=True,
    )
)
def test_decoder_finds_minimum_cost_path(model, runs):
    def compute_path_cost(path):
        symbols = [0, 0, 0]
        for symbol in [*b"".join(candidate[1] for candidate in path), 0]:
            symbols += [symbol] if symbol or symbols[-1] else []
        ngrams = (tuple(symbols[i : i + 4]) for i in range(len(symbols) - 3))
        return sum(candidate[2] for candidate in path) + sum(
            float(costs[ngram]) for ngram in ngrams
        )

    costs = model.costs.value.reshape((32,) * 4)
    paths = list(product(*map(readings, runs)))
    decoded = Deobfuscator(model.costs.value).best_reading("".join(runs))
    matching_paths = [
        path for path in paths if "".join(candidate[0] for candidate in path) == decoded
    ]
    assert min(map(compute_path_cost, matching_paths)) == pytest.approx(
        min(map(compute_path_cost, paths))
    )


def test_drops_obfuscated_insults_and_keeps_edge_case_rows(spark, model):
    toxic_rows = [
        (n, f"{generate_text(n, 30)} {obfuscated}, kalo {obfuscated}")
        for n, obfuscated in enumerate(OBFUSCATED_INSULTS)
    ]
    docs = make_corpus_df(spark, [*toxic_rows, *EDGE_CASE_ROWS])
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    assert [0 <= score <= 1 for _, score in model.score(docs).collect()] == [True] * (
        len(toxic_rows) + len(EDGE_CASE_ROWS)
    )


def test_empty_tables(spark, either_way):
    untrained_model = fit_toxicity_model(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert untrained_model.score(make_corpus_df(spark, [])).collect() == []
    assert collect_sorted_tuples(
        untrained_model.score(make_corpus_df(spark, [(1, "1d10t")]))
    ) == [(1, 0.5)]


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.01
