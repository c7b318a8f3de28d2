"""Tests for tokenization, stemming, search vectors and individual searches. All texts and addresses are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dossier.functions import stemmer
from dossier.functions.stemmer import stem
from dossier.functions.text import has_lexeme, lexeme_positions
from dossier.functions.words import (
    lexeme_prefix,
    decode_escapes,
    grammar_lexemes,
    plain_lexemes,
)
from dossier.operators import patterns, search
from dossier.operators.index import build_posting_lists
from dossier.operators.search import FullTextQuery
from dossier.queries import search as queries
from dossier.session import overridden
from dossier.sources.inputs import load_dataset_stop_words
from tests import awkward, model
from tests.awkward import STOP_WORDS
from tests.support import (
    assert_fresh_vectors,
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    make_input_df,
    load_table,
)

# Pairs of a word and its expected stem under the published algorithm.
STEMS = """
    consign consign   consigned consign   consignment consign   consistency consist   consistently consist
    consolation consol   consolatory consolatori   consolidated consolid   consolingly consol
    conspicuously conspicu   conspiracy conspiraci   conspirators conspir   constables constabl
    constancy constanc   knackeries knackeri   knaves knave   kneeling kneel   knightly knight   knitting knit
    knives knive   ties tie   cries cri   gas gas   gaps gap   kiwis kiwi   hoping hope   hopping hop
    luxuriated luxuri   cry cri   by by   say say   agreed agre   feed feed   generously generous
    communication communic   skies sky   dying die   news news   innings inning   proceeds proceed
    engineering engin   trainees traine   sayings say   yearly year   abilities abil   controlling control
""".split()


@pytest.mark.parametrize(("word", "expected"), list(zip(STEMS[::2], STEMS[1::2])))
def test_stem(word, expected):
    assert stem(word) == expected


_SUFFIXES = [
    *stemmer.STEP_2,
    *stemmer.STEP_3,
    *stemmer.STEP_4,
    *"s es ies ied ed eed ing ingly ly y e bility".split(),
]


@settings(max_examples=3000, database=None, deadline=None)
@given(
    st.text("abeilorstyz", max_size=6),
    st.lists(st.sampled_from([*_SUFFIXES, *stemmer.IRREGULAR_STEMS]), max_size=3),
)
def test_word_starts_with_lexeme_prefix_of_its_stem(root, suffixes):
    word = root + "".join(suffixes)
    assert word.startswith(lexeme_prefix(stem(word)))


@settings(database=None, deadline=None)
@given(st.text())
def test_plain_tokens_are_alphanumeric_sequences(text):
    actual = set(plain_lexemes(decode_escapes(text), STOP_WORDS)) - {None}
    assert sorted(actual) == model.lexemes(text, STOP_WORDS)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ansa.Brill@Mail.example", ["ansa.brill@mail.example"]),
        (
            "https://net.example/in/ansa-1",
            ["net.example/in/ansa-1", "net.example", "/in/ansa-1"],
        ),
        ("see net.example.", ["see", "net.example"]),
        (
            "state-of-the-art engines",
            ["state-of-the-art", "state", None, None, "art", "engin"],
        ),
        ("release 8.3.0, -1.5e3", ["releas", "8.3.0", "-1.5e3"]),
        ("/usr/share/notes R&amp;D", ["/usr/share/notes", "r", "d"]),
    ],
)
def test_full_grammar_tokens(text, expected):
    assert grammar_lexemes(text, STOP_WORDS) == expected


def documents(spark, *texts):
    rows = [{"original_id": str(i), "full_json": text} for i, text in enumerate(texts)]
    return make_input_df(spark, "profiles_flat", rows)


def collect_sorted_ids(df):
    return sorted(int(row.original_id) for row in df.collect())


def test_vectors_and_index_are_independent_of_batch_size(spark):
    texts = [
        *awkward.DOCUMENTS,
        *awkward.CELL_VALUES,
        "lone \\ud83d surrogate",
        "ΟΔΟΣ \\\\u0041",
    ]
    df = documents(spark, *texts)
    expected = sorted(
        (lexeme, str(i))
        for i, text in enumerate(texts)
        for lexeme in model.lexemes(text, STOP_WORDS)
    )
    for batch_size in (1, 7):
        with overridden(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert_fresh_vectors(search.with_search_vectors(df, STOP_WORDS), STOP_WORDS)
            posting_lists = build_posting_lists(df, STOP_WORDS).collect()
        assert max(len(entry.original_ids) for entry in posting_lists) <= batch_size
        assert (
            sorted(
                (entry.lexeme, key)
                for entry in posting_lists
                for key in entry.original_ids
            )
            == expected
        )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (FullTextQuery("engineer"), [0, 1]),
        (FullTextQuery("the ENGINES of die"), [0]),
        (FullTextQuery("kelvin"), [3]),
        (FullTextQuery("οδος"), [4]),
        (FullTextQuery("the of"), []),
        (FullTextQuery(any_of="reengineer kelvin the"), [2, 3]),
        (FullTextQuery("engineer", none_of="died"), [1]),
        (FullTextQuery(none_of="engineer"), [2, 3, 4, 5]),
    ],
)
def test_search_results_match_across_raw_rows_stored_vectors_and_index(
    spark, query, expected
):
    df = documents(
        spark,
        "Engineers dying",
        "\\u0065ngineering",
        "reengineer",
        "\u212aelvin",
        "ΟΔΟΣ.Α",
        None,
    )
    assert (
        collect_sorted_ids(search.search_documents(df, query, STOP_WORDS)) == expected
    )
    assert (
        collect_sorted_ids(
            search.search_documents(
                search.with_search_vectors(df, STOP_WORDS), query, STOP_WORDS
            )
        )
        == expected
    )
    if query.all_of or query.any_of:
        assert (
            collect_sorted_ids(
                search.search_index(
                    build_posting_lists(df, STOP_WORDS), query, STOP_WORDS
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    ("phrase", "expected"),
    [("software engineer", [0, 3]), ("head of software", [1]), ("of the", [])],
)
def test_phrase_search_requires_consecutive_tokens(spark, phrase, expected):
    texts = [
        "Software ENGINEERS",
        "engineer, head in software",
        "software test engineer",
        "software <b>engineering",
    ]
    assert (
        collect_sorted_ids(
            search.search_phrase(documents(spark, *texts, None), phrase, STOP_WORDS)
        )
        == expected
    )


def test_stop_words_count_toward_positions(spark):
    vectors_df = documents(spark, "The cats sat at a cat-flap", None).select(
        lexeme_positions("full_json", STOP_WORDS)
    )
    assert [dict(vector) for vector, in vectors_df.collect()] == [
        {"cat": [2, 7], "cat-flap": [6], "flap": [8], "sat": [3]},
        {},
    ]


def test_positions_and_phrases_match_whole_document_tokenization(spark, data_dir):
    stop_words = load_dataset_stop_words(spark, data_dir)
    expected_vectors = []
    expected_hits = []
    for row in load_table(data_dir, "profiles_flat"):
        tokens = grammar_lexemes(
            decode_escapes(model.strip_html_tags(row["full_json"])), stop_words
        )
        lexemes = sorted(set(tokens) - {None})
        positions = [
            [position for position, token in enumerate(tokens, 1) if token == lexeme]
            for lexeme in lexemes
        ]
        expected_vectors.append(
            {
                "original_id": row["original_id"],
                "lexemes": lexemes,
                "positions": positions,
            }
        )
        if ("softwar", "engin") in zip(tokens, tokens[1:]):
            expected_hits.append({name: row[name] for name in queries.HIT_COLUMNS})
    assert_same_rows(
        collect_dicts(queries.search_vectors_full_grammar(spark, data_dir)),
        expected_vectors,
    )
    assert_same_rows(
        collect_dicts(queries.search_phrase(spark, data_dir)), expected_hits
    )


@pytest.mark.parametrize("most_inlined", [100, 0], ids=["inlined", "joined"])
def test_wildcard_patterns_avoid_catastrophic_backtracking(
    spark, monkeypatch, most_inlined
):
    monkeypatch.setattr(patterns, "MAX_INLINED_PATTERNS", most_inlined)
    values = {
        "ends": "a" * 10_000 + "b",
        "starts": "b" + "a" * 10_000,
        "empty": "",
        "signs": "\\E.%😀",
    }
    df = make_input_df(
        spark,
        "profiles_flat",
        [{"original_id": key, "skills": value} for key, value in values.items()],
    )
    like_patterns = [
        "%a%a%a%a%b",
        "%a%a_%a%a%",
        "",
        "_____",
        "%%",
        "\\\\e\\.\\%_",
        "______%",
    ]
    requests = [
        {"request_id": i, "kind": "skills", "query_text": pattern}
        for i, pattern in enumerate(like_patterns)
    ]
    matches = patterns.match_patterns(
        df, make_input_df(spark, "search_requests", requests)
    ).collect()
    assert [
        sorted(key for request_id, key in matches if request_id == i)
        for i in range(len(like_patterns))
    ] == [
        ["ends"],
        ["ends", "starts"],
        ["empty"],
        ["signs"],
        sorted(values),
        ["signs"],
        ["ends", "starts"],
    ]


def test_has_lexeme_matches_tokenizer_without_python_udf(spark):
    fragments = [
        *' "\\\n_²é7',
        "the",
        "THE",
        "he",
        "\\n",
        "\\t",
        "\\u0074",
        "\\u0020",
        "\\u00",
        "\\ud835",
        "\\udc00",
    ]
    rng = random.Random(5)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3000)),
    ]
    df = make_input_df(spark, "profiles_flat", [{"full_json": text} for text in texts])
    df = df.select("full_json", has_lexeme("full_json", STOP_WORDS))
    assert dict(df.collect()) == {
        text: any(plain_lexemes(decode_escapes(text or ""), STOP_WORDS))
        for text in texts
    }
    assert "Python" not in get_executed_plan(df)
