import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from dossier.llm import queries
from dossier.llm.arrays import to_ragged_bytes, to_ragged_items
from dossier.llm.bpe import encode_documents, encode_texts, load_codec
from dossier.llm.hash_table import EMPTY_SLOT
from dossier.llm.lexicon import compile_lexicon, open_lexicon
from dossier.llm.vocabulary import parse_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    *"'' \n\t\r\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}aZé東1½.!😀\0",
    "  ",
]
TEXT_FRAGMENTS += "s t re ve m ll d S the <|endoftext|> <| endoftext |>".split()
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXTS = st.lists(st.one_of(EDGE_CASE_TEXTS, st.text(), st.text("ant", min_size=20)))


@pytest.fixture(scope="module")
def vocabulary():
    return parse_vocabulary(Path(queries.tokenizer_file()).read_text())


@pytest.fixture(scope="module")
def lexicon_of(tmp_path_factory):
    def build_lexicon(entries):
        path = tmp_path_factory.mktemp("lexicon") / "words"
        path.write_bytes(compile_lexicon(entries))
        return open_lexicon(path)

    return build_lexicon


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_token_ids_match_tokenizers_library(tokenizer, vocabulary, lexicon_of, texts):
    lexicon_words = vocabulary.split(to_ragged_bytes(pa.array(texts[::2], pa.string())))
    entries = zip(
        lexicon_words.to_binary().to_pylist(),
        vocabulary.merge(lexicon_words).to_lists().to_pylist(),
    )
    chunks = list(
        encode_texts(
            pa.array(texts, pa.string()), vocabulary, lexicon_of(dict(entries))
        )
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids for chunk in chunks for ids in chunk.to_lists().to_pylist()] == expected
    assert [
        text for chunk in chunks for text in vocabulary.spell(chunk).to_pylist()
    ] == texts


def test_pre_tokenization_matches_tokenizers_library_across_unicode(
    tokenizer, vocabulary
):
    text = "".join(
        f"a{chr(code)}1{chr(code)}!"
        for code in range(0x33000)
        if not 0xD800 <= code < 0xE000
    )
    expected = [len(word) for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    assert (
        vocabulary.split(to_ragged_bytes(pa.array([text]))).sizes.tolist() == expected
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(50_200, 50_300)))))
def test_decoding_arbitrary_ids_matches_tokenizers_library(
    tokenizer, vocabulary, id_lists
):
    decoded = vocabulary.spell(
        to_ragged_items(pa.array(id_lists, pa.list_(pa.int32())), for_null=-1)
    )
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


WORDS = st.text("ab\0", min_size=1, max_size=5).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1, max_size=4)),
    st.lists(WORDS),
)
def test_transducer_maps_only_known_words(lexicon_of, entries, extra_words):
    words = [*entries, *extra_words]
    actual = lexicon_of(entries).look_up(to_ragged_bytes(pa.array(words, pa.binary())))
    assert actual.to_lists().to_pylist() == [entries.get(word, []) for word in words]


def test_shared_suffixes_are_stored_once(lexicon_of):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ed": 7, b"ing": 8}
    lexicon = lexicon_of(
        {
            stem + suffix: [stems[stem], suffixes[suffix]]
            for stem in stems
            for suffix in suffixes
        }
    )
    assert (
        np.count_nonzero(lexicon.arcs != EMPTY_SLOT)
        == len("".join(["w", "t", "alk", "jump", "ed", "ing"])) + 1
    )


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer):
    docs = make_corpus_df(spark, EDGE_CASE_ROWS)
    encoded = [
        (doc_id, tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    codec = load_codec(spark, queries.tokenizer_file(), docs, max_words=500)
    assert collect_sorted_tuples(encode_documents(docs, codec)) == sort_rows(
        (key, ids, len(ids), text) for key, ids, text in encoded
    )
    assert collect_sorted_tuples(docs, codec.decode(codec.encode("text"))) == sort_rows(
        (text,) for _, _, text in encoded
    )
    ids_df = spark.createDataFrame([(None,), ([64, None, -5, 65],)], "ids array<int>")
    assert collect_sorted_tuples(ids_df, codec.decode("ids")) == [("",), ("ab",)]


def test_lexicon_contains_most_frequent_words(spark):
    docs = make_corpus_df(
        spark, [(1, " often often often twice once"), (2, " often twice")]
    )
    lexicon = open_lexicon(
        SparkFiles.get(
            load_codec(spark, queries.tokenizer_file(), docs, max_words=1).lexicon_name
        )
    )
    assert lexicon.look_up(
        to_ragged_bytes(pa.array([" often", " twice", " once"]))
    ).sizes.tolist() == [1, 0, 0]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        parse_vocabulary(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )


def test_empty_table(spark):
    docs = make_corpus_df(spark, [])
    assert (
        encode_documents(
            docs, load_codec(spark, queries.tokenizer_file(), docs)
        ).collect()
        == []
    )


def test_token_round_trip_on_sample_data(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result = queries.token_round_trip(spark, sample_dir)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("makeValid") == 1
    )
    assert collect_sorted_tuples(result) == sort_rows(expected)
