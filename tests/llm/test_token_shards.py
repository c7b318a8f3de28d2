import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from dossier.llm.bpe import load_codec
from dossier.llm.permutation import Permutation
from dossier.llm.queries import tokenizer_file
from dossier.llm.token_shards import (
    read_sequences,
    stream_sequences,
    write_token_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df, sort_rows, generate_text

END = 50256


@pytest.fixture(scope="module")
def codec(spark):
    return load_codec(spark, tokenizer_file())


def read_shards(output_dir):
    return {
        path.parent.name: path.read_bytes()
        for path in output_dir.glob("shards/*/part-*")
    }


@given(st.integers(0, 3000), st.text())
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = Permutation(size, key)
    indices = np.arange(size)
    assert (
        sorted(permutation.apply(indices))
        == list(indices)
        == list(permutation.invert(permutation.apply(indices)))
    )


def test_permutation_is_well_distributed_over_large_domain():
    slots = Permutation(10**13, "key").apply(np.arange(20_000)).astype(float)
    assert abs(
        np.corrcoef(slots[1:], slots[:-1])[0, 1]
    ) < 0.03 and slots.mean() == pytest.approx(5e12, rel=0.03)


def test_documents_round_trip_through_shards(spark, codec, tokenizer, tmp_path):
    layout = write_token_shards(
        make_corpus_df(spark, EDGE_CASE_ROWS).orderBy("doc_id"),
        codec,
        str(tmp_path),
        "key",
        500,
        64,
    )
    shard_sizes = [len(content) for content in read_shards(tmp_path).values()]
    assert (
        len(shard_sizes) == layout.n_shards > 8
        and shard_sizes.count(64 * layout.stride) >= layout.n_shards - 1
    )

    stored_sequences = np.array(list(stream_sequences(str(tmp_path))))
    token_stream = stored_sequences[
        layout.order.apply(np.arange(layout.n_sequences))
    ].ravel()
    doc_index = (
        spark.read.parquet(str(tmp_path / "documents")).orderBy("first_token").collect()
    )
    decoded_rows = [
        (doc_id, tokenizer.decode(token_stream[start : start + n_tokens - 1]))
        for doc_id, start, n_tokens in doc_index
    ]
    assert sort_rows(decoded_rows) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert [entry.doc_id for entry in doc_index] == [
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    end_offsets = [start + n_tokens - 1 for _, start, n_tokens in doc_index]
    assert np.flatnonzero(token_stream == END).tolist() == [
        *end_offsets,
        *range(layout.n_tokens, len(token_stream)),
    ]

    assert np.array_equal(
        list(stream_sequences(str(tmp_path), from_slot=100)), stored_sequences[100:]
    )
    resumed_rows = (
        read_sequences(spark, str(tmp_path), from_slot=100).orderBy("slot").collect()
    )
    assert [row.tokens for row in resumed_rows] == [
        ids.tobytes() for ids in stored_sequences[100:]
    ]
    assert (
        sum(row.n_tokens for row in read_sequences(spark, str(tmp_path)).collect())
        == layout.n_tokens
    )


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, codec, tmp_path):
    rows = [(n % 40, generate_text(n, n)) for n in range(60)]
    for name, key, n_partitions in (
        ("one", "a", 1),
        ("same", "a", 7),
        ("other", "b", 1),
    ):
        docs = (
            make_corpus_df(spark, rows)
            .repartitionByRange(n_partitions, "text")
            .sortWithinPartitions("text")
        )
        write_token_shards(docs, codec, str(tmp_path / name), key, 32, 50)
    assert (
        read_shards(tmp_path / "one")
        == read_shards(tmp_path / "same")
        != read_shards(tmp_path / "other")
    )


def test_empty_table_writes_no_shards_and_overwrite_is_rejected(spark, codec, tmp_path):
    assert (
        write_token_shards(
            make_corpus_df(spark, []), codec, str(tmp_path), "key"
        ).n_shards
        == 0
    )
    assert (
        read_sequences(spark, str(tmp_path)).collect()
        == list(stream_sequences(str(tmp_path)))
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(make_corpus_df(spark, []), codec, str(tmp_path), "key")
