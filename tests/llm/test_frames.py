import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, row_number, when, xxhash64

from dossier.llm import arrays, bloom
from dossier.llm.frames import with_group_row_number, sanitize_text, written
from dossier.session import overridden
from tests.llm.corpus import collect_sorted_tuples


@given(st.lists(st.binary(max_size=30)), st.integers(1, 40))
def test_slices_cover_all_rows_and_only_single_rows_exceed_the_limit(values, max_bytes):
    chunks = [
        values[row_slice]
        for row_slice in arrays.iter_row_slices(
            pa.array(values, pa.binary()), max_bytes
        )
    ]
    assert sum(chunks, []) == values
    assert all(len(chunk) == 1 or sum(map(len, chunk)) <= max_bytes for chunk in chunks)


@given(st.lists(st.text("ab\0", min_size=1, max_size=40)))
def test_span_hashes_match_iff_spans_are_equal(words):
    data = arrays.to_ragged_bytes(pa.array(words, pa.string()))
    hashes = arrays.span_hashes(
        data.values, data.offsets[:-1], data.offsets[1:]
    ).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert malformed_df.select(sanitize_text()).first()[0] == "a�b"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_in_spark_and_numpy(
    spark,
):
    hash_col = xxhash64("id")
    bloom_filter = bloom.build_bloom_filter(written(spark.range(1000)), hash_col)
    matched_df, unmatched_df = bloom_filter.split(spark.range(20_000), hash_col)
    ids = {row.id for row in matched_df.collect()}
    assert (
        ids >= set(range(1000))
        and len(ids) < 1100
        and unmatched_df.count() == 20_000 - len(ids)
    )
    hashes = (
        spark.range(20_000).select(hash_col).toArrow()[0].to_numpy().view(np.uint64)
    )
    assert set(bloom.probe_filter(bloom_filter.to_numpy(), hashes).tolist()) == ids


@pytest.mark.parametrize("rows", [0, 1, 3000])
def test_row_numbers_are_contiguous_across_range_partitions(spark, rows):
    df = spark.range(rows).withColumn(
        "team", when(col("id") % 4 > 0, 50).otherwise(col("id") % 100)
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_tuples(
            with_group_row_number(df, "number", "team", ["id"])
        )
    assert actual == collect_sorted_tuples(
        df, "*", row_number().over(Window.partitionBy("team").orderBy("id")) - 1
    )
