"""Scalability tests: hot keys are split, long chains converge in few iterations, and plans avoid needless work."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark import SparkContext
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    last,
    lit,
    md5,
    repeat,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from dossier.operators import graph, skew
from dossier.operators.search import FullTextQuery, search_documents, search_index
from dossier.plans import catch_up, maintenance
from dossier.queries import all_queries
from dossier.session import overridden, scratch_root
from dossier.sources import wide_table
from dossier.sources.csv_files import parse_csv_files
from dossier.sources.dumps import split_dumps
from dossier.sources.folders import Folder
from dossier.sources.wide_table import WideTable, read_wide
from dossier.streaming.sync import sync
from dossier.streaming.views import maintain_index
from tests.awkward import STOP_WORDS
from tests.support import get_executed_plan, write_parquet

NUM_ROWS = 30_000


@pytest.fixture
def events(spark):
    """Yield skewed events, half of which share one key. AQE is disabled so shuffle partition sizes can be checked."""
    key = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 1999).cast("string"))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(NUM_ROWS, numPartitions=4).withColumn("key", key)


def get_max_partition_rows(df):
    return (
        df.select(spark_partition_id().alias("part"), "*")
        .toArrow()["part"]
        .to_pandas()
        .value_counts()
        .max()
    )


def test_join_distributes_hot_key_across_partitions(spark, events, nothing_is_small):
    lookup = skew.measure_size(
        spark.createDataFrame([("hot", 1), ("7", 2)], "key string, found int")
    )
    joined_df = skew.lookup_join(events, lookup, ["key"], "left", spread_by=["id"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert sorted(joined_df.collect()) == sorted(
        events.join(lookup.frame, "key", "left").collect()
    )
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_distributes_duplicate_rows_and_null_keys_across_partitions(
    spark, nothing_is_small, how
):
    key = when(col("id") % 5 < 2, 7).when(col("id") % 5 == 2, col("id")).cast("int")
    df = spark.range(NUM_ROWS, numPartitions=32).select(key.alias("key"))
    lookup_rows = [(7, "a"), (7, "b"), (12, "c"), (None, "d")]
    lookup = skew.measure_size(
        spark.createDataFrame(lookup_rows, "key bigint, found string")
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.lookup_join(
            df, lookup, ["key"], how, spread_by=[skew.input_split_id()]
        )
        assert Counter(joined_df.collect()) == Counter(
            df.join(lookup.frame, "key", how).collect()
        )
        assert get_max_partition_rows(joined_df) < joined_df.count() / 2


def test_only_hot_keys_are_selected_for_salting(events):
    ((num_buckets, hashes),) = skew.find_hot_keys(events, ["key"]).items()
    assert (
        hashes == list(events.select(xxhash64(lit("hot"))).first())
        and 8 < num_buckets < 32
    )


def write_single_change(tmp_path, seq, key="tie"):
    change = {
        "seq": seq,
        "op": "UPDATE",
        "id": key,
        "profile": '{"name": "Zyx"}',
        "changed_at": datetime(2025, 4, 1),
    }
    return write_parquet(tmp_path / f"{seq}.parquet", "profile_changes", [change])


def find_shuffled_scans(plan):
    """Return the plan's FileScan lines that feed a hash-partitioned shuffle."""
    ancestors, shuffled_scans = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [
            *(entry for entry in ancestors if entry[0] < depth),
            (depth, "Exchange hashpartitioning" in line),
        ]
        if "FileScan" in line and any(is_shuffle for _, is_shuffle in ancestors):
            shuffled_scans.append(line)
    return shuffled_scans


def test_reading_large_synced_table_does_not_shuffle_base(
    spark, given, tmp_path, nothing_is_small
):
    target = str(tmp_path / "wide")
    tables_before = spark.catalog.listTables()
    sync(spark, given["profile_changes"], target, STOP_WORDS)
    catch_up.apply_backlog(
        spark, write_single_change(tmp_path, 10**6), target, STOP_WORDS
    )
    table = WideTable(spark, target)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        full_plan = get_executed_plan(table.rows())
        filtered_plan = get_executed_plan(table.rows().where(col("label") == "Écoles"))
    base_path = table.locations(wide_table.ROWS)[0]
    assert (
        full_plan.count(base_path) == 1
        and find_shuffled_scans(full_plan)
        and base_path not in "".join(find_shuffled_scans(full_plan))
    )
    assert all(
        "EqualTo(label," in line
        for line in filtered_plan.splitlines()
        if base_path in line
    )
    assert spark.catalog.listTables() == tables_before


def test_small_backlog_is_validated_once_and_writes_only_changed_rows(
    spark, target, tmp_path
):
    maintenance.compact(spark, target, STOP_WORDS)
    table = WideTable(spark, target)
    rows_read = spark.sparkContext.accumulator(0)
    base_paths = table.locations(wide_table.ROWS)
    changes_df = spark.read.parquet(write_single_change(tmp_path, 1))
    counted_df = changes_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        changes_df.schema,
    )
    scratch_before = set(Folder(spark, scratch_root(spark)).matching("*"))
    catch_up.merge_changes(table, counted_df, lit(0), STOP_WORDS)
    assert (
        rows_read.value == table.written_rows().count() == 1
        and table.locations(wide_table.ROWS) == base_paths
    )
    assert set(Folder(spark, scratch_root(spark)).matching("*")) == scratch_before


def test_pruned_index_is_read_without_join(
    spark, given, target, tmp_path, nothing_is_small
):
    index_df = maintain_index(
        spark, given["profile_changes"], target, str(tmp_path / "index"), STOP_WORDS
    )
    assert "Join" not in get_executed_plan(index_df)


@pytest.mark.parametrize(
    "parse, content", [(parse_csv_files, "original_id\na\n"), (split_dumps, "[{}, {}]")]
)
def test_files_are_parsed_without_shuffle(spark, parse, content):
    records_df = parse(
        spark.createDataFrame([("one", content)], "file_name string, content string")
    )
    assert "Exchange" not in get_executed_plan(records_df) and records_df.count() == 2


def test_row_numbers_are_consecutive_across_range_partitions(spark, events):
    keys_df = events.select(md5(col("id").cast("string")).alias("key"))
    numbered_df = skew.with_row_numbers(
        keys_df, "position", "key", like=skew.measure_size(keys_df)
    )
    assert [row.position for row in sorted(numbered_df.collect())] == list(
        range(1, NUM_ROWS + 1)
    )
    assert get_max_partition_rows(numbered_df) < NUM_ROWS / 2


def test_window_distributes_hot_key_across_partitions(events):
    events = events.withColumn(
        "rare", when((col("id") % 5000).isin(1, 2, 4), col("id"))
    )
    actual_df = skew.with_previous_value(
        skew.measure_size(events), "rare", "before", "key", col("id")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.withColumn(
        "before", last("rare", ignorenulls=True).over(preceding_window)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert get_max_partition_rows(actual_df) < NUM_ROWS / 3


def test_measure_size_counts_string_bytes_including_struct_fields(spark):
    tenth_of_limit = repeat(lit("é"), skew.BROADCAST_BYTES // 20)
    for value in (tenth_of_limit, struct(tenth_of_limit.alias("inner"))):
        small, large = (
            skew.measure_size(spark.range(num_rows).select(value.alias("value")))
            for num_rows in (9, 11)
        )
        assert small.fits_broadcast and not large.fits_broadcast


def test_only_scans_with_few_splits_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 100)
    scans = [spark.range(1000, numPartitions=num_splits) for num_splits in (1, 20, 60)]
    assert [skew.rebalance_scan(scan).rdd.getNumPartitions() for scan in scans] == [
        8,
        100,
        60,
    ]


def test_long_chain_converges_in_few_iterations(spark, nothing_is_small, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda *args, **kwargs: materialize_calls.append(1)
        or skew.materialize(*args, **kwargs),
    )
    chain_df = spark.range(1, 500).select(
        col("id").alias("node"), (col("id") - 1).alias("target")
    )
    paths = graph.resolve_roots(chain_df).frame.collect()
    assert sorted((path.node, path.target, path.distance) for path in paths) == [
        (n, 0, n) for n in range(1, 500)
    ]
    assert len(materialize_calls) <= 11


def test_connected_components_of_randomized_path_cycle_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(900), 900)
    path = nodes[:300]
    cycle = nodes[300:600]
    star = nodes[600:]
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((max(star), node) for node in sorted(star)[:-1]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, target bigint"
    )
    expected = [
        (node, min(component))
        for component in (path, cycle, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(
        (row.node, row.target) for row in graph.connected_components(edges_df).collect()
    ) == sorted(expected)


@pytest.fixture
def plan_of(spark, data_dirs):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield lambda name: get_executed_plan(
            all_queries()[name](spark, data_dirs["sample"])
        )


def test_search_on_synced_table_avoids_python_udfs_and_shuffles(spark, given, target):
    maintenance.compact(spark, target, STOP_WORDS)
    sync(spark, given["profile_changes"], target, STOP_WORDS)
    plan = get_executed_plan(
        search_documents(
            read_wide(spark, target), FullTextQuery("engineer"), STOP_WORDS
        ).select("full_name")
    )
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_search_pushes_lexeme_filter_down_to_streaming_index(
    spark, given, target, tmp_path
):
    index_df = maintain_index(
        spark, given["profile_changes"], target, str(tmp_path / "index"), STOP_WORDS
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_executed_plan(
            search_index(index_df, FullTextQuery("software engineers"), STOP_WORDS)
        )
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "original_ids" in line
    ]
    assert scans and all("In(lexeme, [engin,softwar])" in scan for scan in scans)
