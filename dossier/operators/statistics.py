"""Table statistics and monitoring metrics: column profiles, frequent values, latency and JSON field types."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dossier.functions.documents import json_type, member, with_document
from dossier.functions.measures import fingerprint, seconds_between, timestamp_literal
from dossier.operators.skew import (
    lookup_join,
    materialize,
    input_split_id,
    top_n_per_group,
)
from dossier.schema import KEY, TEXT_COLUMNS

CATEGORY_COLUMNS = ("current_title", "location", "gender", "current_company", "label")

# 2^14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch of this size has a count error below 0.1% of the rows. A 0.75% threshold therefore
# reports every value with a frequency of at least 1% and none with a frequency below 0.5%.
MAX_TRACKED_VALUES = 3000
COMMON_VALUE_THRESHOLD = 0.0075
MAX_COMMON_VALUES = 200

# Sketches are pre-aggregated into this many groups, so that no single task has to merge every task's sketch.
SKETCH_GROUPS = 256

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def _unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell. ``mark`` is a fingerprint of the value, used to avoid shuffling full documents."""
    cells = rows.unpivot(
        col(KEY).alias("row_key"), list(columns), "column_name", "value"
    )
    return cells.withColumn("mark", fingerprint("value"))


def column_profile(rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Return exact row, null, empty string and distinct counts for every column, even if the table is empty."""
    value_counts = (
        _unpivot_columns(rows, columns)
        .groupBy("column_name", "mark", octet_length("value").alias("bytes"))
        .count()
    )
    all_columns = rows.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    by_column = value_counts.unionByName(all_columns, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return by_column.agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("bytes"), col("count"))).alias("null_count"),
        F.sum(when(col("bytes") == 0, col("count"))).alias("empty_count"),
        count("bytes").alias("distinct_count"),
    ).fillna(0)


def column_top_values(
    rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, limit: int = 5
) -> DataFrame:
    """Return the most frequent repeated values in each column, breaking ties by ascending value.

    The first pass counts fingerprints. The second looks up the values of the top fingerprints, including ties.
    """
    cells = _unpivot_columns(rows, columns).where(isnotnull("value"))
    counts = (
        cells.groupBy("column_name", "mark")
        .agg(count("*").alias("frequency"))
        .where(col("frequency") > 1)
    )
    top_counts = top_n_per_group(counts, "column_name", [desc("frequency")], limit)
    thresholds = broadcast(
        top_counts.groupBy("column_name").agg(F.min("frequency").alias("bar"))
    )
    candidates = materialize(
        counts.join(thresholds, "column_name").where(col("frequency") >= col("bar"))
    )
    candidate_cells = lookup_join(
        cells,
        candidates,
        ["column_name", "mark"],
        "inner",
        spread_by=["row_key", input_split_id()],
    )
    value_counts = candidate_cells.select(
        "column_name", "value", "frequency"
    ).distinct()
    top_values = top_n_per_group(
        value_counts, "column_name", [desc("frequency"), "value"], limit
    )
    return top_values.select("column_name", "position", "value", "frequency")


def _group_for_sketches(rows: DataFrame) -> GroupedData:
    return rows.withColumn("sketch_group", input_split_id() % SKETCH_GROUPS).groupBy(
        "sketch_group"
    )


def approximate_column_profile(
    rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return row, null and approximate distinct counts per column. Only small sketches are shuffled."""

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        sketch = hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), DISTINCT_SKETCH_BITS
        )
        return struct(count(name).alias("filled"), sketch.alias("sketch")).alias(name)

    def merge_sketches(name: str) -> Column:
        estimate = hll_sketch_estimate(hll_union_agg(f"{name}.sketch"))
        return struct(
            zeroifnull(F.sum(f"{name}.filled")).alias("filled"),
            estimate.alias("estimate"),
        ).alias(name)

    partial_sketches = _group_for_sketches(rows).agg(
        count("*").alias("row_count"), *map(build_sketch, columns)
    )
    totals = partial_sketches.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"), *map(merge_sketches, columns)
    )
    return totals.unpivot("row_count", list(columns), "column_name", "own").select(
        "column_name",
        "row_count",
        (col("row_count") - col("own.filled")).alias("null_count"),
        least("own.estimate", "own.filled").alias("approx_distinct"),
    )


def approximate_common_values(
    rows: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return the values found in roughly 1% of the rows or more, using one frequent-items sketch per column."""

    def build_sketch(name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", name, lit(MAX_TRACKED_VALUES)
        ).alias(name)

    def merge_sketches(name: str) -> Column:
        sketch = call_function("approx_top_k_combine", name, lit(MAX_TRACKED_VALUES))
        return call_function(
            "approx_top_k_estimate", sketch, lit(MAX_COMMON_VALUES)
        ).alias(name)

    partial_sketches = _group_for_sketches(rows).agg(
        count("*").alias("row_count"), *map(build_sketch, columns)
    )
    # Merging zero sketches fails. Group by a constant so that an empty table yields no groups, not one empty group.
    global_group = partial_sketches.groupBy(lit(True))
    return (
        global_group.agg(
            F.sum("row_count").alias("row_count"), *map(merge_sketches, columns)
        )
        .unpivot("row_count", list(columns), "column_name", "common")
        .select(
            "column_name",
            inline("common").alias("value", "approx_frequency"),
            "row_count",
        )
        .where(
            isnotnull("value")
            & (col("approx_frequency") >= COMMON_VALUE_THRESHOLD * col("row_count"))
        )
    )


def compute_recent_update_latency(rows: DataFrame, now: datetime) -> DataFrame:
    """Count the rows updated since an hour before ``now`` and average their creation-to-update time in seconds."""
    last_updated = col("last_updated")
    one_hour_ago = timestamp_literal(now - timedelta(hours=1))
    updated = rows.where(
        (last_updated > one_hour_ago) & (last_updated != col("created_at"))
    )
    total_seconds = F.sum(seconds_between("created_at", "last_updated")).cast("double")
    return updated.agg(
        count("*").alias("profiles_updated_last_hour"),
        try_divide(total_seconds, count("*")).alias("avg_processing_time_seconds"),
    )


def estimate_feed_lag_quantiles(changes: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and exact maximum of commit-to-feed lag in seconds, per commit date."""
    lags = changes.where(isnotnull("logged_at")).select(
        "seq",
        col("changed_at").cast("date").alias("change_date"),
        seconds_between("changed_at", "logged_at").cast("double").alias("lag"),
    )
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    per_day = lags.distinct().groupBy("change_date")
    return per_day.agg(
        count("*").alias("changes"),
        *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        F.max("lag").alias("max_lag"),
    )


def count_json_field_types(source: DataFrame) -> DataFrame:
    """Count documents by field name and JSON type, at the top level and inside ``candidate``."""
    scopes = {"top": "", "candidate": "candidate"}
    objects = [
        member(path, "map<string, variant>").alias(scope)
        for scope, path in scopes.items()
    ]
    return (
        with_document(source, "profile")
        .select(*objects)
        .unpivot([], list(scopes), "scope", "members")
        .select("scope", explode("members").alias("member", "value"))
        .groupBy("scope", "member", json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("documents"))
    )
