"""Streaming jobs that incrementally maintain views of the wide table: the search index and the company ranking.

Each job bootstraps from a snapshot of the wide table on its first run, then reads only the change feed.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, isnull, lit, max_by, struct

from dossier.operators.changes import effective_changes, compute_net_changes
from dossier.operators.flatten import flatten
from dossier.operators.index import FIELDS, build_posting_lists
from dossier.operators.rankings import COMPANY_LIMIT, top_n_by_count, value_counts
from dossier.operators.skew import Measured, materialize, measure_size, removing_steps
from dossier.schema import KEY
from dossier.session import cached, run_concurrently
from dossier.sources.keyed_store import BucketedStore
from dossier.sources.search_index import SearchIndex
from dossier.sources.store import VersionedStore
from dossier.sources.wide_table import read_wide
from dossier.streaming.feed import TriggerConfig, consume_feed

STARTING_STAFF = "starting_staff"
MOVES = "moves"
HEADCOUNTS = "headcounts"
CONTENDERS, RANKING = "contenders", "ranking"
STAFF_SCHEMA = f"{KEY} string, current_company string, last_seq bigint"
HEADCOUNT_SCHEMA = "current_company string, employee_count bigint"

# Companies above a headcount threshold are top-N candidates. A full recount sets it to keep about this many per rank.
CONTENDERS_PER_PLACE = 10


def maintain_index(
    spark: SparkSession,
    feed: str,
    target: str,
    index: str,
    stop_words: Collection[str],
    pace: TriggerConfig = TriggerConfig(),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Incrementally index ``fields`` and return the posting lists. Each micro-batch writes only its own documents."""
    store = SearchIndex(spark, index)
    if not store.version:
        store.build(target, stop_words, fields)

    def process_batch(batch: DataFrame, since: Column) -> None:
        search_index = SearchIndex(batch.sparkSession, index)
        with cached(
            search_index.unapplied(
                compute_net_changes(effective_changes(batch), ["profile"]), since
            )
        ) as changes:
            upserts = changes.where(~col("deleted"))
            docs = (
                flatten(upserts)
                if "skills" in fields
                else upserts.withColumnRenamed("profile", "full_json")
            )
            search_index.update(changes, build_posting_lists(docs, stop_words, fields))

    consume_feed(spark, feed, index, process_batch, pace)
    return SearchIndex(spark, index).lists()


def rank_companies(
    spark: SparkSession,
    feed: str,
    target: str,
    destination: str,
    pace: TriggerConfig = TriggerConfig(),
    limit: int = COMPANY_LIMIT,
) -> DataFrame:
    """Incrementally maintain and return the ``ranking`` table of top companies by current headcount.

    The only per-key state is the company. For each changed key, a micro-batch decrements the previous company,
    increments the current one, and appends these deltas to ``headcounts``. Only the affected companies and the
    top-N candidates in ``contenders`` are then re-aggregated, with a full recount if too few candidates remain.
    """

    def publish_ranking(store: VersionedStore, candidates: DataFrame | None) -> None:
        if candidates is None or (store.notes["floor"] and candidates.count() < limit):
            candidates = _sum_headcounts(store.read(HEADCOUNTS, HEADCOUNT_SCHEMA))
            max_candidates = CONTENDERS_PER_PLACE * limit
            overflow = candidates.orderBy(desc("employee_count")).take(
                max_candidates + 1
            )[max_candidates:]
            store.notes["floor"] = overflow[0].employee_count if overflow else 0
            store.replace(
                CONTENDERS,
                candidates.where(col("employee_count") > store.notes["floor"]),
            )
        store.replace(
            RANKING,
            top_n_by_count(candidates, "current_company", "employee_count", limit),
        )
        store.publish()

    def process_batch(batch: DataFrame, _since: Column) -> None:
        store = BucketedStore(batch.sparkSession, destination)
        net_changes = compute_net_changes(
            flatten(effective_changes(batch)), carry=["current_company"]
        )
        with removing_steps():
            moves = materialize(net_changes.select(KEY, "current_company", "last_seq"))
            prior_moves, starting_staff = (
                _lookup_staff(store, name, moves.select(KEY))
                for name in (MOVES, STARTING_STAFF)
            )
            deltas = _sum_headcounts(
                _compute_headcount_deltas(moves.frame, prior_moves, starting_staff)
            )
            appended_deltas, _ = run_concurrently(
                store.spark,
                lambda: store.append(HEADCOUNTS, deltas, merge=_sum_headcounts),
                lambda: store.append(
                    MOVES,
                    moves.frame.sortWithinPartitions(KEY),
                    merge=_get_latest_moves,
                ),
            )
        companies = measure_size(
            appended_deltas.union(store.read(CONTENDERS, HEADCOUNT_SCHEMA)).select(
                "current_company"
            )
        )
        counts = _sum_headcounts(
            store.read(HEADCOUNTS, HEADCOUNT_SCHEMA).join(
                companies.for_join(), "current_company", "semi"
            )
        )
        publish_ranking(
            store,
            store.replace(
                CONTENDERS, counts.where(col("employee_count") > store.notes["floor"])
            ),
        )

    initial_store = VersionedStore(spark, destination)
    if not initial_store.version:
        wide_df = read_wide(spark, target)
        staff = (
            wide_df.select(KEY, "current_company").dropna().sortWithinPartitions(KEY)
        )
        run_concurrently(
            spark,
            lambda: initial_store.replace(
                HEADCOUNTS, value_counts(wide_df, "current_company", "employee_count")
            ),
            lambda: initial_store.replace(STARTING_STAFF, staff),
        )
        publish_ranking(initial_store, None)
    consume_feed(spark, feed, destination, process_batch, pace)
    return VersionedStore(spark, destination).read(RANKING, HEADCOUNT_SCHEMA)


def _sum_headcounts(headcounts: DataFrame) -> DataFrame:
    totals = headcounts.groupBy("current_company").agg(
        F.sum("employee_count").alias("employee_count")
    )
    return totals.where(col("employee_count") != 0)


def _lookup_staff(store: BucketedStore, name: str, keys: Measured) -> DataFrame:
    """Look up ``keys`` in a state table, bucketing the table first if the keys are too large to broadcast."""
    if not keys.fits_broadcast and store.has(name) and not store.buckets(name):
        store.replace_in_buckets(name, store.read(name, STAFF_SCHEMA))
    return store.read_keyed(name, STAFF_SCHEMA, having=keys)


def _get_latest_moves(moves: DataFrame) -> DataFrame:
    return moves.groupBy(KEY).agg(
        max_by("current_company", "last_seq").alias("current_company"),
        F.max("last_seq").alias("last_seq"),
    )


def _compute_headcount_deltas(
    moves: DataFrame, prior_moves: DataFrame, starting_staff: DataFrame
) -> DataFrame:
    """Return (company, +1 or -1) delta rows, ignoring moves that are no newer than the key's last applied move."""

    def make_delta(company_col: str, amount: int) -> Column:
        return struct(
            col(company_col).alias("current_company"),
            lit(amount).alias("employee_count"),
        )

    is_first_move = isnull("former_seq")
    prior_state = _get_latest_moves(prior_moves).toDF(
        KEY, "former_company", "former_seq"
    )
    new_moves = moves.join(prior_state, KEY, "left").where(
        is_first_move | (col("former_seq") < col("last_seq"))
    )
    first_departures = starting_staff.join(
        new_moves.where(is_first_move), KEY, "left_semi"
    )
    deltas = new_moves.select(
        inline(
            array(make_delta("current_company", 1), make_delta("former_company", -1))
        )
    )
    deltas = deltas.unionByName(
        first_departures.select("current_company", lit(-1).alias("employee_count"))
    )
    return deltas.where(col("current_company") != "")
