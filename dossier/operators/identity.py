"""Identity resolution: follow chains of id changes and cluster keys that share an id or profile URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
    zeroifnull,
)

from dossier.functions.documents import member
from dossier.operators.changes import deletes, descending_seq_key
from dossier.operators.flatten import flatten
from dossier.operators.graph import connected_components, resolve_roots
from dossier.operators.screening import usable_rows
from dossier.operators.skew import (
    lookup_join,
    materialize,
    input_split_id,
    with_previous_value,
)
from dossier.schema import KEY


def resolve_rename_chains(changes: DataFrame) -> DataFrame:
    """Resolve each id change to the final id in its rename chain and the number of hops to reach it.

    Each rename maps an old id to a new id. Its successor is the next rename whose old id matches that new id.
    """

    def make_event(id_column: str, outgoing_seq: Column) -> Column:
        return struct(
            col(id_column).alias("place"),
            outgoing_seq.cast("bigint").alias("departure"),
        )

    seq = col("seq")
    profile_id = col("place")
    is_outgoing = isnotnull("departure")
    renames = (
        changes.where(~deletes() & (col("old_id") != col("id")))
        .select(seq, "old_id", "id")
        .distinct()
    )
    events = materialize(
        renames.select(
            seq, inline(array(make_event("old_id", seq), make_event("id", lit(None))))
        )
    )
    with_next = with_previous_value(
        events, "departure", "target", "place", order=descending_seq_key()
    )
    paths = resolve_roots(
        with_next.where(~is_outgoing & isnotnull("target")).select(
            seq.alias("node"), "target"
        )
    )

    resolved = events.frame.where(is_outgoing).join(
        paths.for_join(), seq == col("node"), "left"
    )
    chain_ends = resolved.select(
        seq,
        profile_id.alias("old_id"),
        coalesce("target", seq).alias("final_seq"),
        (zeroifnull("distance") + 1).alias("hops"),
    )
    final_ids = events.where(~is_outgoing).select(
        seq.alias("final_seq"), profile_id.alias("final_id")
    )
    chains = lookup_join(
        chain_ends, final_ids, ["final_seq"], "inner", spread_by=["seq"]
    )
    return chains.select("seq", "old_id", "final_id", "final_seq", "hops")


def identity_clusters(source: DataFrame) -> DataFrame:
    """Return each valid key with its cluster id (the smallest key in the cluster) and cluster size.

    Keys are in the same cluster if they share an identifier, directly or transitively. Keys with the same identifier
    are linked to the smallest of them rather than pairwise, and only those keys are passed to ``connected_components``.
    """
    identifiers = materialize(_extract_identifiers(source)).frame
    non_null_identifiers = identifiers.where(isnotnull("mark"))
    key_bounds = non_null_identifiers.groupBy("mark").agg(
        F.min(KEY).alias("target"), F.max(KEY).alias("greatest")
    )
    shared = materialize(
        key_bounds.where(col("target") != col("greatest")).drop("greatest")
    )
    matched = lookup_join(
        non_null_identifiers,
        shared,
        ["mark"],
        "inner",
        spread_by=[KEY, input_split_id()],
    )
    edges = matched.select(col(KEY).alias("node"), "target")

    non_root_keys = connected_components(edges).withColumnsRenamed(
        {"node": KEY, "target": "cluster_id"}
    )
    sizes = materialize(
        non_root_keys.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    )
    members = lookup_join(
        non_root_keys, sizes, ["cluster_id"], "inner", spread_by=[KEY]
    ).unionByName(sizes.frame.withColumn(KEY, col("cluster_id")))
    all_keys = identifiers.select(KEY).distinct()
    return all_keys.join(members, KEY, "left").select(
        KEY,
        coalesce("cluster_id", KEY).alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _extract_identifiers(source: DataFrame) -> DataFrame:
    """Explode each key's identifiers into ``mark``: the key, the document's ids and its trimmed, lowercased URL.

    ``mark`` is null where the source value is null or empty.
    """

    def add_prefix(prefix: str, value: Column) -> Column:
        return concat(lit(prefix), nullif(value, lit("")))

    ids = array(
        *(
            add_prefix("id ", value)
            for value in (col(KEY), member("id"), member("original_id"))
        )
    )
    identifiers = array_append("ids", add_prefix("link ", lower(trim("linkedin"))))
    documents = flatten(usable_rows(source).withColumn("ids", ids))
    return documents.select(KEY, explode(array_distinct(identifiers)).alias("mark"))
