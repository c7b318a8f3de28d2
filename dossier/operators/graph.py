"""Graph algorithms that traverse paths of any length in a logarithmic number of passes.

Edges are rows of ``node`` and ``target``. Each pass is written to the shared checkpoint directory, which truncates
the lineage and limits recomputation after an executor failure to that pass. Targets can be heavily skewed, so all
lookups use ``lookup_join``.
"""

from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from dossier.operators.skew import Measured, lookup_join, materialize

# When the pointers are small enough to broadcast, lookups need no shuffle, so it pays to run several per pass.
BROADCAST_LOOKUPS_PER_PASS = 5

# Maximum number of Arrow batches of edges that a task holds in memory at once.
COMBINED_BATCHES = 32


def resolve_roots(edges: DataFrame) -> Measured:
    """Find the root of each node in a forest, given one parent edge per non-root node.

    Returns each non-root node with its root as ``target`` and the ``distance`` to it. Uses pointer jumping: every
    pass points a node at its target's target, at least doubling the distance covered. A path is ``open`` until it
    is known to end at a root.
    """
    initial = edges.select(
        "node",
        "target",
        lit(1).cast("bigint").alias("distance"),
        lit(True).alias("open"),
    )
    jump_columns = [
        "node",
        coalesce("beyond", "target").alias("target"),
        (col("distance") + zeroifnull("further")).alias("distance"),
        coalesce("still_open", lit(False)).alias("open"),
    ]
    lookup_aliases = {
        "node": "target",
        "target": "beyond",
        "distance": "further",
        "open": "still_open",
    }

    paths = materialize(initial, flag="open")
    while paths.flagged:
        lookup = paths.select(
            *(col(name).alias(new_name) for name, new_name in lookup_aliases.items())
        )
        open_paths = paths.frame.where("open")
        for _ in range(BROADCAST_LOOKUPS_PER_PASS if lookup.fits_broadcast else 1):
            open_paths = lookup_join(
                open_paths, lookup, ["target"], "left", spread_by=["node"]
            ).select(*jump_columns)
        paths = materialize(
            paths.frame.where(~col("open")).unionByName(open_paths), flag="open"
        )
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as ``target``. The smallest node itself is omitted.

    Each step attaches nodes to their smallest neighbour, contracts the resulting trees to their roots, and recurses
    on the edges between trees. A root that remains after two steps has merged with another, so the number of steps
    is logarithmic.
    """
    combined = materialize(
        _combine_edges_per_partition(
            edges.where(col("node") != col("target")).distinct()
        )
    )
    if not combined.rows:
        return combined.frame
    roots = resolve_roots(
        combined.frame.groupBy("node").agg(F.min("target").alias("target"))
    )
    contracted_edges = _replace_with_roots(
        _replace_with_roots(combined.frame, roots, "node"), roots, "target"
    )
    trees = roots.frame.select("node", "target")
    root_components = connected_components(contracted_edges)
    if root_components.isEmpty():
        return trees
    merged_roots = materialize(root_components)
    return _replace_with_roots(trees, merged_roots, "target").unionByName(
        merged_roots.frame
    )


def _combine_edges_per_partition(edges: DataFrame) -> DataFrame:
    """Run union-find within each partition, setting ``target`` to the smallest locally reachable node.

    Connectivity is preserved. Like a map-side combine, this needs no shuffle and reduces the input to the next one.
    It eliminates most of the late iterations, in which few edges remain.
    """

    def combine(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        parent = {}

        def find_root(node):
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        for batch in batches:
            for endpoints in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(map(find_root, endpoints))
                if min_root != max_root:
                    parent[max_root] = min_root
        return pa.record_batch(
            [list(parent), [find_root(node) for node in list(parent)]],
            schema=batches[0].schema,
        )

    pairs = edges.select("node", "target")
    return pairs.mapInArrow(
        lambda batches: map(combine, batched(batches, COMBINED_BATCHES)), pairs.schema
    )


def _replace_with_roots(edges: DataFrame, roots: Measured, end: str) -> DataFrame:
    """Replace the given endpoint of each edge with its root."""
    lookup = roots.select(col("node").alias(end), col("target").alias("root"))
    joined = lookup_join(edges, lookup, [end], "left", spread_by=["node", "target"])
    return joined.withColumn(end, coalesce("root", end)).drop("root")
