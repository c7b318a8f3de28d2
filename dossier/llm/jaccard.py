"""Exact Jaccard similarity self-join on word shingles, computed in size-banded tiles.

Comparing all documents in a size band would be quadratic, so bands are first narrowed to candidate cells, with no false
negatives. Each cell is split into blocks of bounded weight, and a *tile* compares one block with itself or another.
Pairs are pruned by set size, then by bitmap signature popcounts, and the rest are verified by exact intersection.

There is no cap on cells, keys or matches per document. Texts without words and rows with a null ``doc_id`` never match.
Rows with the same ``doc_id`` are treated as one document: they share their edges and are kept or dropped together.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sign,
    when,
    xxhash64,
)

from dossier.llm.arrays import slice_batches
from dossier.llm.cells import (
    SET_KEY_COLUMNS,
    CandidateCells,
    required_blocks,
    build_candidate_cells,
    sketch_sets,
    weight,
)
from dossier.llm.frames import (
    CheckpointedTable,
    matching,
    sanitize_text,
    anti_join_keys,
    written,
)
from dossier.llm.shingles import (
    SimilarityConfig,
    shingle_sets,
    find_similar_pairs_in_tile,
)
from dossier.operators.graph import connected_components
from dossier.operators.skew import lookup_join, removing_steps

_EDGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "target": pa.int64(), "jaccard": pa.float64()}
)
_EDGES_PER_BATCH = 10_000


def group_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A null or empty text has no shingles and forms its own component. A row without an id gets a null ``component_id``.
    Duplicate rows get the same result.
    """
    with removing_steps(but_the_last=True):
        join = _Join.prepare(docs, similarity)
        components = join.components().select(col("node").alias("doc_id"), "target")
        rows = join.sketches.join(
            components.for_join(), "doc_id", "left"
        ).withColumnRenamed("size", "n_shingles")
        return written(
            rows.select(
                "doc_id",
                "n_shingles",
                coalesce("target", "doc_id").alias("component_id"),
            )
        ).frame


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_copies`` component, with all its columns."""
    with removing_steps(but_the_last=True):
        duplicate_ids = written(
            _Join.prepare(docs, similarity).components().frame.select("node")
        )
    return anti_join_keys(docs, col("doc_id").cast("bigint"), duplicate_ids)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every similar pair of distinct shingle sets as ``doc_id``, a smaller ``other_id`` and ``jaccard``.

    Each set is represented by its smallest id. Every other document with that set gets one row pairing it with that id
    at 1.0. The output is quadratic in the size of a near-duplicate cluster, which ``group_near_copies`` avoids.
    """
    with removing_steps(but_the_last=True):
        join = _Join.prepare(docs, similarity)
        tiles = _assign_tiles(
            join.cells.members, loose=col("blocks"), bound=lit(0), is_bound=lit(False)
        )
        edges = join.compare(tiles, spanning=False).unionByName(
            join.copies().withColumn("jaccard", lit(1.0))
        )
        id_cols = greatest("node", "target").alias("doc_id"), least(
            "node", "target"
        ).alias("other_id")
        return written(
            edges.where(col("node") != col("target"))
            .select(*id_cols, "jaccard")
            .distinct()
        ).frame


@dataclass(frozen=True)
class _Join:
    """Inputs to the similarity join: the texts, their sketches and the candidate cells."""

    texts: DataFrame
    similarity: SimilarityConfig
    sketches: DataFrame
    cells: CandidateCells

    @classmethod
    def prepare(cls, docs: DataFrame, similarity: SimilarityConfig) -> "_Join":
        if similarity.words < 1 or not 0 < similarity.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        sketches = sketch_sets(texts, similarity)
        return cls(
            texts,
            similarity,
            sketches,
            build_candidate_cells(texts, sketches, similarity),
        )

    def copies(self) -> DataFrame:
        """Return an edge from each document with a duplicated shingle set to the smallest id with that set."""
        sets = self.sketches.where("size > 0 AND doc_id IS NOT NULL").withColumnRenamed(
            "doc_id", "node"
        )
        groups = sets.groupBy(*SET_KEY_COLUMNS).agg(
            F.min("node").alias("target"), count("*").alias("count")
        )
        duplicates = written(groups.where("count > 1"))
        return lookup_join(
            sets, duplicates, SET_KEY_COLUMNS, "inner", spread_by=["node"]
        ).select("node", "target")

    def components(self) -> CheckpointedTable:
        """Map each non-root document (``node``) to its root (``target``), the smallest id in its component.

        The first pass compares each block with itself and its cell's hub, which connects almost all of a large cell of
        near-duplicates. The second pass compares across blocks, skipping pairs within the cell's largest component by
        weight, since those are already connected.
        """
        members = self.cells.members
        num_blocks = col("blocks")
        hub_blocks = when(col("doc_id") == col("hub"), sequence(lit(0), num_blocks - 1))
        assignments = members.withColumn(
            "block", explode(hub_blocks.otherwise(array(_assign_block(num_blocks))))
        )
        tiles = assignments.select(
            "doc_id", xxhash64("cell", "block").alias("tile"), lit(0).alias("side")
        )
        initial_components = _compute_components(
            self.compare(tiles, spanning=True), self.copies()
        )
        if not self.cells.has_large:
            return initial_components

        roots = initial_components.select(col("node").alias("doc_id"), "target")
        pending = members.where(num_blocks > 1).join(roots.for_join(), "doc_id", "left")
        pending = written(
            pending.select(
                "cell", "doc_id", "size", coalesce("target", "doc_id").alias("group")
            )
        ).frame
        group_weights = pending.groupBy("cell", "group").agg(
            F.sum(weight()).alias("weight")
        )
        layouts = group_weights.groupBy("cell").agg(
            max_by("group", "weight").alias("heaviest"),
            required_blocks(F.max("weight")).alias("bound"),
            required_blocks(F.sum("weight") - F.max("weight")).alias("loose"),
        )
        unresolved_cells = written(layouts.where("loose > 0"))
        if not unresolved_cells.rows:
            return initial_components
        pending = lookup_join(
            pending, unresolved_cells, ["cell"], "inner", spread_by=["doc_id"]
        )
        tiles = _assign_tiles(
            pending, col("loose"), col("bound"), col("group") == col("heaviest")
        )
        return _compute_components(
            self.compare(tiles, spanning=True), initial_components.frame
        )

    def compare(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the similarity edges within each tile, given rows of ``doc_id``, ``tile`` and ``side``."""
        similarity = self.similarity

        def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in slice_batches(batches, "text"):
                columns = (
                    batch[name].to_pylist() for name in ("tile", "doc_id", "side")
                )
                yield from zip(
                    *columns, shingle_sets(batch["text"], similarity.words).split()
                )

        def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for _, tile in groupby(iter_shingled_rows(batches), key=itemgetter(0)):
                _, ids, sides, sets = zip(*sorted(tile, key=lambda row: len(row[-1])))
                for left, right, jaccard in find_similar_pairs_in_tile(
                    sets, np.array(sides), similarity, spanning
                ):
                    yield ids[left], ids[right], jaccard

        def iter_edge_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(iter_edges(batches), _EDGES_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), schema=_EDGE_SCHEMA)

        assignments = written(tiles)
        tiled_texts = matching(self.texts, assignments, "doc_id")
        by_tile = tiled_texts.repartition(
            assignments.python_tasks, "tile"
        ).sortWithinPartitions("tile")
        return written(
            by_tile.mapInArrow(
                iter_edge_batches, "node bigint, target bigint, jaccard double"
            )
        ).frame


def _compute_components(edges: DataFrame, extra_edges: DataFrame) -> CheckpointedTable:
    return written(
        connected_components(edges.select("node", "target").unionByName(extra_edges))
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("cell", "doc_id"), num_blocks)


def _assign_tiles(
    members: DataFrame, loose: Column, bound: Column, is_bound: Column
) -> DataFrame:
    """Assign members to tiles, pairing each of a cell's ``loose`` blocks with every block.

    The ``bound`` blocks hold members that are already connected, so they are not paired with each other.
    """
    block = when(is_bound, loose + _assign_block(bound)).otherwise(_assign_block(loose))
    partners = sequence(lit(0), when(is_bound, loose).otherwise(loose + bound) - 1)
    block_pairs = members.select(
        "cell", "doc_id", block.alias("block"), explode(partners).alias("partner")
    )
    tile = xxhash64("cell", least("block", "partner"), greatest("block", "partner"))
    side = sign(col("block") - col("partner")).cast("int")
    return block_pairs.select("doc_id", tile.alias("tile"), side.alias("side"))
