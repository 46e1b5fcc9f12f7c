"""Distributed union-find for graphs whose edges do not fit in a single task.

Each task runs union-find on its partition's edges and points their nodes at the local roots. Every
pointer then advances to its target's parent, and the pointers are repartitioned by node. These are
the small-star and large-star steps of Kiveris et al. (2014), with a full union-find replacing
small-star. Pointers are never grouped by root, so a large component does not cause partition skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odowatch.llm.tasks import Batches, map_batches
from odowatch.operators.skew import join_lookup
from odowatch.workspace import Materializer

PARENT_POINTER_SCHEMA = "node long, root long"


def find_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves have no row.
    """
    forest = map_batches(edges, _find_partition_roots, PARENT_POINTER_SCHEMA)
    while True:
        forest = materialize(
            map_batches(
                forest.repartition("node"), _find_partition_roots, PARENT_POINTER_SCHEMA
            )
        )
        if _is_flat(forest):
            return forest
        parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        forest = join_lookup(forest, parents, ["root"]).select(
            "node", F.coalesce("parent", "root")
        )


def find_roots_in_memory(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run `find_roots` in memory: hook larger roots under smaller ones, compress paths, repeat."""
    node_ids, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(node_ids))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = node_ids[parents] != node_ids
    return node_ids[is_child], node_ids[parents[is_child]]


def _find_partition_roots(batches: Batches) -> Batches:
    if edges := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        yield pa.record_batch(
            list(find_roots_in_memory(*np.hstack(edges))), names=["node", "root"]
        )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent pointer."""
    roles = forest.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "node")
    )
    use_counts = roles.groupBy("node").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("uses")
    )
    return use_counts.filter(F.col("uses") > 1).count() == 0
