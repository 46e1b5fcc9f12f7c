"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a leader: the node with the smallest hash among itself and its
neighbours. This removes a constant fraction of the nodes in expectation, so even a long chain
converges in O(log n) iterations, each on a smaller graph than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.operators.skew import join_lookup
from odowatch.workspace import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, given undirected edges.

    ``edges`` has the columns ``(node, peer)``. A component is identified by one of its nodes.
    """
    edges = materialize(_deduplicate_edges(edges))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = checkpoint(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(
            _deduplicate_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "node", leaders), "peer", leaders
                )
            )
        )

    leaders = edges.select("node", F.col("peer").alias("leader"))
    for prev_leaders in reversed(leader_mappings):
        leaders = _replace_with_leaders(prev_leaders, "leader", leaders)
    return leaders.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("node", "peer").alias("node"), F.greatest("node", "peer").alias(
        "peer"
    )
    return edges.filter(F.col("node") != F.col("peer")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    symmetric_edges = edges.union(edges.select("peer", "node"))
    min_hash_peers = symmetric_edges.groupBy("node").agg(
        F.min_by("peer", hash_node("peer")).alias("peer")
    )
    leader = F.when(hash_node("peer") < hash_node("node"), F.col("peer")).otherwise(
        F.col("node")
    )
    return min_hash_peers.select("node", leader.alias("leader"))


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    joined_df = join_lookup(df, leaders.toDF(node_col, "_leader"), [node_col])
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).drop(
        "_leader"
    )
