"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are first collapsed into one *node*. Nodes whose signatures
match in a band share a *bucket*. Buckets of any size are resolved without enumerating all pairs:

1. Compare each member with the bucket's most central member and, if they are similar, use that
   member's id as its *label*. This resolves a bucket of near-duplicates in linear time.
2. Where labels still differ, prune members that share too few shingles with all other labels
   combined to have another match. This resolves buckets that share only boilerplate.
3. Compare the remaining members in bounded-size tiles, each of which returns a spanning forest.

This preserves connectivity within each bucket, and every edge is verified against both full sets
of 64-bit shingle hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.llm.arrays import lengths_to_offsets
from odowatch.llm.columns import (
    attach,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from odowatch.llm.superminhash import compute_band_keys, compute_signatures
from odowatch.llm.tasks import make_text_udf
from odowatch.llm.union_find import find_roots
from odowatch.llm.words import TextBuffer, distinct
from odowatch.operators.skew import join_lookup
from odowatch.workspace import Materializer, materialize, scratch_tables

# Target number of shingles per block (one side of a tile), and the overhead added per node.
BLOCK_SHINGLES = 2**18
NODE_SHINGLES = 64

Numbers = Column | np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match at a Jaccard similarity of ``percent`` or more.

    A shingle is ``shingle_words`` consecutive words with A-Z lowercased, or all the words of a
    shorter text. LSH misses a pair with similarity s with a probability of about
    ``(1 - s ** band_rows) ** bands``: by default, one in 20 million at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's shingle set as a sorted array of hashes."""
        words = TextBuffer(texts).words(lower_ascii=True)
        return [distinct(windows) for windows in words.windows(self.shingle_words)]

    def links(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each connected component is identified by its smallest id, and that document is kept. Texts that
    are null or have no words never match. Duplicate rows get identical results. Null ids sort last,
    and rows with the same id but different text are treated as separate documents.
    """
    return _find_groups(docs, config).select(
        "document.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("document") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per `group_near_duplicates` component, plus all rows without words."""
    duplicates = _find_groups(docs, config).filter(F.col("group_rows") > 1)
    keep_flags = duplicates.select(
        "document", (F.col("document") == F.col("leader")).alias("leads")
    )
    keep_col = unique_column_name(docs, "leads")
    flagged_docs = attach(
        docs, document_key(), materialize(keep_flags.distinct()), keep_col
    )
    representatives = flagged_docs.filter(keep_col).dropDuplicates(["doc_id", "text"])
    return flagged_docs.filter(F.isnull(keep_col)).union(representatives).drop(keep_col)


def _find_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``document``, ``n_shingles``, group ``leader`` and ``group_rows``."""
    texts = docs.select(document_key().alias("document"), "text")
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, config))
        candidates = store(_find_candidates(sketches))
        shingle_sets = store(
            _build_shingle_sets(texts, sketches, candidates, config, store)
        )
        centre_edges = store(_link_to_centres(candidates, shingle_sets, config))
        unresolved = store(_find_unresolved_members(candidates, centre_edges))
        remaining_candidates = store(
            _prune_candidates(unresolved, shingle_sets, config)
        )
        # Materialize first: comparison and union-find in one task would start a second,
        # long-lived Python worker.
        remaining_edges = store(
            _link_remaining_candidates(remaining_candidates, shingle_sets, config)
        )
        edges = remaining_edges.union(centre_edges.select("node", "centre.node"))
        return materialize(
            _assign_group_representatives(sketches, find_roots(edges, store))
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign row ids and compute each shingle set's size, 128-bit digest and LSH buckets."""

    def sketch_batch(batch: list[str]) -> dict[str, list]:
        shingle_sets = config.shingles(batch)
        signatures = compute_signatures(shingle_sets, config.bands * config.band_rows)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": list(compute_band_keys(signatures, config.bands)),
        }

    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = with_struct_fields(
        texts, make_text_udf(texts.sparkSession, sketch_batch, schema)("text")
    )
    return sketches.drop("text").withColumn("row", F.monotonically_increasing_id())


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return nodes with shared ``buckets``. ``centrality`` is the total size of those buckets."""
    memberships = _explode_buckets(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("row").alias("node"))
        .drop("digest")
    )
    shared_buckets = memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    return (
        join_lookup(memberships, shared_buckets, ["bucket"], "inner")
        .groupBy("node", "n_shingles")
        .agg(
            F.sum("count").alias("centrality"),
            F.collect_list("bucket").alias("buckets"),
        )
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``bucket``."""
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _build_shingle_sets(
    texts: DataFrame,
    sketches: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Compute ``shingles`` for candidates only, since shingle sets are larger than their texts."""

    def shingle_batch(batch: list[str]) -> dict[str, list]:
        return {
            "shingles": [shingles.view(np.int64) for shingles in config.shingles(batch)]
        }

    node_lookup = sketches.join(candidates, F.col("row") == F.col("node")).select(
        "document", "node"
    )
    candidate_texts = attach(
        texts, F.col("document"), store(node_lookup), "node"
    ).filter(F.isnotnull("node"))
    shingles = make_text_udf(texts.sparkSession, shingle_batch, "shingles array<long>")(
        "text"
    )
    return candidate_texts.dropDuplicates(["node"]).select(
        "node", shingles["shingles"].alias("shingles")
    )


def _link_to_centres(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges from a ``node`` to the ``centre`` of one of its buckets."""
    memberships = _explode_buckets(candidates)
    ranking_key = F.struct("centrality", "n_shingles", "node")
    centres = memberships.groupBy("bucket").agg(F.max(ranking_key).alias("centre"))
    sizes = F.col("n_shingles"), F.col("centre.n_shingles")
    pairs = (
        join_lookup(memberships, centres, ["bucket"], "inner")
        .select("node", "n_shingles", "centre", F.col("centre.node").alias("peer"))
        .filter(
            (F.col("node") != F.col("peer")) & config.links(F.least(*sizes), *sizes)
        )
        .distinct()
    )
    pairs_with_shingles = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("peer", "peer_shingles"), "peer"
    )
    overlap = F.size(F.array_intersect("shingles", "peer_shingles")).cast("long")
    return pairs_with_shingles.filter(config.links(overlap, *sizes)).select(
        "node", "centre"
    )


def _find_unresolved_members(
    candidates: DataFrame, centre_edges: DataFrame
) -> DataFrame:
    """Return the members of buckets that still contain an unchecked pair with different labels.

    Buckets with the same most frequent label overlap heavily. They are merged into one comparison
    group (``arena``) keyed by that label, so each pair is compared once rather than once per band.
    """
    labels = centre_edges.groupBy("node").agg(F.max("centre")["node"].alias("label"))
    labelled_nodes = candidates.join(labels, "node", "left")
    memberships = _explode_buckets(
        labelled_nodes.withColumn("label", F.coalesce("label", "node"))
    )
    bucket_stats = (
        memberships.groupBy("bucket", "label")
        .agg(F.count("*").alias("members"), F.min("n_shingles").alias("smallest"))
        .groupBy("bucket")
        .agg(
            ((F.count("*") > 1) & (F.sum("members") > 2)).alias("is_open"),
            F.max(F.struct("members", "label"))["label"].alias("arena"),
            F.min("smallest").alias("smallest"),
        )
    )
    return (
        join_lookup(memberships, bucket_stats.filter("is_open"), ["bucket"], "inner")
        .groupBy("arena", "node", "label", "n_shingles")
        .agg(F.min("smallest").alias("smallest"))
    )


def _prune_candidates(
    unresolved: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the unresolved members that could still match a node with a different label.

    The overlap is bounded by the number of the member's shingles that occur under any other label.
    """
    members = unresolved.select("node", "label").distinct().join(shingle_sets, "node")
    occurrences = members.select(
        "node", "label", F.explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_shared")
    )
    shared_shingles = join_lookup(
        occurrences, shingle_flags.filter("is_shared"), ["shingle"], "inner"
    )
    max_overlap = F.col("count")
    return unresolved.join(shared_shingles.groupBy("node").count(), "node").filter(
        config.links(
            max_overlap, F.col("n_shingles"), F.greatest(max_overlap, "smallest")
        )
    )


def _link_remaining_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect all similar nodes within each comparison group.

    Minority nodes, whose label differs from the group's, are hash-partitioned into the first blocks
    and the rest into later blocks. Each block pair with at least one minority block forms a tile.
    """
    is_minority = F.col("label") != F.col("arena")

    def count_blocks(condition: Column) -> Column:
        node_cost = F.when(condition, F.col("n_shingles") + NODE_SHINGLES).otherwise(0)
        return F.least(F.ceil(F.sum(node_cost) / BLOCK_SHINGLES), F.count_if(condition))

    block_counts = candidates.groupBy("arena").agg(
        count_blocks(is_minority).alias("outer"),
        count_blocks(~is_minority).alias("inner"),
    )
    n_minority_blocks = F.col("outer")
    n_majority_blocks = F.col("inner")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_minority, F.pmod(node_hash, n_minority_blocks)).otherwise(
        n_minority_blocks + F.pmod(node_hash, n_majority_blocks)
    )
    n_paired_blocks = F.when(
        is_minority, n_minority_blocks + n_majority_blocks
    ).otherwise(n_minority_blocks)
    return (
        join_lookup(
            candidates, block_counts.filter(n_minority_blocks > 0), ["arena"], "inner"
        )
        .join(shingle_sets, "node")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "arena", "low", "high", "block", "node", "label", "n_shingles", "shingles"
        )
        .groupBy("arena", "low", "high")
        .applyInArrow(lambda tile: _link_tile(tile, config), "node long, peer long")
    )


def _link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare a tile's two blocks and return only the edges that merge separate components."""
    nodes, sizes, block_ids = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "block")
    )
    labels = tile["label"].to_numpy().copy()
    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    offsets = lengths_to_offsets(sizes)
    is_peer = block_ids == tile["high"].to_numpy()
    peers = np.flatnonzero(is_peer)
    peer_codes = codes[np.repeat(is_peer, sizes)]
    peer_starts = lengths_to_offsets(sizes[peers])[:-1]
    shingle_mask = np.zeros(len(encoded.dictionary), np.int64)
    edges = []
    for row in np.flatnonzero(block_ids == tile["low"].to_numpy()):
        label_differs = labels[peers] != labels[row]
        if not label_differs.any():
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        shingle_mask[row_codes] = 1
        overlap = np.add.reduceat(shingle_mask.take(peer_codes), peer_starts)
        shingle_mask[row_codes] = 0
        matches = peers[label_differs & config.links(overlap, sizes[row], sizes[peers])]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[row]
        edges += [(nodes[row], peer) for peer in nodes[matches[first_indices]]]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "peer"]
    )


def _assign_group_representatives(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Join each component's smallest document key and row count back to its rows."""
    nodes = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.min("document").alias("first"),
            F.count("*").alias("n"),
        )
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    groups = nodes.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n").alias("group_rows")
    )
    node_groups = join_lookup(nodes, groups, ["root"], "inner")
    return join_lookup(sketches, node_groups, ["digest"]).select(
        "document",
        "n_shingles",
        F.coalesce("leader", "document").alias("leader"),
        F.coalesce("group_rows", F.lit(1)).alias("group_rows"),
    )
