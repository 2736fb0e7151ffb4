"""Near-duplicate clustering with BagMinHash LSH and exact weighted Jaccard verification.

1. Documents with the same bag of shingles are collapsed into one node.
2. Nodes with the same band hash share an LSH bucket. Each is verified against the bucket's leader
   (its smallest node), and the resulting edges form connected components. This resolves a large
   cluster of near duplicates in linear time.
3. If a bucket's remaining nodes still span several components, those outside its heaviest component
   are verified against the rest, so no pair that shares a bucket is missed.

Verification uses an inverted index on tiles (block pairs) of bounded size and returns only edges
that merge two components. Candidate pairs are never materialized as rows.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline_outer,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidegauge.errors import InputError
from tidegauge.folders import materialize
from tidegauge.llm.bag_minhash import (
    Bags,
    hash_bands,
    build_shingle_bags,
    compute_signatures,
)
from tidegauge.llm.distributed import connected_components, count_by_key, salted_join
from tidegauge.llm.documents import document_key, pack_rows_with_key, sanitize_text
from tidegauge.llm.tasks import (
    list_array,
    concat_ranges,
    run_start_mask,
    sliced_udf,
    struct_array,
)

_SKETCH_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    LSH misses a pair with similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``:
    3e-6 at 0.8 and 4e-13 at 0.9 with the defaults. A tile holds two blocks of about
    ``block_shingles`` shingles, which bounds task memory without affecting the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 200_000

    def __post_init__(self):
        sizes = (self.shingle_words, self.bands, self.band_rows, self.block_shingles)
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise InputError(
                "The threshold must lie in (0, 1], and every size be at least 1."
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A cluster is a connected component of the similarity graph, identified by its smallest id (nulls
    last). Exactly one row per cluster is kept, even if the input has duplicate rows. Words are not
    normalized. A text shorter than a shingle is treated as a single shingle, so null, empty and
    blank texts form one cluster.
    """
    sketches, nodes, roots = _build_clusters(docs, settings)
    nodes = nodes.join(roots, "node", "left").select(
        "bag",
        col("uses").alias("n_rows"),
        "first",
        coalesce("root", "node").alias("root"),
    )
    nodes = materialize(nodes, "rooted-bags")
    size = F.sum("n_rows").alias("size")
    canonical = F.min("first").alias("keeper")
    nodes = salted_join(
        nodes, count_by_key(nodes, "root", size, canonical), "root", ["bag"]
    )
    nodes = materialize(
        nodes.selectExpr("bag", "n_rows AS uses", "size", "keeper"), "bags"
    )
    return salted_join(sketches.select("bag", "place"), nodes, "bag", ["place"]).select(
        "place.key.doc_id",
        col("keeper.key.doc_id").alias("class_id"),
        col("size").alias("class_size"),
        (col("place") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster, preserving all columns."""
    _, nodes, roots = _build_clusters(docs, settings)
    canonical_keys = nodes.join(roots, "node", "left_anti").select("first.key")
    first_row = min_by("row", col("row").dropFields("text").cast("string"))
    rows = pack_rows_with_key(docs).groupBy("key").agg(first_row.alias("row"))
    return rows.join(canonical_keys, "key").select("row.*")


def _build_clusters(
    docs: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, ...]:
    """Return row sketches, one node per distinct bag in document order, and component roots."""
    sketch_udf = sliced_udf(
        docs.sparkSession,
        partial(_compute_sketches, settings=settings),
        "bag binary, weight bigint, buckets array<bigint>",
        _SKETCH_BATCH_BYTES,
    )
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    row_key = struct("key", monotonically_increasing_id().alias("row"))
    sketches = texts.select("key", sketch_udf("text").alias("sketch"))
    sketches = materialize(
        sketches.select(row_key.alias("place"), "sketch.*"), "sketches"
    )
    bag_aggs = (first(name).alias(name) for name in ("weight", "buckets"))
    nodes = count_by_key(
        sketches, "bag", F.min("place").alias("first"), *bag_aggs
    ).orderBy("first")
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "bag-nodes"
    )

    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = count_by_key(
        node_buckets, "bucket", F.min("node").alias("leader")
    ).filter("uses > 1")
    members = salted_join(
        node_buckets, materialize(buckets, "buckets"), "bucket", ["node"]
    )
    members = materialize(members.filter("node != leader"), "bucket-members")

    candidates = members.select(
        explode(F.array("node", "leader")).alias("node")
    ).distinct()
    candidates = nodes.join(candidates, "node").select("node", "weight", "first.key")
    texts = texts.dropDuplicates(["key"]).join(candidates, "key")
    texts = materialize(texts.select("node", "weight", "text"), "candidate-texts")
    return sketches, nodes, bucket_components(members, texts, settings)


def bucket_components(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return connected components (``node``, ``root``) of the matching nodes that share a bucket.

    ``members`` lists every ``node`` in a ``bucket`` except the first, which is its ``leader``;
    ``uses`` is the bucket size. ``texts`` holds each node's ``text`` and ``weight``.
    """
    leader_groups = members.select(
        col("leader").alias("group"), explode(F.array("node", "leader")).alias("node")
    ).distinct()
    leader_groups = leader_groups.withColumns(
        {"label": col("node"), "side": (col("node") == col("group")).cast("bigint")}
    )
    roots = connected_components(
        _verify_candidates(
            _assign_blocks(leader_groups, texts, settings), texts, settings
        )
    )

    # Deduplicate buckets with identical members by using a hash of the members as the group id.
    remaining = members.filter("uses > 2").select("bucket", "node")
    group_ids = count_by_key(
        remaining, "bucket", bit_xor(xxhash64("node")).alias("group")
    )
    remaining = salted_join(remaining, group_ids, "bucket", ["node"])
    label = coalesce("root", "node")
    remaining = remaining.select("group", "node").distinct().join(roots, "node", "left")
    remaining = remaining.select(
        "group", "node", label.alias("label"), label.alias("side")
    )
    blocks = _assign_blocks(remaining, texts, settings)
    max_probe_blocks = blocks.agg(F.max("n_probing")).first()[0]
    if max_probe_blocks is None:
        return roots
    if max_probe_blocks > 1:
        pruned = _prune_unmatchable_nodes(
            blocks.filter("n_probing > 1"), texts, settings
        )
        remaining = (
            blocks.filter("n_probing = 1").unionByName(pruned).select(remaining.columns)
        )
        blocks = _assign_blocks(remaining, texts, settings)
    edges = materialize(_verify_candidates(blocks, texts, settings), "late-links")
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _assign_blocks(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Hash-partition the nodes of each ``group`` with more than one ``side`` into blocks.

    Nodes on the heaviest side need not be compared with each other. All other nodes go to the probe
    blocks, the first ``n_probing`` of the group's ``n_blocks``.
    """
    members = materialize(
        members.join(texts.select("node", "weight"), "node"), "group-nodes"
    )
    side_stats = members.groupBy("group", "side").agg(
        count("*").alias("n"), F.sum("weight").alias("w")
    )
    heaviest = F.max(struct("w", "side", "n"))

    def count_blocks(weight: Column, n_nodes: Column) -> Column:
        return least(ceil(weight / settings.block_shingles), n_nodes)

    groups = side_stats.groupBy("group").agg(
        F.sum("n").alias("uses"),
        heaviest["side"].alias("heaviest"),
        count_blocks(F.sum("w") - heaviest["w"], F.sum("n") - heaviest["n"]).alias(
            "n_probing"
        ),
        count_blocks(heaviest["w"], heaviest["n"]).alias("n_resting"),
    )
    block_id = when(
        col("side") == col("heaviest"),
        col("n_probing") + pmod(xxhash64("node"), "n_resting"),
    ).otherwise(pmod(xxhash64("node"), "n_probing"))
    blocks = salted_join(
        members, groups.filter("n_probing > 0"), "group", ["node"]
    ).select(
        *members.columns,
        block_id.alias("block"),
        "n_probing",
        (col("n_probing") + col("n_resting")).alias("n_blocks"),
    )
    return materialize(blocks, "group-blocks")


def _verify_candidates(
    blocks: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare each probe block with its group's other blocks and return edges between labels."""
    is_probe = col("block") < col("n_probing")
    n_partners = when(is_probe, col("n_blocks")).otherwise(col("n_probing"))
    partner = explode(array_remove(sequence(lit(0), n_partners - 1), col("block")))
    tile_id = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    tile_rows = blocks.withColumn("partner", partner).select(
        "node", "label", "weight", is_probe.alias("probing"), tile_id.alias("tile")
    )
    n_batches = math.ceil(
        (tile_rows.agg(F.sum("weight")).first()[0] or 1) / settings.block_shingles
    )
    node_texts = count_by_key(tile_rows, "node").join(
        texts.select("node", "text"), "node"
    )
    return (
        salted_join(tile_rows, node_texts, "node", ["tile"])
        .select("tile", "node", "label", "probing", "text")
        .groupBy(pmod("tile", lit(n_batches)))
        .applyInArrow(
            lambda batch: _verify_tiles(batch, settings), "node bigint, other bigint"
        )
    )


def _prune_unmatchable_nodes(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop nodes that share too little shingle weight with other components to reach the threshold.

    The filter is exact and runs in linear time. It empties large buckets of unrelated documents
    that only share a passage, which would otherwise produce a quadratic number of tiles.
    """
    shingle_udf = sliced_udf(
        texts.sparkSession,
        partial(_build_shingle_lists, shingle_words=settings.shingle_words),
        "array<struct<shingle:bigint, count:bigint>>",
    )
    shingles = texts.join(members.select("node", "label").distinct(), "node")
    shingles = shingles.select(
        "node", "label", "weight", inline_outer(shingle_udf("text"))
    )
    shared = count_by_key(
        shingles, "shingle", (F.min("label") < F.max("label")).alias("shared")
    )
    shared = materialize(shared.filter("shared"), "shared-shingles")
    matchable_nodes = (
        salted_join(shingles, shared, "shingle", ["node"])
        .groupBy("node")
        .agg((F.sum("count") / first("weight")).alias("share"))
        .filter(col("share") >= settings.threshold)
    )
    return members.join(matchable_nodes, "node", "left_semi")


def _compute_sketches(texts: pa.Array, settings: NearDuplicateSettings) -> pa.Array:
    bags = build_shingle_bags(texts, settings.shingle_words)
    bucket_keys = hash_bands(
        compute_signatures(bags, settings.bands * settings.band_rows), settings.bands
    )
    elements = np.column_stack((bags.shingle, bags.weight.view(np.uint64)))
    digests = [
        xxhash.xxh3_128_digest(elements[a:b])
        for a, b in itertools.pairwise(bags.bounds)
    ]
    return struct_array(
        bag=pa.array(digests, pa.binary()),
        weight=bags.totals,
        buckets=list_array(np.full(len(texts), settings.bands), bucket_keys.ravel()),
    )


def _build_shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    bags = build_shingle_bags(texts, shingle_words)
    elements = struct_array(shingle=bags.shingle.view(np.int64), count=bags.weight)
    return list_array(np.diff(bags.bounds), elements)


def _verify_tiles(tile_rows: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    tile_rows = tile_rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    texts = tile_rows["text"].combine_chunks().dictionary_encode()
    bags = build_shingle_bags(texts.dictionary, settings.shingle_words)
    codes = texts.indices.to_numpy()
    tile_ids, labels, is_probe = (
        tile_rows[name].to_numpy() for name in ("tile", "label", "probing")
    )
    edges = [
        edge
        for a, b in itertools.pairwise(
            [*np.flatnonzero(run_start_mask(tile_ids)), len(tile_ids)]
        )
        for edge in _tile_links(
            bags.take(codes[a:b]), labels[a:b], is_probe[a:b], settings.threshold
        )
    ]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": src, "other": dst})


def _tile_links(
    bags: Bags, labels: np.ndarray, is_probe: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges that connect the labels of probe bags and their matches."""
    by_shingle = np.argsort(bags.shingle)
    shingles, weights, bag_idx = (
        array[by_shingle] for array in (bags.shingle, bags.weight, bags.owner)
    )
    totals, labels = bags.totals, labels.copy()
    for probe in np.flatnonzero(is_probe):
        if (labels == labels[probe]).all():
            return
        probe_slice = slice(bags.bounds[probe], bags.bounds[probe + 1])
        starts = np.searchsorted(shingles, bags.shingle[probe_slice])
        counts = np.searchsorted(shingles, bags.shingle[probe_slice], "right") - starts
        postings = concat_ranges(starts, counts)
        min_weights = np.minimum(
            weights[postings], np.repeat(bags.weight[probe_slice], counts)
        )
        overlap = np.bincount(bag_idx[postings], min_weights, len(labels))
        matched = np.unique(
            labels[overlap / (totals + totals[probe] - overlap) >= threshold]
        )
        yield from ((label, matched[0]) for label in matched[1:])
        labels[np.isin(labels, matched)] = matched[0]
