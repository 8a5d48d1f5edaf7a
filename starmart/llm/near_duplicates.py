"""Near-duplicate detection using fast similarity sketches, LSH banding and verification on the full shingle sets.

Documents whose sketches match in a band share a *bucket*. All pairs in a bucket are resolved without enumerating them:

1. Identical shingle sets are deduplicated to one representative.
2. Each representative is verified against one *pivot*, the most central member of its buckets. This connects a
   typical cluster of edited copies with one comparison per member, regardless of cluster size.
3. Buckets that still span several components are *unresolved*. A member can only match outside its component if
   enough of its shingles occur in other components, which filters out documents that only share a passage.
4. The remaining candidates are partitioned into tiles of bounded size. A task compares all sets in a tile using
   matrix products and returns a spanning forest.

Only the last step is quadratic, for groups whose members are all similar but mostly just below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.llm.arrays import RaggedArray, factorize
from starmart.llm.components import connected_components, find_component_roots
from starmart.llm.sketches import band_keys, shingle_sets, similarity_sketches
from starmart.llm.tasks import (
    map_chunks,
    materialise,
    materialise_and_count,
    materialise_distinct,
    select_id_and_text,
)
from starmart.operators.joins import lookup

# Fixed weight added to each document's shingle count when sizing blocks. It bounds the number of pairs per tile.
_DOCUMENT_WEIGHT = 500
_DOCUMENT_OVERHEAD = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent``. A pair with similarity s shares no bucket with probability at most about
    (1 - s^band_size)^bands, or one in eight million at the threshold with the defaults. ``block_weight`` only affects
    how the work is partitioned.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 5
    block_weight: int = 600_000

    def holds(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the connected component, and only that document is kept. Shingles are
    compared by 64-bit hashes. Texts are never truncated; a null text or one without words matches nothing. Rows with
    the same id are treated as one document, with the largest set size and smallest component id of its texts. Rows
    with a null id are dropped. Other columns are ignored, and an empty input gives an empty result.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    signatures = materialise(_compute_signatures(texts, config))
    non_empty = signatures.filter(col("n_shingles") > 0)
    distinct_sets = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("node"), first("buckets").alias("buckets")
    )
    components = _cluster_candidates(
        texts, materialise(_find_candidates(distinct_sets)), config
    )

    clustered = lookup(non_empty, distinct_sets.drop("buckets"), ["digest"]).join(
        components, "node", "left"
    )
    empty_docs = signatures.filter(col("n_shingles") == 0)
    return (
        clustered.select(
            "doc_id", "n_shingles", coalesce("root", "node").alias("component_id")
        )
        .union(empty_docs.select("doc_id", "n_shingles", "doc_id"))
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("component_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping all columns of the document with the smallest id in each near-duplicate group.

    Among rows with the same id, only the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, config)
    duplicate_ids = materialise(groups.filter(~col("kept")).select("doc_id"))
    docs_with_id = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(col("row.text").asc_nulls_last())
    )
    first_rows = docs_with_id.withColumn("place", row_number).filter(col("place") == 1)
    return (
        first_rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_chunk_signatures(chunk: pa.RecordBatch) -> list:
        sets = shingle_sets(chunk["text"], config.shingle_words)
        keys = band_keys(
            similarity_sketches(sets, config.bands * config.band_size), config.bands
        )
        return [
            chunk["doc_id"],
            sets.sizes,
            _hash_shingle_sets(sets),
            keys.to_lists(np.int64),
        ]

    return map_chunks(
        texts,
        compute_chunk_signatures,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_chunk_shingles(chunk: pa.RecordBatch) -> list:
        sets = shingle_sets(chunk["text"], config.shingle_words)
        return [
            chunk["doc_id"],
            sets.sizes,
            _hash_shingle_sets(sets),
            sets.to_lists(np.int64),
        ]

    return map_chunks(
        texts,
        compute_chunk_shingles,
        "node long, n_shingles long, digest binary, shingles array<long>",
    )


def _hash_shingle_sets(sets: RaggedArray) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]


def _find_candidates(distinct_sets: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket, its shared ``buckets`` and their total size as ``centrality``."""
    members = distinct_sets.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    return (
        lookup(members, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )


def _cluster_candidates(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components ``(node, root)`` formed by the verified edges between candidates."""
    # The ids grow with the corpus but are small per partition, so a shuffle hash join avoids sorting texts or sets.
    candidate_texts = texts.join(
        candidates.select(col("node").alias("doc_id")).hint("shuffle_hash"),
        "doc_id",
        "left_semi",
    )
    sets = materialise_distinct(
        _compute_shingle_sets(candidate_texts, config), ["node", "digest"]
    )
    components = connected_components(_find_pivot_edges(candidates, sets, config))

    members = candidates.join(components, "node", "left").select(
        "node",
        coalesce("root", "node").alias("component"),
        explode("buckets").alias("bucket"),
    )
    unresolved, count = materialise_and_count(
        _filter_cross_component_keys(members, "bucket")
    )
    if count:
        overlap_candidates, count = materialise_and_count(
            _filter_by_shingle_overlap(unresolved, sets, config)
        )
    if not count:
        return components
    bucket_groups = materialise(
        _group_connected_buckets(unresolved, overlap_candidates)
    )
    # Materialise here, because a task running two consecutive Python UDFs would need two Python workers.
    tile_edges = materialise(
        _find_tile_edges(
            _assign_tiles(bucket_groups, overlap_candidates, config), config
        )
    )
    return connected_components(components.union(tile_edges))


def _find_pivot_edges(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    members = candidates.select(
        "node", "centrality", explode("buckets").alias("bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("best")
    )
    pairs = (
        lookup(members, pivots, ["bucket"], "inner")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
        .filter(col("node") != col("pivot"))
    )
    pivot_sets = sets.select("node", "n_shingles", "shingles").toDF(
        "pivot", "pivot_size", "pivot_shingles"
    )
    intersection_size = F.size(array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    # Bind the intersection size to a lambda variable so it is evaluated once, although the predicate uses it twice.
    is_match = exists(
        array(intersection_size),
        lambda size: config.holds(size, col("n_shingles") + col("pivot_size")),
    )
    return (
        pairs.join(sets, "node")
        .join(pivot_sets, "pivot")
        .filter(is_match)
        .select("node", "pivot")
    )


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one ``component``."""
    key_flags = rows.groupBy(key).agg(
        (F.min("component") != F.max("component")).alias("spans")
    )
    return lookup(rows, key_flags.filter("spans").select(key), [key], "inner")


def _filter_by_shingle_overlap(
    unresolved: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return unresolved members that share enough shingles with other components to match, along with those shingles."""
    group_cols = ["node", "component", "n_shingles", "variant"]
    occurrences = (
        sets.join(
            unresolved.select("node", "component").distinct().hint("shuffle_hash"),
            "node",
        )
        .withColumn("variant", xxhash64("digest"))
        .select(*group_cols, explode("shingles").alias("shingle"))
    )
    return (
        _filter_cross_component_keys(occurrences, "shingle")
        .groupBy(*group_cols)
        .agg(collect_list("shingle").alias("shingles"))
        .filter(
            100 * F.size("shingles").cast("long")
            >= config.min_percent * col("n_shingles")
        )
        .drop("variant")
    )


def _group_connected_buckets(unresolved: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``node``, ``component``, ``weight`` and ``family``, the id of a group connected by unresolved buckets.

    Comparing a whole group at once avoids shuffling each candidate's shingle set to every one of its buckets.
    """
    members = unresolved.join(candidates, "node", "left_semi")
    min_nodes = members.groupBy("bucket").agg(F.min("node").alias("first"))
    group_roots = connected_components(
        lookup(members, min_nodes, ["bucket"], "inner").select("node", "first")
    )
    weighted = candidates.select(
        "node", "component", (F.size("shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    return weighted.join(group_roots, "node", "left").select(
        *weighted.columns, coalesce("root", "node").alias("family")
    )


def _assign_tiles(
    bucket_groups: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Hash candidates into blocks and replicate each to every tile ``(family, low, high)`` that includes its block.

    A group's largest component by weight, its core, gets the last blocks. Core blocks are never paired with each other
    because they are already connected, so a few outliers around a huge component cost time linear in its size.
    """
    component_weights = bucket_groups.groupBy("family", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("family").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight") / config.block_weight).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / config.block_weight).alias(
            "outer_blocks"
        ),
    )
    in_core = col("component") == col("core")
    node_hash = xxhash64("node")
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    block_assignments = lookup(
        bucket_groups, layouts.filter(n_outer > 0), ["family"], "inner"
    ).select(
        "node",
        "family",
        when(in_core, n_outer + pmod(node_hash, n_core))
        .otherwise(pmod(node_hash, n_outer))
        .alias("block"),
        when(in_core, n_outer).otherwise(n_outer + n_core).alias("partners"),
    )
    return (
        candidates.join(block_assignments, "node")
        .withColumn(
            "partner",
            explode(array_remove(sequence(lit(0), col("partners") - 1), col("block"))),
        )
        .select(
            "family",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            "component",
            "n_shingles",
            "shingles",
        )
    )


def _find_tile_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_spanning_forest(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        overlaps = _intersection_sizes(
            RaggedArray.of_lists(tile["shingles"].combine_chunks())
        )
        is_match = np.array(
            [
                config.holds(row.astype(np.int64), size + sizes)
                for row, size in zip(overlaps, sizes)
            ]
        )
        left, right = np.nonzero(is_match & (components[:, None] < components))
        return pa.table(
            list(find_component_roots(components[left], components[right])),
            ["node", "root"],
        )

    return tiles.groupBy("family", "low", "high").applyInArrow(
        compute_spanning_forest, "node long, root long"
    )


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute exact pairwise intersection sizes by multiplying column slices of the sets' incidence matrix."""
    distinct, columns = factorize(sets.values)
    order = np.argsort(columns, kind="stable")
    rows, columns = sets.rows()[order], columns[order]
    split_points = np.searchsorted(
        columns, np.arange(_DOCUMENT_OVERHEAD, len(distinct), _DOCUMENT_OVERHEAD)
    )
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for slice_rows, slice_columns in zip(
        np.split(rows, split_points), np.split(columns, split_points)
    ):
        unique_rows, row_indices = np.unique(slice_rows, return_inverse=True)
        incidence = np.zeros(
            (len(unique_rows), min(len(distinct), _DOCUMENT_OVERHEAD)), np.float32
        )
        incidence[row_indices, slice_columns % _DOCUMENT_OVERHEAD] = 1
        overlaps[np.ix_(unique_rows, unique_rows)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return overlaps
