"""Distributed connected components for graphs that may not fit on a single machine.

The algorithm alternates two steps. Local contraction replaces each partition's edges with stars rooted at the smallest
id of each local component. Pointer jumping then uses a join to repoint every edge from its parent to its grandparent.
The first step resolves most components immediately, and the second halves the depth of the rest. High-degree roots are
never collected into one task: edges are partitioned by child node, and adaptive query execution can split a skewed join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starmart.llm.tasks import map_batches, materialise, materialise_and_count

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root node ids of an edge list and the root (smallest id) of each one's component."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = indices[: len(left)], indices[len(left) :]
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    is_non_root = ids[root] != ids
    return ids[is_non_root], ids[root[is_non_root]]


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest id in its component.

    ``links`` is an edge list with two non-null id columns. Edge direction, duplicates and self-loops are ignored.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, buffer)) > 2 * links_per_task:
                yield _find_roots_in_batches(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield _find_roots_in_batches(buffer)

    def contract_edges(edges: DataFrame) -> tuple[DataFrame, int]:
        return materialise_and_count(
            map_batches(edges, contract_partition, "node long, root long")
        )

    links, num_edges = contract_edges(links)
    while num_edges:
        num_partitions = math.ceil(num_edges / links_per_task)
        links, num_edges = contract_edges(
            links.repartition(num_partitions, "node")
            if num_partitions > 1
            else links.coalesce(1)
        )
        if num_partitions == 1:
            break
        parents, num_nodes = materialise_and_count(
            links.groupBy("node").agg(F.min("root")).toDF("root", "higher")
        )
        with_grandparents = materialise(links.join(parents, "root", "left"))
        if (
            num_nodes == num_edges
            and with_grandparents.filter(col("higher").isNotNull()).isEmpty()
        ):
            break
        links = with_grandparents.select(
            "node", coalesce("higher", "root").alias("root")
        )
    return links


def _find_roots_in_batches(
    batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    return find_component_roots(
        *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
    )
