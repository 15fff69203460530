"""Distributed connected components for graphs whose edges do not fit on one machine.

Implements the randomised contraction of Bögeholz, Brand and Todor, "In-database connected component analysis"
(2020). As an optimisation, each task first contracts the components formed by its local edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.corpus import checkpoint
from reelhouse.llm.tasks import Columns, Slices, map_slices
from reelhouse.operators.joins import lookup_join

_EDGE_SLICE_BYTES = 16 << 20


def min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node id for each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``left``, ``right``) with a representative node of its ``component``.

    Each iteration merges every node with a nearby one, so the expected iteration count is logarithmic in the size
    of the largest component, regardless of topology. Partial aggregation handles skew from high-degree nodes.
    """
    mappings = []
    edges = checkpoint(edges.select("left", "right").distinct())
    while not mappings or not edges.isEmpty():
        contract_locally = partial(_local_components, seed=len(mappings))
        candidates = map_slices(
            edges,
            contract_locally,
            "node long, root long, rank long",
            _EDGE_SLICE_BYTES,
        )
        mappings.append(
            checkpoint(
                candidates.groupBy("node").agg(
                    F.min_by("root", "rank").alias("component")
                )
            )
        )
        for endpoint in ("left", "right"):
            edges = lookup_join(
                edges, mappings[-1].toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        endpoint_cols = ["new_left", "new_right"]
        contracted = edges.select(
            F.least(*endpoint_cols).alias("left"),
            F.greatest(*endpoint_cols).alias("right"),
        )
        edges = checkpoint(
            contracted.filter(F.col("left") != F.col("right")).distinct()
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _local_components(batches: Slices, seed: int) -> Iterator[Columns]:
    """Yield each node's candidate root: the lowest-ranked node reachable within the same batch of edges."""
    hash_multiplier = np.random.default_rng(seed).integers(2**62) * 2 + 1
    for batch in batches:
        endpoints = np.concatenate(
            [batch["left"].to_numpy(), batch["right"].to_numpy()]
        )
        ranks, first_indices, local_ids = np.unique(
            endpoints * hash_multiplier, return_index=True, return_inverse=True
        )
        roots = min_reachable_nodes(
            local_ids[: len(batch)], local_ids[len(batch) :], len(ranks)
        )
        yield [endpoints[first_indices], endpoints[first_indices][roots], ranks[roots]]
