"""In-memory and distributed connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from tillroll.llm.batches import Batches, coalesce_batches, numbers
from tillroll.llm.tables import materialise
from tillroll.operators.joins import lookup_join

# About 100 MB of working arrays.
LINKS_PER_TASK = 1_000_000

_LINKS_SCHEMA = "id bigint, root bigint"
_LINK_BYTES = 16


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``id`` to its smallest reachable id as ``root``, given ``(id, root)`` edges.

    The smallest id in a component has no output row. In each iteration, tasks contract their edges
    into stars, then pointer jumping redirects every edge to its root's root, halving long chains.
    Edges are partitioned by ``id``, so a high-degree root is spread across tasks to avoid skew.
    """

    def contract_edges(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, 2 * _LINK_BYTES * links_per_task):
            ids, endpoints = np.unique(
                np.concatenate(numbers(batch, "id", "root")), return_inverse=True
            )
            roots = ids[find_component_roots(len(ids), *endpoints.reshape(2, -1))]
            yield pa.record_batch(
                [ids[ids != roots], roots[ids != roots]], ["id", "root"]
            )

    edges = materialise(
        edges.select("id", "root").mapInArrow(contract_edges, _LINKS_SCHEMA)
    )
    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        stars = materialise(
            edges.repartition(num_partitions, "id").mapInArrow(
                contract_edges, _LINKS_SCHEMA
            )
        )
        if num_partitions == 1:
            # All edges were contracted in a single batch, so the result is final.
            return stars
        parents = stars.groupBy(col("id").alias("root")).agg(
            F.min("root").alias("higher")
        )
        with_parents = lookup_join(stars, parents, "root", "left")
        edges = materialise(
            with_parents.groupBy("id", coalesce("higher", "root").alias("root")).agg(
                bool_or(col("higher").isNotNull()).alias("moved")
            )
        )
        not_converged = (count("*") > 1) | bool_or("moved")
        if (
            not edges.groupBy("id")
            .agg(not_converged.alias("open"))
            .filter("open")
            .count()
        ):
            return edges.drop("moved")
        edges = edges.drop("moved")
