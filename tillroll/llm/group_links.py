"""Link similar members within groups of any size.

Only connectivity is needed, so a task emits one edge per member rather than all pairs. A group too
large for one task is split into blocks, and a few *pivots* are replicated to every block: the most
central member and a random sample. Members that reach the best pivot are then known to be
connected, which resolves a large cluster of near-duplicates in linear time. Only the remaining
members are compared with every block. No connections are lost.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.batches import map_groups, numbers
from tillroll.llm.tables import materialise
from tillroll.operators.joins import lookup_join

# Maps member contents to a boolean pairwise similarity matrix.
SimilarityFunction = Callable[[pa.Array], np.ndarray]

_NUM_PIVOTS = 16


def link_within_groups(
    members: DataFrame, similarity_fn: SimilarityFunction
) -> DataFrame:
    """Return (``id``, ``root``) edges with the same connected components as the similarity graph.

    ``members`` has the columns ``group``, ``id``, ``contents``, ``centrality`` and ``load`` (the
    fraction of a block a member occupies). A task holds at most two blocks. Reads the input twice.
    """
    sizes = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"),
        F.count("*").alias("size"),
        max_by("id", "centrality").alias("centre"),
    )
    sized = lookup_join(
        members, materialise(sizes.filter(col("blocks") > 1)), "group", "left"
    )
    is_selected = (col("id") == col("centre")) | (_draw("size", "scout") < _NUM_PIVOTS)
    is_pivot = coalesce(is_selected, lit(False))
    assigned_block = coalesce(_draw("blocks", "block"), lit(0))
    blocks = when(is_pivot, _index_sequence(col("blocks"))).otherwise(
        array(assigned_block)
    )
    cells = sized.withColumns({"cell": explode(blocks), "follows": ~is_pivot})
    # In a split group, one row per member retains its contents for a possible second pass.
    is_pending = col("blocks").isNotNull() & (col("cell") == assigned_block)
    first_pass = materialise(
        _link_cells(cells.withColumn("pending", is_pending), similarity_fn)
    )

    pending = first_pass.filter("pending")
    links = first_pass.select("id", "root")
    if not pending.isEmpty():
        links = links.union(
            _link_cells(_remaining_cells(pending), similarity_fn).select("id", "root")
        )
    return links.filter(col("id") != col("root"))


def _remaining_cells(members: DataFrame) -> DataFrame:
    """Pair each block of members outside a group's largest component with every other block."""
    components = members.groupBy("group", "root").agg(F.sum("load").alias("load"))
    groups = components.groupBy("group").agg(
        max_by("root", struct("load", "root")).alias("main"),
        ceil(F.max("load")).alias("settled"),
        ceil(F.sum("load") - F.max("load")).alias("loose"),
    )
    in_main_component = col("root") == col("main")
    block = when(in_main_component, col("loose") + _draw("settled", "again")).otherwise(
        _draw("loose", "again")
    )
    n_blocks = col("loose") + col("settled")
    partner_blocks = _index_sequence(
        when(in_main_component, col("loose")).otherwise(n_blocks)
    )
    return (
        lookup_join(members, materialise(groups.filter(col("loose") > 0)), "group")
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .filter(col("block") != col("partner"))
        .withColumn(
            "cell", least("block", "partner") * n_blocks + greatest("block", "partner")
        )
        .withColumns({"follows": lit(True), "pending": lit(False)})
    )


def _link_cells(cells: DataFrame, similarity_fn: SimilarityFunction) -> DataFrame:
    """Set each row's ``root`` to the first reachable member of its cell, ordering pivots first."""

    def link_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        ids, pending = numbers(batch, "id", "pending")
        contents = batch.column("contents")
        roots = ids.copy()
        for start, end in pairwise(offsets.tolist()):
            if end - start > 1:
                roots[start:end] = ids[
                    start + _find_similarity_roots(similarity_fn(contents[start:end]))
                ]
        pending_contents = contents.take(pa.array(np.arange(len(ids)), mask=~pending))
        linked = batch.select(base_cols).append_column("contents", pending_contents)
        return linked.append_column("root", pa.array(roots)).filter(
            pending | (ids != roots)
        )

    base_cols = ["group", "id", "load", "pending"]
    schema = cells.select(
        *base_cols, "contents", col("id").alias("root")
    ).schema.toNullable()
    rows = cells.select(*base_cols, "contents", "cell", "follows")
    return map_groups(
        rows, ["group", "cell"], link_batch, schema, order=["follows", "id"]
    )


def _find_similarity_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    if adjacency[0].all():
        return np.zeros_like(roots)
    unvisited = np.count_nonzero(adjacency, axis=1) > 1
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _draw(count_col: str, salt: str) -> Column:
    """Return a salted hash bucket in ``[0, count_col)`` that is stable across task retries."""
    return pmod(xxhash64("group", "id", lit(salt)), col(count_col))


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)
