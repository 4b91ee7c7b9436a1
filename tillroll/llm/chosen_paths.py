"""Trees for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node selects a MinHash permutation by hashing its path, then partitions its documents by
their minimum shingle under that permutation. Two documents take the same branch with probability
equal to their Jaccard similarity. A small enough node becomes a leaf, whose documents are compared
pairwise. Independent trees are added until a pair at the threshold shares a leaf with high
probability.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, xxhash64

from tillroll.llm.arrays import mix64
from tillroll.llm.tables import materialise
from tillroll.llm.text import GOLDEN_RATIO_64, to_utf8_buffer
from tillroll.operators.joins import lookup_join

NUM_PERMUTATIONS = 256

_MEMBER_COLUMNS = ("group", "id", "size")


@dataclass(frozen=True)
class Forest:
    """The tree count, the depths at which node sizes are checked, and the candidate pair filter.

    A pair passes the filter if its sketches, which keep one byte of each MinHash value, match in
    at least ``min_agreement`` positions.
    """

    trees: int
    depths: tuple[int, ...]
    min_agreement: int

    @classmethod
    def for_recall(
        cls, threshold: float, max_miss_rate: float, depths: tuple[int, ...]
    ) -> "Forest":
        """Return the smallest forest with a miss rate of at most ``max_miss_rate`` at ``threshold``.

        Assumes the worst case, where a pair must share a path down to the maximum depth. The trees
        share permutations, so the probability is summed over the number of matching MinHash values.
        """
        probabilities = [
            math.comb(NUM_PERMUTATIONS, matches)
            * threshold**matches
            * (1 - threshold) ** (NUM_PERMUTATIONS - matches)
            for matches in range(NUM_PERMUTATIONS + 1)
        ]
        min_agreement = sum(
            cdf <= max_miss_rate / 4 for cdf in accumulate(probabilities)
        )

        def compute_miss_rate(trees: int) -> float:
            return sum(
                probability
                * (
                    1
                    if matches < min_agreement
                    else (1 - (matches / NUM_PERMUTATIONS) ** depths[-1]) ** trees
                )
                for matches, probability in enumerate(probabilities)
            )

        if not min_agreement or max_miss_rate <= 0:
            raise ValueError(f"No forest is that sure of a similarity of {threshold}")
        return cls(
            next(
                trees for trees in count(1) if compute_miss_rate(trees) <= max_miss_rate
            ),
            depths,
            min_agreement,
        )

    def paths(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the node id of each document in each tree at each configured depth."""
        nodes = np.tile(
            mix64(np.arange(1, self.trees + 1, dtype=np.uint64)), (len(minhashes), 1)
        )
        levels = []
        for _ in range(self.depths[-1]):
            selected = np.take_along_axis(
                minhashes, (nodes % NUM_PERMUTATIONS).astype(np.intp), axis=1
            )
            nodes = mix64(nodes * GOLDEN_RATIO_64 + selected)
            levels.append(nodes)
        return np.stack([levels[depth - 1] for depth in self.depths], axis=2).view(
            np.int64
        )

    def likely_similar(self, sketches: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the sketch pairs that meet ``min_agreement``."""
        rows = np.frombuffer(to_utf8_buffer(sketches)[0], np.uint8).reshape(
            -1, NUM_PERMUTATIONS
        )
        if len(rows) <= 32:
            return np.count_nonzero(rows[:, None] == rows, axis=2) >= self.min_agreement
        match_counts = np.zeros((len(rows), len(rows)), np.uint16)
        for columns in np.split(np.ascontiguousarray(rows.T), 2):
            partial_counts = np.zeros(match_counts.shape, np.uint8)
            for column in columns:
                partial_counts += (column[:, None] == column).view(np.uint8)
            match_counts += partial_counts
        return match_counts >= self.min_agreement


def build_sketches(minhashes: np.ndarray) -> list[bytes]:
    """Keep one byte of each MinHash value. Equal values still match, so recall is not reduced."""
    return [row.tobytes() for row in (minhashes >> 1).astype(np.uint8)]


def assign_leaves(doc_paths: DataFrame, num_levels: int, leaf_size: int) -> DataFrame:
    """Return the ``group``, ``id`` and ``size`` for each document in each non-singleton leaf.

    ``doc_paths`` has one row per document and tree, with its ``path`` of nodes. Nodes at the last
    level are leaves regardless of size.
    """
    leaf_dfs = []
    for level in range(num_levels):
        doc_paths = doc_paths.select(
            "id",
            col("path")[0].alias("node"),
            F.slice("path", 2, num_levels).alias("path"),
        )
        shared_nodes = materialise(_summarise_nodes(doc_paths).filter(col("size") > 1))
        members = materialise(lookup_join(doc_paths, shared_nodes, "node").drop("node"))
        is_leaf = (col("size") <= leaf_size) | lit(level == num_levels - 1)
        leaf_dfs.append(members.filter(is_leaf).select(*_MEMBER_COLUMNS))
        doc_paths = members.filter(~is_leaf)
    return reduce(DataFrame.union, leaf_dfs).distinct()


def prune_oversized_leaves(
    oversized_leaves: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    leaf_size: int,
) -> DataFrame:
    """Reassign documents that are in oversized leaves only because of shared boilerplate.

    ``shingle_sets`` has the ``id`` and ``shingles`` of the leaf members. The threshold limits how
    many of a document's shingles a matching document can lack. A document with more rare shingles
    than that must share one with each of its matches, so it can instead be partitioned into small
    leaves by its rare shingles.
    """
    doc_shingles = shingle_sets.select(
        "id", xxhash64("shingles").alias("set"), "shingles"
    )
    doc_shingles = materialise(doc_shingles).select(
        "id", "set", explode("shingles").alias("node")
    )
    rare_shingles = materialise(
        _summarise_nodes(doc_shingles).filter(col("size") <= leaf_size)
    )
    members = materialise(
        lookup_join(doc_shingles, rare_shingles, "node", "left").drop("node")
    )
    common_count = count_if(col("size").isNull())
    total_count = F.count("*")
    should_retain = (
        threshold.denominator * common_count >= threshold.numerator * total_count
    )
    retained_docs = (
        members.groupBy("id", "set").agg(should_retain.alias("stays")).filter("stays")
    )
    small_leaves = members.filter(col("size") > 1).select(*_MEMBER_COLUMNS).distinct()
    return small_leaves.unionByName(
        oversized_leaves.join(retained_docs, "id", "left_semi")
    )


def _summarise_nodes(members: DataFrame) -> DataFrame:
    """Compute each node's ``size`` and a ``group`` hash shared by nodes with the same documents."""
    size = F.count("*")
    id_hash_sum = F.sum(xxhash64("id").cast("decimal(20)"))
    return members.groupBy("node").agg(
        size.alias("size"), xxhash64(size, id_hash_sum).alias("group")
    )
