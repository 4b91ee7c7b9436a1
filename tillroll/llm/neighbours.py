"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all candidates onto the unit sphere, where a higher inner product with a
query means a smaller distance to it. Candidates and queries are partitioned into cells by nearest
pivot. Per-cell statistics give, for each cell of queries, an upper bound on the distance to the
k-th nearest candidate. A candidate is replicated only to the cells whose bound it can satisfy.
Tasks then compute exact integer scores for blocks of queries against blocks of candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges
from tillroll.llm.batches import (
    Batches,
    parse_arrow_schema,
    split_batches,
    numbers,
    with_computed_columns,
)
from tillroll.llm.tables import materialise
from tillroll.llm.training import collect_sample, uniform

MAX_PIVOTS = 1024

# Target number of vector components in one block of queries or candidates.
BLOCK_VALUES = 1 << 18

# Distances on the unit sphere are doubles. Bounds are widened by far more than the rounding error.
_TOLERANCE = 1e-5
_QUERY_BATCH_SIZE = 128

_MATCHES_SCHEMA = "query_id bigint, hash bigint, vec_id bigint, score bigint"


def quantise_embeddings(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with ``embedding`` quantised as ``floor(scale * x)``.

    The vector is null if the embedding is null, contains null, NaN or infinity, or overflows int64.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    vector = when(is_valid, transform(scaled, lambda x: floor(x)))
    return vectors.select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_pivots: int = MAX_PIVOTS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and a query
    never matches a row with its own id. Rows with a null id, vector or component are ignored.
    Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. Duplicate
    candidates count separately; duplicate queries are deduplicated.

    The pivots are a sample of at most ``max_pivots`` candidates. They never affect the result.
    """
    queries = _filter_valid_vectors(queries).distinct()
    candidates = materialise(_filter_valid_vectors(candidates))
    space = _Space.around(queries, candidates, max_pivots)
    queries = materialise(space.locate(queries, are_queries=True))
    candidates = materialise(space.locate(candidates, are_queries=False))
    routes = _Routes.plan(
        space, queries, candidates, k, max(1, block_values // space.dimensions)
    )
    schema = parse_arrow_schema(_MATCHES_SCHEMA)

    def score_blocks(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_top_matches(query_block, data_block, k, space.dimensions), schema
        )

    task_keys = ["pack", "query_block", "data_block"]
    query_groups = routes.deal(queries, are_queries=True).groupBy(*task_keys)
    candidate_groups = routes.deal(candidates, are_queries=False).groupBy(*task_keys)
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        score_blocks, _MATCHES_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Space:
    """The projection onto the unit sphere, and the projected pivots."""

    dimensions: int
    longest: float
    pivots: np.ndarray

    @classmethod
    def around(
        cls, queries: DataFrame, candidates: DataFrame, max_pivots: int
    ) -> "_Space":
        sq_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        max_size = F.max(F.size("vector"))
        count, dimensions, max_sq_norm = candidates.agg(
            F.count("*"), max_size, F.max(sq_norm)
        ).first()
        dimensions = max(1, dimensions or 0, queries.agg(max_size).first()[0] or 0)
        base_space = cls(
            dimensions, math.sqrt(max_sq_norm or 1), np.zeros((1, dimensions + 1))
        )
        n_pivots = min(max_pivots, math.isqrt(count) + 1)
        sample = collect_sample(
            candidates, uniform("vec_id", "vector") * count / n_pivots, n_pivots
        )
        if not len(sample):
            return base_space
        pivots = base_space.points(sample["vector"].combine_chunks(), False)
        return cls(dimensions, base_space.longest, np.unique(pivots, axis=0))

    def points(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions + 1).astype(np.float64)
        if are_queries:
            return points / np.maximum(np.linalg.norm(points, axis=1), 1)[:, None]
        points /= self.longest
        points[:, -1] = np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))
        return points

    def locate(self, df: DataFrame, are_queries: bool) -> DataFrame:
        """Add the index of the nearest pivot as ``cell``, and the ``distance`` to it."""

        def find_nearest_pivot(vectors: pa.Array) -> list:
            distances = _pairwise_distances(
                self.points(vectors, are_queries), self.pivots
            )
            return [distances.argmin(axis=1), distances.min(axis=1)]

        schema = "cell bigint, distance double"
        return with_computed_columns(
            df, schema, find_nearest_pivot, ["vector"], 1024 * self.dimensions
        )


@dataclass(frozen=True)
class _Routes:
    """The routing plan that assigns rows to tasks.

    Small query cells are merged into *packs* of about one block, so that a candidate is shuffled
    once per block of queries. For each pack and cell, ``needed_from`` is the distance from the
    pivot below which candidates are pruned. Packs and their candidates are hashed into blocks.
    """

    pack_of_cell: np.ndarray
    needed_from: np.ndarray
    query_blocks: np.ndarray
    data_blocks: np.ndarray

    @classmethod
    def plan(
        cls,
        space: _Space,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        block_rows: int,
    ) -> "_Routes":
        pivot_distances = _pairwise_distances(space.pivots, space.pivots)
        query_counts, query_radii = _compute_sizes_and_radii(
            queries, len(pivot_distances)
        )
        data_counts, data_radii = _compute_sizes_and_radii(
            candidates, len(pivot_distances)
        )

        # One of the nearest candidates may be the query itself, so k + 1 of them are needed.
        cells, distances = _find_nearest_to_pivots(candidates, k + 1)
        knn_bounds = np.full(len(pivot_distances), np.inf)
        if len(cells) > k:
            knn_bounds = query_radii + [
                np.partition(row[cells] + distances, k)[k] for row in pivot_distances
            ]
        min_distances = (
            pivot_distances - (query_radii + knn_bounds)[:, None] - _TOLERANCE
        )

        order = _nearest_neighbour_tour(pivot_distances)
        query_offsets = lengths_to_offsets(query_counts[order])[:-1]
        _, packs = np.unique(query_offsets // block_rows, return_inverse=True)
        pack_of_cell = packs[np.argsort(order)]
        needed_from = np.full((packs.max() + 1, len(pivot_distances)), np.inf)
        has_queries = query_counts > 0
        np.minimum.at(
            needed_from, pack_of_cell[has_queries], min_distances[has_queries]
        )
        sizes = (
            np.bincount(pack_of_cell, query_counts),
            (needed_from <= data_radii) @ data_counts,
        )
        n_blocks = [
            np.maximum(1, np.ceil(size / block_rows)).astype(np.int64) for size in sizes
        ]
        return cls(pack_of_cell, needed_from, *n_blocks)

    def deal(self, df: DataFrame, are_queries: bool) -> DataFrame:
        """Replicate each row to every task that needs it."""
        sides = [("query_block", self.query_blocks), ("data_block", self.data_blocks)]
        (own_col, own_blocks), (other_col, other_blocks) = sides[
            :: 1 if are_queries else -1
        ]

        def assign_blocks(batches: Batches) -> Batches:
            for batch in split_batches(
                batches, "vector", BLOCK_VALUES // len(self.needed_from)
            ):
                cell, distance, hashes = numbers(batch, "cell", "distance", "hash")
                if are_queries:
                    indices = np.arange(len(cell))
                    pack = self.pack_of_cell[cell]
                else:
                    pack, indices = np.nonzero(self.needed_from[:, cell] <= distance)
                data_cols = (
                    batch.select(["vec_id", "hash", "vector"]).take(indices).columns
                )
                routing_cols = [
                    pack,
                    hashes[indices] % own_blocks[pack],
                    other_blocks[pack],
                ]
                yield pa.record_batch(data_cols + routing_cols, names)

        names = ["vec_id", "hash", "vector", "pack", own_col, "others"]
        schema = ", ".join(
            f"{n} {'array<bigint>' if n == 'vector' else 'bigint'}" for n in names
        )
        # The hash determines a row's block and distinguishes different vectors that share an id.
        hashed = df.withColumn("hash", xxhash64("vec_id", "vector"))
        other_block_ids = explode(sequence(lit(0), col("others") - 1))
        return (
            hashed.mapInArrow(assign_blocks, schema)
            .withColumn(other_col, other_block_ids)
            .drop("others")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _compute_sizes_and_radii(df: DataFrame, n_cells: int) -> np.ndarray:
    summary = np.zeros((2, n_cells))
    for cell, *stats in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        summary[:, cell] = stats
    return summary


def _find_nearest_to_pivots(df: DataFrame, count: int) -> list[np.ndarray]:
    """Return the cell and distance of the ``count`` rows nearest each pivot, deduplicated by id."""
    deduped = df.groupBy("vec_id").agg(F.min(struct("distance", "cell")).alias("place"))
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        deduped.select("place.*").withColumn("rank", rank).filter(col("rank") <= count)
    )
    return numbers(nearest.toArrow(), "cell", "distance")


def _nearest_neighbour_tour(distances: np.ndarray) -> np.ndarray:
    """Order the pivots by repeatedly moving to the nearest unvisited one."""
    tour = [0]
    visited_penalty = np.zeros(len(distances))
    while len(tour) < len(distances):
        visited_penalty[tour[-1]] = np.inf
        tour.append((distances[tour[-1]] + visited_penalty).argmin())
    return np.array(tour)


def _find_top_matches(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> Batches:
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    (vec_ids,) = numbers(candidates, "vec_id")
    query_ids, hashes = numbers(queries, "vec_id", "hash")
    query_matrix, candidate_matrix = (
        _to_matrix(table["vector"].combine_chunks(), dimensions)
        for table in (queries, candidates)
    )
    sentinel = np.iinfo(np.int64).min
    kth = max(0, len(vec_ids) - k)
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = _inner_products(query_matrix[batch], candidate_matrix)
        scores[query_ids[batch, None] == vec_ids] = sentinel
        threshold = np.maximum(
            np.partition(scores, kth, axis=1)[:, kth, None], sentinel + 1
        )
        rows, columns = np.nonzero(scores >= threshold)
        # The columns are sorted by id, so a stable sort breaks ties in favour of the smaller id.
        order = np.lexsort((-scores[rows, columns], rows))
        top_k = order[concat_ranges(0, np.bincount(rows)) < k]
        rows, columns = rows[top_k], columns[top_k]
        matches = (
            query_ids[batch][rows],
            hashes[batch][rows],
            vec_ids[columns],
            scores[rows, columns],
        )
        yield pa.record_batch(list(matches), ["query_id", "hash", "vec_id", "score"])


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in doubles if no sum can exceed 2^53, else in Python ints."""
    as_doubles = left.astype(np.float64), right.astype(np.float64)
    if (
        math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in as_doubles)
        < 2.0**52
    ):
        return (as_doubles[0] @ as_doubles[1].T).astype(np.int64)
    limit = np.iinfo(np.int64).max
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-limit, limit)
        .astype(np.int64)
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))
