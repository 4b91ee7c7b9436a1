"""Cluster near-duplicate documents with a Chosen Path similarity join on MinHash signatures.

1. Compute each document's shingle-set digest, tree paths and sketch in a single scan.
2. Link documents with identical shingle sets and continue with one representative per set.
3. Bucket similar documents into the leaves of the :mod:`.chosen_paths` trees and compare all
   sketches within each leaf. Matching pairs connect the documents into candidate groups.
4. Fetch each candidate's text once and verify the links against the full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    struct,
)

from tillroll.llm.arrays import list_array, lengths_to_offsets
from tillroll.llm.batches import with_text_columns
from tillroll.llm.chosen_paths import (
    NUM_PERMUTATIONS,
    Forest,
    assign_leaves,
    build_sketches,
    prune_oversized_leaves,
)
from tillroll.llm.components import connected_components
from tillroll.llm.group_links import link_within_groups
from tillroll.llm.shingles import minhash_signatures, shingle_sets, similar_sets
from tillroll.llm.tables import materialise, materialise_with_cleanup
from tillroll.operators.joins import lookup_join

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, sketch binary, paths array<array<bigint>>"
)

# A text longer than this counts as more than one document towards the block size.
_BYTES_PER_LOAD_UNIT = 4096

# Above this many blocks, pruning a leaf is cheaper than worst-case pairwise block comparison.
_OVERSIZED_LEAF_BLOCKS = 8


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    depths: tuple[int, ...] = (3, 5),
    leaf_size: int = 32,
    block_size: int = 768,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Two documents are linked if the Jaccard similarity of their :mod:`.shingles` is at least
    ``threshold``. Each component is identified by its smallest id, which is the document kept.
    There are no false positives. A pair exactly at the threshold is missed with probability at most
    ``miss_chance``, and more similar pairs far less often.

    A node is split further if it has more than ``leaf_size`` documents at one of the ``depths``.
    A task compares at most two blocks of ``block_size`` documents at a time.

    Null texts and texts without words are never linked. Rows with a null id are kept, with no links
    or component. Rows sharing an id count as one document, which can be linked through any of them.
    """
    forest = Forest.for_recall(threshold, miss_chance, depths)
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    join = _SimilarityJoin(
        exact_threshold, shingle_words, forest, leaf_size, block_size
    )
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    return materialise_with_cleanup(join.groups, texts)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate using :func:`near_duplicate_groups`, keeping the smallest id in each group."""
    dropped = (
        near_duplicate_groups(docs, **options).filter(~col("kept")).select("doc_id")
    )
    packed = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(
        packed, materialise(dropped.distinct()), "doc_id", "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class _SimilarityJoin:
    threshold: Fraction
    shingle_words: int
    forest: Forest
    leaf_size: int
    block_size: int

    def groups(self, texts: DataFrame) -> DataFrame:
        signature_fn = partial(_compute_signatures, self.forest, self.shingle_words)
        signatures = materialise(
            with_text_columns(texts, _SIGNATURE_SCHEMA, signature_fn, keep_text=False)
        )
        linkable = signatures.filter(col("id").isNotNull() & (col("n_shingles") > 0))
        representatives, exact_links = _collapse_exact_duplicates(linkable)
        candidates = self._neighbourhoods(
            self._leaves(representatives, texts), representatives
        )
        roots = connected_components(
            self._confirmed_links(candidates, texts).union(exact_links)
        )

        component = coalesce("root", "id")
        return lookup_join(
            signatures.select("id", "n_shingles"), roots, "id", "left"
        ).select(
            col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )

    def _leaves(self, representatives: DataFrame, texts: DataFrame) -> DataFrame:
        doc_paths = representatives.select("id", explode("paths").alias("path"))
        members = materialise(
            assign_leaves(doc_paths, len(self.forest.depths), self.leaf_size)
        )
        is_oversized = col("size") > _OVERSIZED_LEAF_BLOCKS * self.block_size
        oversized = members.filter(is_oversized)
        if oversized.isEmpty():
            return members
        leaf_texts = lookup_join(
            texts, materialise(oversized.select("id").distinct()), "id", "left_semi"
        )
        shingle_fn = partial(_compute_shingle_lists, self.shingle_words)
        sets = with_text_columns(
            leaf_texts, "shingles array<bigint>", shingle_fn, keep_text=False
        )
        remaining = prune_oversized_leaves(
            oversized, sets, self.threshold, self.leaf_size
        )
        return members.filter(~is_oversized).unionByName(remaining)

    def _neighbourhoods(
        self, members: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Group candidates by sketch similarity, returning ``group``, ``id`` and ``centrality``.

        The source of a set of near-duplicates falls in the largest leaf of every tree, so the
        total size of a document's leaves measures its centrality.
        """
        centrality = F.sum("size").over(Window.partitionBy("id")).alias("centrality")
        sketches = representatives.select("id", col("sketch").alias("contents"))
        load = lit(1 / self.block_size).alias("load")
        members = materialise(
            members.select("group", "id", centrality, load).join(sketches, "id")
        )
        roots = connected_components(
            link_within_groups(members, self.forest.likely_similar)
        )

        ids = explode(array("id", "root")).alias("id")
        candidates = roots.select(col("root").alias("group"), ids).distinct()
        return materialise(
            candidates.join(members.select("id", "centrality").distinct(), "id")
        )

    def _confirmed_links(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        load_units = greatest(octet_length("text") / _BYTES_PER_LOAD_UNIT, lit(1))
        members = materialise(
            lookup_join(texts, candidates, "id")
            .distinct()
            .withColumn("load", least(load_units / self.block_size, lit(1)))
            .withColumnRenamed("text", "contents")
        )
        return link_within_groups(
            members, partial(_compare_texts, self.threshold, self.shingle_words)
        )


def _collapse_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per distinct shingle set, and links to it from its duplicates."""
    signature_aggs = [any_value(name).alias(name) for name in ("sketch", "paths")]
    representatives = materialise(
        signatures.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("copies"), *signature_aggs
        )
    )
    roots = representatives.filter(col("copies") > 1).select(
        "digest", col("id").alias("root")
    )
    return representatives, lookup_join(
        signatures.select("digest", "id"), roots, "digest"
    ).select("id", "root")


def _compute_signatures(forest: Forest, shingle_words: int, texts: pa.Array) -> list:
    sets = shingle_sets(texts, shingle_words)
    minhashes = minhash_signatures(
        [s if len(s) else np.zeros(1, s.dtype) for s in sets], NUM_PERMUTATIONS
    )
    nodes = forest.paths(minhashes).reshape(-1)
    paths = list_array(np.arange(0, len(nodes) + 1, len(forest.depths)), nodes)
    return [
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        build_sketches(minhashes),
        list_array(np.arange(0, len(paths) + 1, forest.trees), paths),
    ]


def _compute_shingle_lists(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    sets = shingle_sets(texts, shingle_words)
    return [
        list_array(
            lengths_to_offsets(list(map(len, sets))),
            np.concatenate(sets).view(np.int64),
        )
    ]


def _compare_texts(
    threshold: Fraction, shingle_words: int, texts: pa.Array
) -> np.ndarray:
    return similar_sets(shingle_sets(texts, shingle_words), threshold)
