"""Skew-aware joins for hot keys, such as a best-selling product or a walk-in account.

Detecting hot keys requires a scan of the key column. If the input is expensive to compute or is
joined on several keys, pass a :class:`HotKeyDetector` built on the source table of those keys.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.operators.partitions import task_count

# Fraction of rows sampled to detect hot keys. Affects only partitioning, not results.
_SAMPLE_FRACTION = 0.01

# Minimum row count for a hot key. Smaller keys fit in one task, whatever their share of the table.
MIN_HOT_ROWS_SETTING = "spark.tillroll.minHotKeyRows"
_MIN_HOT_ROWS_DEFAULT = "20000"

# A single column or a composite key.
JoinKey = str | Sequence[str]


class HotKeyDetector:
    """Lazily detects the hot values of all the given join keys in a single table scan.

    A value is hot if it alone would fill half of an average shuffle partition, so a key has at most
    two hot values per partition. Values are identified by hash, which handles any type as well as
    null; a collision only causes an extra value to be treated as hot.
    """

    def __init__(self, table: DataFrame, *keys: JoinKey):
        self.table = table
        self._keys = [_key_columns(key) for key in keys]

    def is_hot(self, key: JoinKey) -> Column | None:
        """Return a predicate matching the key's hot values, or ``None`` if there are none."""
        hashes = self._hot_hashes[self._keys.index(_key_columns(key))]
        return self._hash(key).isin(hashes) if hashes else None

    def _hash(self, key: JoinKey) -> Column:
        # Cast so that both sides of a join produce the same hash even if their key types differ.
        dtypes = dict(self.table.dtypes)
        return xxhash64(
            *[col(name).try_cast(dtypes[name]) for name in _key_columns(key)]
        )

    @cached_property
    def _hot_hashes(self) -> list[list[int]]:
        max_hot_values = 2 * _shuffle_partitions(self.table) * len(self._keys)
        conf = self.table.sparkSession.conf
        min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, _MIN_HOT_ROWS_DEFAULT))
        hashes = posexplode(array(*map(self._hash, self._keys))).alias("key", "hash")
        sample = self.table.sample(_SAMPLE_FRACTION, seed=0).select(hashes)
        # The empty grouping set adds the grand total, which is always the largest count.
        counts = sample.groupingSets([["key", "hash"], []], "key", "hash").count()
        top_counts = counts.orderBy(desc("count"), "key", "hash").take(
            max_hot_values + 1
        )
        total = top_counts[0]["count"] if top_counts else 0
        threshold = max(total / max_hot_values, min_rows * _SAMPLE_FRACTION)
        return [
            [
                key_hash
                for key, key_hash, count in top_counts
                if key == index and count >= threshold
            ]
            for index in range(len(self._keys))
        ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    how: str = "inner",
    probe: HotKeyDetector | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key.

    Equivalent to ``rows.join(lookup_df, on, how)`` for inner, left, semi and anti joins. If either
    side is within the broadcast threshold, a plain join is used. Two large sides need a shuffle,
    which would send all rows of a hot key to one task. Hot keys are therefore salted: their rows
    are spread across partitions, and the matching lookup rows are replicated for each salt.
    """
    keys = _key_columns(on)
    if _is_broadcastable(lookup_df) or _is_broadcastable(rows):
        return rows.join(lookup_df, keys, how)
    is_hot = (probe or HotKeyDetector(rows, on)).is_hot(on)
    if is_hot is None:
        return rows.join(lookup_df, keys, how)
    salted_df, replicated_df = _salt_hot_keys(rows, lookup_df, is_hot, "_salt")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def salted_join(left: DataFrame, right: DataFrame, on: JoinKey) -> DataFrame:
    """Inner join, salting the hot keys of both sides (:func:`lookup_join` handles only one)."""
    keys = _key_columns(on)
    if not (_is_broadcastable(left) or _is_broadcastable(right)):
        hot_left, hot_right = (
            HotKeyDetector(side, on).is_hot(on) for side in (left, right)
        )
        if hot_left is not None:
            left, right = _salt_hot_keys(left, right, hot_left, "_left_salt")
            keys.append("_left_salt")
        if hot_right is not None:
            hot_right_only = hot_right if hot_left is None else hot_right & ~hot_left
            right, left = _salt_hot_keys(right, left, hot_right_only, "_right_salt")
            keys.append("_right_salt")
    return left.join(right, keys).drop("_left_salt", "_right_salt")


def partition_unless_hot(
    rows: DataFrame,
    key: str,
    probe: HotKeyDetector | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Repartition by ``key`` unless it is skewed.

    Use this before grouping by ``key`` plus other columns and then joining on ``key`` alone, so
    that both steps share one shuffle. Skewed input is returned unchanged, so that the aggregation
    reduces a hot key's rows before they are shuffled to one partition.

    ``tasks`` is the partition count, by default sized for the detector's table. Use the same value
    for both sides of the join.
    """
    probe = probe or HotKeyDetector(rows, key)
    if _is_broadcastable(probe.table.select(key)) or probe.is_hot(key) is None:
        return rows.repartition(tasks or task_count(probe.table), key)
    return rows


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, is_hot: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Salt by input partition ID: unlike a hash, it separates duplicate rows, and unlike a random
    # number, it is stable across task retries.
    num_salts = _shuffle_partitions(skewed_df)
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return skewed_df.withColumn(salt_col, salt), other_df.withColumn(
        salt_col, explode(all_salts)
    )


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the session's broadcast threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= conf.autoBroadcastJoinThreshold()
