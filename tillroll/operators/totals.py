"""Arithmetic on aggregate tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum DataFrames with the same columns by key. A sum is null only if all its inputs are."""
    combined = reduce(DataFrame.unionByName, dfs)
    aggregations = [
        F.sum(name).alias(name) for name in combined.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*aggregations)


def negate_measures(keys: Sequence[str], df: DataFrame) -> DataFrame:
    """Negate every non-key column, so that :func:`sum_by_key` subtracts its values."""
    return df.withColumns({name: -col(name) for name in df.columns if name not in keys})
