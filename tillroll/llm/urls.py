"""URL filtering with allow and block rules on host and path, using only DataFrame functions.

Each URL is expanded into candidate rule keys: every host suffix combined with every path prefix.
Candidates are equi-joined to the rules on a four-byte SHA-256 prefix, and matches are verified
against the full digest. The cost per URL is therefore independent of the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
)

from tillroll.llm.tables import materialise
from tillroll.operators.joins import lookup_join

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_RESULT_COLUMNS = ["host", "path", "rule", "verdict"]


def classify_urls(
    pages: DataFrame, rules_df: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL path. The longest rule takes precedence; ties
    go to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. Rules containing nulls are ignored, and duplicate rows or rules do not cause
    join fan-out.
    """
    rules_df = rules_df.select(
        _ascii_lower("host").alias("host"), "path", "verdict"
    ).dropna()
    # Expand only to label counts and path lengths found in the rules. This bounds the number of
    # candidates, even for arbitrarily long URLs.
    label_counts, path_lengths = rules_df.agg(
        collect_set(size(split("host", r"\."))), collect_set(length("path"))
    ).first()

    url = coalesce(col("url"), lit(""))
    parsed_df = pages.select(
        struct("*").alias("row"),
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    ).withColumns(
        {
            "host_end": substring_index("host", ".", -max(label_counts, default=0)),
            "path_start": substring("path", 1, max(path_lengths, default=0)),
        }
    )
    # Deduplicate on the URL parts that rules inspect, so even a hot key is evaluated only once.
    join_keys = ["host_end", "path_start"]
    distinct_keys_df = parsed_df.select(*join_keys).distinct()
    candidates_df = (
        distinct_keys_df.withColumn(
            "labels", explode(lit(label_counts).cast("array<int>"))
        )
        .withColumn("length", explode(lit(path_lengths).cast("array<int>")))
        .filter(col("labels") <= size(split("host_end", r"\.")))
        .filter(col("length") <= length("path_start"))
        .withColumn("host", expr("substring_index(host_end, '.', -labels)"))
        .withColumn("path", left("path_start", "length"))
        .select(
            *join_keys, _url_hash().alias("own_digest"), _url_hash_prefix(prefix_bytes)
        )
    )
    hashed_rules_df = (
        rules_df.groupBy("host", "path")
        .agg(
            max_by("verdict", struct(col("verdict") == "block", "verdict")).alias(
                "verdict"
            )
        )
        .select(
            _url_hash_prefix(prefix_bytes),
            _url_hash().alias("digest"),
            struct(
                length(concat("host", "path")).alias("length"),
                length("host").alias("host_length"),
                concat("host", "path").alias("rule"),
                "verdict",
            ).alias("claim"),
        )
    )
    matches_df = lookup_join(candidates_df, hashed_rules_df, "prefix").filter(
        col("own_digest") == col("digest")
    )
    best_matches_df = materialise(
        matches_df.groupBy(*join_keys).agg(F.max("claim").alias("claim"))
    )

    passthrough_cols = [
        name for name in pages.columns if name.lower() not in _RESULT_COLUMNS
    ]
    return lookup_join(parsed_df, best_matches_df, join_keys, "left").select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        "host",
        "path",
        "claim.rule",
        coalesce("claim.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_hash() -> Column:
    # "?" is a safe delimiter because it never appears in a host or path.
    return unhex(sha2(concat_ws("?", "host", "path"), 256))


def _url_hash_prefix(n_bytes: int) -> Column:
    return (
        conv(F.hex(substring(_url_hash(), 1, n_bytes)), 16, 10)
        .cast("bigint")
        .alias("prefix")
    )
