"""Synthetic texts and helpers for the corpus operator tests."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import make_frame

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = "ka lo mi ren tu sha ve dor i an"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "!?",
    "nul\0byte",
    "Ünï ÇÖDÉ ΣΑΣ İstanbul ǅ e\u0301 日本語の文 𠀋 🙂",
    "no\u00a0break\u2003space\u0085next\x1funit",
    "it's 12.5% <|endoftext|>x<|ENDOFTEXT|> we'LL a_b",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "id row doc tie key group root draw count bytes shortened contents start end a.b".split()


def generate_text(
    rng: random.Random, num_words: int, syllables: str = SYLLABLES
) -> str:
    """Generate sentences of random synthetic words."""
    syllable_pool, words = syllables.split(), []
    for _ in range(num_words):
        word = "".join(rng.choices(syllable_pool, k=rng.choice([1, 1, 2, 3, 4])))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choice(["."] + [","] + [""] * 10))
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` random word substitutions applied."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_frame(spark, DOCS_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with internal ones, each set to its own name as a literal."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        os.path.join(sample_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
