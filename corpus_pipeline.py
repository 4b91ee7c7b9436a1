"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tillroll.llm.abusive_words import learn_abusive_words
from tillroll.llm.bpe import encode_and_decode
from tillroll.llm.decontamination import decontaminate
from tillroll.llm.encoding import read_tokenizer_file
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.queries import TOKENIZER
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.tables import has_table, read_table, materialise_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones.

    If a ``labels`` table exists, also filter on abusive words learned from the toxic documents.
    """
    if not has_table(spark, sf_dir, "labels"):
        return drop_low_quality(docs)
    abusive_words = learn_abusive_words(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, abusive_words=abusive_words)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes and drop documents left empty."""
    return remove_repeats(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 of the decoded text."""
    encoded_df = encode_and_decode(
        docs.select("doc_id", "text"), read_tokenizer_file(TOKENIZER)
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", remove_benchmark),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_with_cleanup(stage, spark, docs, sf_dir)
    return docs
