"""Corpus processing jobs that run on the tables in a data directory.

Each job reports on every row of its input table. Large operator outputs are reported as digests,
which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from tillroll.llm.abusive_words import EMPTY_WORD_HASHES, learn_abusive_words
from tillroll.llm.bpe import encode_and_decode
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.encoding import read_tokenizer_file
from tillroll.llm.language import fit_language_model, identify_language
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.neighbours import quantise_embeddings, top_inner_products
from tillroll.llm.quality import fit_quality_model, score_quality
from tillroll.llm.repeats import find_repeats
from tillroll.llm.spans import count_covered_bytes, remaining_bytes
from tillroll.llm.tables import read_table
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.urls import classify_urls
from tillroll.sources.workspace import resolve_output_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# The default URL rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match a benchmark 10-gram, and the items matched."""
    overlaps = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_bigint("hit_items").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group, and whether it is the one to keep."""
    return near_duplicate_groups(_texts(spark, data_dir), threshold)


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to seekable files, then read them back and summarise each document."""
    path = resolve_output_dir(spark, output_dir)
    tokenizer_spec = read_tokenizer_file(TOKENIZER, tokenizer_dir)
    write_token_files(_texts(spark, data_dir), path, tokenizer_spec, END_ID)
    exported = read_token_files(spark, path)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's repeated spans of 100+ bytes, with a digest of the remainder."""
    return find_repeats(_texts(spark, data_dir)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        count_covered_bytes("repeats").alias("n_removed"),
        _size_as_bigint("repeats").alias("n_spans"),
        sha2(remaining_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def similar_vectors(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the top ``k`` matches of each id divisible by ``every``."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % every == 0), vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, and predict on all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs.filter(~held_out))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    result = encode_and_decode(
        _texts(spark, data_dir), read_tokenizer_file(TOKENIZER, tokenizer_dir)
    )
    return result.select(
        "doc_id",
        _size_as_bigint("token_ids").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, reject_abuse: bool = False
) -> DataFrame:
    """Train a quality classifier on heuristic labels, and score every document.

    With ``reject_abuse``, words associated with the toxic documents in ``labels`` lower the score.
    """
    docs = _texts(spark, data_dir)
    abusive_words = EMPTY_WORD_HASHES
    if reject_abuse:
        abusive_words = learn_abusive_words(docs, read_table(spark, data_dir, "labels"))
    model = fit_quality_model(docs, abusive_words=abusive_words)
    return score_quality(docs, model).select("doc_id", "quality", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the default URL rules allow or block each page, and which rule applies."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _size_as_bigint(array_col: str) -> Column:
    return size(array_col).cast("bigint")
