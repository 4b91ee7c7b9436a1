"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_frame
from tillroll.llm.encoding import read_tokenizer_file
from tillroll.llm.queries import TOKENIZER
from tillroll.llm.tables import materialise

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_benchmark(spark, data_dir, rows):
    benchmark_df = make_frame(spark, "item_id bigint, text string", rows)
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))


def test_each_stage_produces_expected_output_despite_executor_loss(
    lossy_spark, tmp_path
):
    rng = random.Random(20)
    clean = {i: generate_text(rng, 150) for i in range(60)} | {
        60: generate_text(rng, 30_000)
    }
    question = generate_text(rng, 14)
    prefix = generate_text(rng, 100) + ":"
    # Deliberately corrupted text.
    low_quality = {100 + i: "### ".join(clean[i].split()) for i in range(8)}
    low_quality |= {110: None, 111: ""}
    duplicates = {120: clean[1], 121: replace_random_words(rng, clean[2], 2)}
    overlapping = {130: prefix + clean[3][:400]}
    contaminated = {140: f"{generate_text(rng, 80)} {question}"}
    texts = clean | low_quality | duplicates | overlapping | contaminated
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs = input_df = with_conflicting_columns(
        make_frame(lossy_spark, DOCUMENTS_SCHEMA, rows)
    )
    write_benchmark(lossy_spark, tmp_path, [(1, question)])

    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    final_texts = clean | {130: prefix}
    expected_by_stage = [
        clean | duplicates | overlapping | contaminated,
        clean | overlapping | contaminated,
        final_texts | contaminated,
        final_texts,
    ]
    for (_, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs = materialise(stage(lossy_spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        rows = [(doc_id, text, len(text)) for doc_id, text in expected.items()]
        assert_rows(docs.select("doc_id", "text", "n_chars"), rows)

    tokenizer = Tokenizer.from_str(read_tokenizer_file(TOKENIZER))
    encoded_df = tokenize(lossy_spark, docs, str(tmp_path)).select(
        "doc_id", "token_ids"
    )
    assert_rows(
        encoded_df,
        [(doc_id, tokenizer.encode(text).ids) for doc_id, text in final_texts.items()],
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_frame(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_benchmark(spark, tmp_path, [])
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
