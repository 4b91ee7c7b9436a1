"""Test BPE encoding and token files against the tokenizers library."""

import hashlib
import io
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.bpe import decode_tokens, encode_texts
from tillroll.llm.encoding import TextEncoder, read_tokenizer_file
from tillroll.llm.merge_tree import MergeTable
from tillroll.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tillroll.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_file(queries.TOKENIZER)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def forgetful_encoder(definition):
    return TextEncoder(definition, slot_bits=4)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_token_rows(tokenizer, rows):
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*get_token_ids(tokenizer, text), 1]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    rng = random.Random(7)
    definition = read_tokenizer_file(name)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a" * 5000]
    texts += [generate_text(rng, 2000).replace(" ", ""), generate_text(rng, 60_000)]
    texts += [" ".join(f"{chr(c)} a{chr(c)}. A.{chr(c)}" for c in range(0x400))]
    texts += [
        "a",
        ".b",
        " ".join("q" * length + suffix for length in range(30) for suffix in "\0qz"),
    ]
    tokenizer = Tokenizer.from_str(definition)
    rows = list(enumerate(texts))
    docs_df = with_conflicting_columns(documents(spark, rows), "TOKEN_IDS", "decoded")
    decoded_df = decode_tokens(encode_texts(docs_df, definition), definition)
    expected = [(doc_id, get_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert_rows(
        decoded_df.select("doc_id", "token_ids", "decoded", "row"),
        [
            (i, ids, tokenizer.decode(ids, skip_special_tokens=False), "row")
            for i, ids in expected
        ],
    )


def test_handles_unknown_token_ids_and_empty_input(spark, frame, definition):
    df = frame("token_ids array<int>", [(None,), ([],), ([0, None, -1, 10**6, 2],)])
    assert_rows(
        decode_tokens(df, definition).select("decoded"), [("",), ("",), ("! #",)]
    )
    assert_rows(encode_texts(documents(spark, []), definition), [])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aAé ß'st.<|>1\n\u0301"), max_size=6))
def test_word_cache_does_not_affect_encoding(forgetful_encoder, library, texts):
    packed = forgetful_encoder.encode(pa.array(texts, pa.string()))
    encoded = [np.frombuffer(ids, "u4").tolist() for ids in packed]
    assert encoded == [get_token_ids(library, text) for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(new_id), rng.randrange(new_id), new_id)
        for new_id in range(2, 12)
    ]
    rng.shuffle(merges)
    ranks = {
        (left, right): (rank, new_id)
        for rank, (left, right, new_id) in enumerate(merges)
    }
    pieces = [rng.choices([0, 1], k=length) for length in [*range(70), 2100, 2100]]
    symbols = np.array(sum(pieces, []))
    offsets = lengths_to_offsets(list(map(len, pieces)))
    tokens, offsets = MergeTable(np.array(merges)).merge(symbols, offsets)
    for piece, (start, end) in zip(pieces, pairwise(offsets)):
        while candidates := [
            (ranks[p], pos) for pos, p in enumerate(pairwise(piece)) if p in ranks
        ]:
            (_, new_id), pos = min(candidates)
            piece[pos : pos + 2] = [new_id]
        assert tokens[start:end].tolist() == piece


def test_token_round_trip_on_sample_data(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = get_token_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_token_export_on_sample_data(spark, sample_dir, library):
    token_rows = expected_token_rows(
        library, read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [(*row, zlib.crc32(ids)) for *row, ids in token_rows]
    assert_rows(queries.token_export(spark, sample_dir), expected)


def test_reads_all_or_only_requested_documents(spark, tmp_path, definition, library):
    rng = random.Random(8)
    path = tmp_path / "ids 100%"
    texts = [
        generate_text(rng, 30),
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 30) for _ in range(60)),
    ]
    texts.append(generate_text(rng, 200_000))
    rows = [*enumerate(texts, -5), (20, texts[25]), (None, "no id")]
    write_token_files(
        documents(spark, rows), str(path), definition, 1, shard_tokens=200
    )
    expected = list(expected_token_rows(library, rows))
    (path / "shards" / "999999-00000-lost.zst").write_bytes(b"left by a lost attempt")
    assert_rows(read_token_files(spark, str(path)), expected)

    # Deliberately corrupt the first document's frame. Only the full read should detect it.
    first_shard = min((path / "shards").iterdir())
    first_shard.write_bytes(bytes(12) + first_shard.read_bytes()[12:])
    selected_df = read_token_files(spark, str(path), [-4, 20, 66, 999])
    assert_rows(selected_df, [row for row in expected if row[0] in (-4, 20, 66)])
    with pytest.raises(Exception, match="Frame 0"):
        read_token_files(spark, str(path)).collect()


def test_token_files_support_32_bit_ids_and_empty_input(spark, tmp_path, definition):
    write_token_files(
        documents(spark, [(1, "")]), str(tmp_path / "wide"), definition, 70_000
    )
    eos_bytes = (70_000).to_bytes(4, "little")
    assert_rows(read_token_files(spark, str(tmp_path / "wide")), [(1, 0, 1, eos_bytes)])
    write_token_files(documents(spark, []), str(tmp_path / "none"), definition, 1)
    assert_rows(read_token_files(spark, str(tmp_path / "none")), [])


def test_seekable_format_is_valid_zstd_and_detects_corruption():
    stream = io.BytesIO()
    payloads = [b"first", b"", b"third" * 100]
    writer = FrameWriter(stream)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"label")
    data = stream.getvalue()
    reader = FrameReader(stream)
    assert (reader.label, [reader.read(i) for i in range(3)]) == (b"label", payloads)
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(payloads)
    altered = [data.replace(word, word.upper()) for word in (b"first", b"label")]
    for corrupted in (*altered, data[:-1], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(corrupted)).read(0)
