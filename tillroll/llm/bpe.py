"""Byte-pair encoding and decoding of full texts, matching the output of the ``tokenizers`` library.

``tokenizer_json`` is the contents of a tokenizer file. Both operators work row by row, without a
shuffle. Merging is implemented in :mod:`.merge_tree`.
"""

import json
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.arrays import list_array, lengths_to_offsets
from tillroll.llm.batches import with_computed_columns, with_text_columns
from tillroll.llm.encoding import BYTE_TO_UNICODE, TextEncoder
from tillroll.llm.merge_tree import MergeTable

# Uncached words in a text chunk of this size are merged as one vectorised batch.
_CHUNK_BYTES = 1 << 20

_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add a ``token_ids`` column by encoding each row's ``text``.

    Null, empty and whitespace-only texts yield no tokens if the tokenizer drops whitespace. No
    special tokens are inserted, and there is no truncation or padding. A special token that
    appears literally in a text is encoded as that token.
    """
    encoder = _Encoder(tokenizer_json)
    return with_text_columns(
        docs, "token_ids array<int>", encoder, chunk_bytes=_CHUNK_BYTES
    )


def decode_tokens(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add a ``decoded`` column by decoding each row's ``token_ids``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped.
    """
    return with_computed_columns(
        df, "decoded string", _Decoder(tokenizer_json), ["token_ids"]
    )


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add the columns of :func:`encode_texts` and :func:`decode_tokens` in a single pass."""
    encode = _Encoder(tokenizer_json)
    decode = _Decoder(tokenizer_json)

    def round_trip(texts: pa.Array) -> list:
        (ids,) = encode(texts)
        return [ids, *decode(ids)]

    schema = "token_ids array<int>, decoded string"
    return with_text_columns(docs, schema, round_trip, chunk_bytes=_CHUNK_BYTES)


class _PieceMerger:
    """Maps the characters of pre-tokenized pieces to symbol ids and applies the BPE merges."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._table = MergeTable(np.array(merges))
        # Symbol id by code point, for non-final and final positions in a piece; -1 if unknown.
        self._inner, self._final = np.full(
            (2, max(ord(t[0]) for t in vocabulary) + 2), -1
        )
        for token, token_id in vocabulary.items():
            if len(token) == 1:
                self._inner[ord(token)] = token_id
            if token[1:] == word_suffix:
                self._final[ord(token[0])] = token_id

    def __call__(self, pieces: list[str]) -> list[bytes]:
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        code_points = np.minimum(code_points, len(self._inner) - 1)
        symbols = self._inner[code_points]
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        in_vocab = symbols >= 0
        tokens, offsets = self._table.merge(
            symbols[in_vocab], lengths_to_offsets(in_vocab)[offsets]
        )
        packed = tokens.astype(np.uint32).tobytes()
        return [packed[start:end] for start, end in pairwise((4 * offsets).tolist())]


class _Encoder:
    """BPE encoder that serialises only the tokenizer JSON and builds its tables on the executors."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"Expected a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        self._definition = tokenizer_json

    @cached_property
    def _texts(self) -> TextEncoder:
        return TextEncoder(
            self._definition, _PieceMerger(json.loads(self._definition)["model"])
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        packed = self._texts.encode(texts)
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed])
        return [list_array(offsets, np.frombuffer(b"".join(packed), np.int32))]


class _Decoder:
    """Applies byte-level decoding, or joins tokens with spaces if the tokenizer has no decoder."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._as_bytes = config["decoder"] is not None
        if self._as_bytes and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("Expected a byte-level decoder or none")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        char_to_byte = {
            chr(BYTE_TO_UNICODE.get(byte, byte)): byte for byte in range(256)
        }
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._as_bytes
                and all(character in char_to_byte for character in token)
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        # The trailing null is a sentinel for out-of-vocabulary ids.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_token) + 2)), pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> list:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            list_array(offsets, tokens), b"" if self._as_bytes else b" "
        )
        if self._as_bytes:
            return [[text.decode(errors="replace") for text in joined.to_pylist()]]
        return [joined.cast(pa.string())]
