"""Encode texts as token ids using a tokenizer file in the ``tokenizers`` library format.

Each text is normalised and pre-tokenized into pieces, which are merged into tokens independently.
Most words in a corpus repeat, so each task caches their token ids and encodes only cache misses.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import partial
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model

from tillroll.llm.text import WHITE_SPACE, Words, build_translation_table
from tillroll.llm.word_cache import SLOT_BITS, WordCache

# Returns the token ids of each piece, packed as unsigned 32-bit integers.
MergeFunction = Callable[[list[str]], list[bytes]]

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}

# Pipeline of a tokenizer that lower-cases and drops whitespace, so no piece spans multiple words.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The pipeline above splits wherever ASCII punctuation follows a letter, and leaves runs of
# lower-case Latin-1 letters unsplit and unchanged.
_LOWERCASE_TABLE = build_translation_table(WHITE_SPACE)
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))
_LOWERCASE_PATTERN = re.compile("[a-zß-öø-ÿ]+")


def read_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts like ``tokenizers``, with no special token insertion, truncation or padding.

    Pieces are merged by ``merge_fn`` if given, otherwise by the library's own model.
    """

    def __init__(
        self,
        tokenizer_json: str,
        merge_fn: MergeFunction | None = None,
        slot_bits: int = SLOT_BITS,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = merge_fn or partial(_merge_with_model, self._tokenizer.model)

        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        if any(
            t[flag]
            for t in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported"
            )
        if config["normalizer"] and any(token["normalized"] for token in added_tokens):
            raise ValueError(
                "Added tokens that are matched after normalising are not supported"
            )
        self._added_ids = {
            token["content"]: array("I", [token["id"]]).tobytes()
            for token in added_tokens
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        use_word_cache = (normalizers, pre_tokenizers) == (
            _WORD_NORMALIZERS,
            _WORD_PRE_TOKENIZERS,
        )
        max_token_id = max(self._tokenizer.get_vocab().values())
        self._cache = WordCache(max_token_id, slot_bits) if use_word_cache else None

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each non-null text, packed as unsigned 32-bit integers."""
        # After splitting, the odd-indexed parts of each text are added tokens.
        split_texts = [self._added.split(text) for text in texts.to_pylist()]
        encoded = iter(
            self._encode_plain([part for parts in split_texts for part in parts[::2]])
        )
        for parts in split_texts:
            parts[::2] = islice(encoded, len(parts) // 2 + 1)
            parts[1::2] = map(self._added_ids.get, parts[1::2])
        return [b"".join(parts) for parts in split_texts]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        if self._cache is None:
            return self._encode_pieces([self._pieces(text) for text in texts])
        words = Words.split(pa.array(texts, pa.large_string()), _LOWERCASE_TABLE)
        is_letter = np.frombuffer(words.data.translate(_IS_LETTER), bool)
        is_punctuation = np.frombuffer(words.data.translate(_IS_PUNCTUATION), bool)
        words = words.cut_at(np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1)
        tokens, offsets = self._cache.tokens_of(words, self._encode_words)
        return [
            tokens[start:end].tobytes()
            for start, end in pairwise(offsets[words.offsets])
        ]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        def pre_tokenize(word: bytes) -> list[str]:
            if word.isalpha():
                return [word.decode()]
            if _LOWERCASE_PATTERN.fullmatch(word.decode()):
                return [word.decode("latin-1").translate(BYTE_TO_UNICODE)]
            return self._pieces(word.decode())

        return self._encode_pieces(list(map(pre_tokenize, words)))

    def _encode_pieces(self, piece_lists: list[list[str]]) -> list[bytes]:
        unique_pieces = list(set(chain.from_iterable(piece_lists)))
        get_token_ids = dict(zip(unique_pieces, self._merge(unique_pieces))).get
        return [b"".join(map(get_token_ids, pieces)) for pieces in piece_lists]

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        if pre_tokenizer and text:
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        return [text]


def _merge_with_model(model: Model, pieces: list[str]) -> list[bytes]:
    return [
        array("I", [token.id for token in model.tokenize(piece)]).tobytes()
        for piece in pieces
    ]
