"""Vectorised word splitting, word hashing and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Odd hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def build_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower else table


@dataclass
class Words:
    """The words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups the words by text.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Apply a :func:`build_translation_table` table to non-null texts and split on spaces."""
        data, text_offsets = to_utf8_buffer(texts)
        data = data.translate(translation_table)
        in_word = np.zeros(len(data) + 2, bool)
        np.not_equal(np.frombuffer(data, np.uint8), SPACE, out=in_word[1:-1])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            masked_blocks = blocks[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(masked_blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash the window of ``length`` words starting at each word, ignoring text boundaries."""
        padded = np.append(self.hashes, np.zeros(length, np.uint64))
        hashes = np.zeros(len(self.hashes), np.uint64)
        for step in range(length):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[step : step + len(hashes)]
        return hashes

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, word count and hash of each n-gram, in order.

        A text with fewer than ``length`` words yields one shorter n-gram, or none if it has no words.
        """
        ngram_counts = np.maximum(self.counts - length + 1, self.counts > 0)
        ngram_starts = concat_ranges(self.offsets[:-1], ngram_counts)
        sizes = np.repeat(np.minimum(self.counts, length), ngram_counts)
        hashes = self.run_hashes(length)[ngram_starts]
        short_ngrams = np.flatnonzero(sizes < length)
        hashes[short_ngrams] = 0
        for step in range(length - 1):
            short_ngrams = short_ngrams[sizes[short_ngrams] > step]
            hashes[short_ngrams] = (
                hashes[short_ngrams] * GOLDEN_RATIO_64
                + self.hashes[ngram_starts[short_ngrams] + step]
            )
        return ngram_starts, sizes, hashes

    def phrase(self, start: int, length: int) -> list[bytes]:
        """Return ``length`` consecutive words of one text, beginning at word index ``start``."""
        return self.data[self.starts[start] : self.ends[start + length - 1]].split()

    def cut_at(self, positions: np.ndarray) -> "Words":
        """Split the words at the given byte positions, each of which must follow a word byte."""
        starts, ends = (
            np.sort(np.append(bounds, positions)) for bounds in (self.starts, self.ends)
        )
        offsets = np.searchsorted(starts, self.text_offsets)
        return Words(self.data, self.text_offsets, starts, ends, offsets)
