"""A cache of token ids for previously encoded words, with vectorised lookups."""

from collections.abc import Callable

import numpy as np

from tillroll.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from tillroll.llm.text import GOLDEN_RATIO_64, LOW_BYTE_MASKS, Words, sliding_uint64

# Returns the token ids of each word, packed as uint32 values.
Encoder = Callable[[list[bytes]], list[bytes]]

# With 2-byte token ids each slot takes 45 bytes, so the cache uses about 90 MB.
SLOT_BITS = 21

_KEY_BLOCKS, _MOST_TOKENS = 3, 10
_MAX_WORD_BYTES = 8 * _KEY_BLOCKS - 1


class WordCache:
    """A fixed-size, direct-mapped cache in which a new word may evict the entry in its hash slot.

    Each slot stores the full word, so there are no false hits. Words too long for a slot are
    encoded every time.
    """

    def __init__(self, max_token_id: int, slot_bits: int = SLOT_BITS):
        self._shift = 64 - slot_bits
        self._keys = np.zeros((1 << slot_bits, _KEY_BLOCKS), np.uint64)
        self._counts = np.zeros(1 << slot_bits, np.uint8)
        self._tokens = np.zeros(
            _MOST_TOKENS << slot_bits, np.min_scalar_type(max_token_id)
        )

    def tokens_of(self, words: Words, encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets, encoding any cache misses."""
        keys = _build_cache_keys(words)
        hashes = mix64(
            (keys[:, 0] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64 + keys[:, 2]
        )
        slots = (hashes >> self._shift).view(np.int64)
        key_diffs = self._keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])
        encoded_misses = _encode_distinct(words, misses, encode)

        counts = self._counts.take(slots).astype(np.int64)
        counts[misses] = [len(ids) // 4 for ids in encoded_misses]
        offsets = lengths_to_offsets(counts)
        tokens = self._tokens.take(
            concat_ranges(slots * _MOST_TOKENS, counts), mode="clip"
        )
        tokens = tokens.astype(np.uint32)
        tokens[concat_ranges(offsets[misses], counts[misses])] = np.frombuffer(
            b"".join(encoded_misses), np.uint32
        )

        lengths = words.ends[misses] - words.starts[misses]
        cacheable = misses[
            (lengths <= _MAX_WORD_BYTES) & (counts[misses] <= _MOST_TOKENS)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_indices]
        sizes = counts[cacheable[first_indices]]
        self._keys[target_slots], self._counts[target_slots] = keys[to_insert], sizes
        self._tokens[concat_ranges(target_slots * _MOST_TOKENS, sizes)] = tokens[
            concat_ranges(offsets[to_insert], sizes)
        ]
        return tokens, offsets


def _encode_distinct(words: Words, indices: np.ndarray, encode: Encoder) -> list[bytes]:
    spans = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
    word_bytes = [words.data[start:end] for start, end in spans]
    distinct_words = list(set(word_bytes))
    return list(map(dict(zip(distinct_words, encode(distinct_words))).get, word_bytes))


def _build_cache_keys(words: Words) -> np.ndarray:
    """Build a fixed-width key for each word from its bytes, with its length in the last byte."""
    blocks = sliding_uint64(words.data + b"\0")
    lengths = np.minimum(words.ends - words.starts, _MAX_WORD_BYTES + 1)
    keys = np.zeros((len(lengths), _KEY_BLOCKS), np.uint64)
    keys[:, 0] = blocks[words.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    for block in range(1, _KEY_BLOCKS):
        long_words = np.flatnonzero(lengths > 8 * block)
        remaining = (
            np.minimum(lengths[long_words], min(_MAX_WORD_BYTES, 8 * block + 8))
            - 8 * block
        )
        keys[long_words, block] = (
            blocks[words.starts[long_words] + 8 * block] & LOW_BYTE_MASKS[remaining]
        )
    keys[:, -1] |= lengths.view(np.uint64) << 56
    return keys
