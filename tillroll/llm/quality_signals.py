"""Inputs to the quality classifier: heuristic votes and hashed features.

Both are based on word shapes and repetition, so they need no language-specific word lists. Abuse is
the exception: it is detected only when a list of :mod:`.abusive_words` is provided.
"""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillroll.llm.abusive_words import EMPTY_WORD_HASHES, find_listed_words
from tillroll.llm.arrays import mix64, row_sums
from tillroll.llm.text import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    Words,
    build_translation_table,
)
from tillroll.llm.weak_labels import BAD, GOOD

# Character classes as bit flags. All non-ASCII bytes count as lowercase letters.
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_PUNCTUATION = 8
_SYMBOL = 16
_LETTER = _SMALL | _CAPITAL
_ASCII_CHAR_CLASSES = {
    string.ascii_lowercase: _SMALL,
    string.ascii_uppercase: _CAPITAL,
    string.digits: _DIGIT,
    ".,;:?'\"()-": _PUNCTUATION,
    " ": 0,
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (flag for chars, flag in _ASCII_CHAR_CLASSES.items() if chr(byte) in chars),
        _SYMBOL,
    )
    for byte in range(128)
) + bytes([_SMALL] * 128)

_CASE_PRESERVING_TABLE = build_translation_table(WHITE_SPACE, lower=False)

# Word ratios are unreliable for texts with fewer words than this.
_SHORT_TEXT_WORDS = 8

# Up to this ratio, abusive words are treated as incidental mentions in a long text.
_NOISE_RATIO = 0.002

# This many abusive words within a window of this many words flag a text, regardless of its length.
_PASSAGE_INSULTS, _PASSAGE_WORDS = 3, 300


class Signals:
    """The words of a batch of non-null texts, with their per-word quality signals."""

    def __init__(self, texts: pa.Array, abusive_words: np.ndarray = EMPTY_WORD_HASHES):
        self.words = words = Words.split(texts, _CASE_PRESERVING_TABLE)
        classes = np.frombuffer(words.data.translate(_CHAR_CLASS_TABLE), np.uint8)
        self.kinds = np.bitwise_or.reduceat(classes, words.starts)
        self.lengths = words.ends - words.starts
        text_indices, positions = find_listed_words(texts, abusive_words)
        self.insults = np.bincount(text_indices, minlength=len(texts))
        self.is_abusive = self.insults > _NOISE_RATIO * words.counts
        self.is_abusive[_find_abusive_texts(text_indices, positions)] = True

    @cached_property
    def echoes(self) -> np.ndarray:
        """Whether each word is the same as the previous word."""
        return self.words.hashes == self._previous(self.words.hashes)

    @cached_property
    def recurs(self) -> np.ndarray:
        """Whether the bigram ending at each word occurred earlier in the same text."""
        words = self.words
        bigrams = mix64(
            self._previous(words.hashes) * GOLDEN_RATIO_64
            + words.hashes
            + words.texts.view("u8")
        )
        bits = len(bigrams).bit_length()
        packed = np.sort(
            bigrams >> bits << bits | np.arange(len(bigrams), dtype=np.uint64)
        )
        is_repeat = np.zeros(len(bigrams), bool)
        is_repeat[
            packed[1:][packed[1:] >> bits == packed[:-1] >> bits] & ((1 << bits) - 1)
        ] = True
        return is_repeat

    def votes(self) -> dict[str, np.ndarray]:
        """Return each heuristic's vote on each text.

        The first three detect prose, so they overlap with all the others, which each detect one
        type of low-quality text. A heuristic's accuracy cannot be estimated without such overlap.
        """
        classes, counts = self.kinds, self.words.counts
        is_plain = (
            (classes & _SMALL > 0) & (classes & (_DIGIT | _SYMBOL) == 0) & ~self.echoes
        )
        plain = self._share(is_plain)
        short = self._share(is_plain & (self.lengths <= 3))
        symbols = self._share(classes & _SYMBOL > 0)
        non_alpha = self._share(classes & _LETTER == 0)
        all_caps = self._share((classes & _LETTER == _CAPITAL) & (self.lengths > 2))
        punctuated = self._share(is_plain & (classes & _PUNCTUATION > 0))
        repeated_words = self._share(self.echoes)
        repeated_bigrams = self._share(self.recurs)
        is_long_enough = counts >= _SHORT_TEXT_WORDS
        is_clean = (repeated_bigrams < 0.5) & (repeated_words < 0.3) & ~self.is_abusive
        return {
            "plain_words": _vote(good=(plain > 0.8) & is_clean, bad=plain < 0.6),
            "function_words": _vote(
                good=(short > 0.15) & (symbols < 0.1) & is_clean,
                bad=is_long_enough & (short < 0.04),
            ),
            "sentences": _vote(
                good=(punctuated > 0.03) & (plain > 0.8) & is_clean,
                bad=(counts >= 10 * _SHORT_TEXT_WORDS) & (punctuated < 0.01),
            ),
            "symbols": _vote(bad=symbols > 0.25),
            "letters": _vote(bad=(non_alpha > 0.3) | (counts == 0)),
            "shouting": _vote(bad=all_caps > 0.4),
            "echoes": _vote(bad=repeated_words > 0.3),
            "loops": _vote(bad=repeated_bigrams > 0.6),
            "any_insult": _vote(bad=self.insults > 0),
            "several_insults": _vote(bad=self.insults > 1),
            "dense_insults": _vote(bad=self.is_abusive),
        }

    def features(self, bits: int) -> list[np.ndarray]:
        """Hash each word into one of ``2 ** bits`` buckets, returning an array per feature type."""
        classes = self.kinds.astype(np.uint64)
        shapes = classes << 4 | np.minimum(self.lengths, 15).view(np.uint64)
        abuse_flags = self.is_abusive.astype(np.uint64)[self.words.texts]
        context = (
            abuse_flags << 8
            | classes << 2
            | self.echoes.view(np.uint8) << 1
            | self.recurs
        )
        keys = [
            self.words.hashes,
            shapes,
            self._previous(classes) << 8 | classes,
            context,
        ]
        return [
            ((key + (feature_type << 32)) * GOLDEN_RATIO_64 >> (64 - bits)).view(
                np.int64
            )
            for feature_type, key in enumerate(keys, 1)
        ]

    def _share(self, mask: np.ndarray) -> np.ndarray:
        return row_sums(mask, self.words.offsets) / np.maximum(self.words.counts, 1)

    def _previous(self, values: np.ndarray) -> np.ndarray:
        previous = np.roll(values, 1)
        previous[self.words.offsets[:-1][self.words.counts > 0]] = 0
        return previous


def _find_abusive_texts(text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the indices of texts in which any sliding window contains several abusive words."""
    lag = _PASSAGE_INSULTS - 1
    in_window = positions[lag:] - positions[:-lag] < _PASSAGE_WORDS
    return text_indices[lag:][in_window & (text_indices[lag:] == text_indices[:-lag])]


def _vote(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
    return (GOOD * good + BAD * bad).astype(np.int8)
