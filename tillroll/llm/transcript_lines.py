"""Line-level feature extraction and Viterbi decoding for chat transcripts."""

import re
import zlib
from collections import Counter

import numpy as np

# Common speaker marker formats at the start of a line. Each captures the speaker name.
_SPEAKER_NAME_PATTERN = r"([^\W\d][\w.'-]{0,23}(?: [\w.'-]{1,23})?)"
_MARKER_STYLES = (
    rf"<\|im_start\|>{_SPEAKER_NAME_PATTERN}$",
    rf"<\|?{_SPEAKER_NAME_PATTERN}\|?>",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?",
    rf"#{{1,4}} ?{_SPEAKER_NAME_PATTERN}(?::|$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"{_SPEAKER_NAME_PATTERN}:(?= |$)",
    rf"{_SPEAKER_NAME_PATTERN}>(?= |$)",
)
_MARKER_PATTERN = re.compile(rf"(?:{'|'.join(_MARKER_STYLES)}) ?")

_NAME_BUCKETS = 4096
_ENDINGS = {character: index for index, character in enumerate(".?!:", 1)}

# Categorical line features and their cardinalities.
FEATURES = {
    "marker style": len(_MARKER_STYLES) + 1,
    "speaker name": _NAME_BUCKETS + 1,
    "marker is in the transcript's main style": 3,
    "follows a blank line": 2,
    "length": 12,
    "length up to the next marker": 14,
    "last character": len(_ENDINGS) + 1,
}


def split_lines(text: str) -> list[str]:
    """Split text on LF or CRLF line endings."""
    return text.replace("\r\n", "\n").split("\n")


def strip_marker(line: str) -> str:
    """Remove the leading speaker marker from a line, if present."""
    marker = _MARKER_PATTERN.match(line)
    return line[marker.end() :] if marker else line


def extract_line_features(lines: list[str]) -> np.ndarray:
    """Return one row of feature values per line, offset into a shared index space."""
    markers = [_MARKER_PATTERN.match(line) for line in lines]
    style_counts = Counter(marker.lastindex for marker in markers if marker)
    main_style = (
        markers[0].lastindex
        if markers[0]
        else max(style_counts, key=style_counts.get, default=0)
    )
    rows, chars_to_next_marker = [], 0
    for index in reversed(range(len(lines))):
        line, marker = lines[index], markers[index]
        style = marker.lastindex if marker else 0
        chars_to_next_marker += len(line)
        rows.append(
            (
                style,
                style
                and 1 + zlib.crc32(marker[style].lower().encode()) % _NAME_BUCKETS,
                style and 1 + (style == main_style),
                index > 0 and not lines[index - 1].strip(),
                len(line).bit_length(),
                chars_to_next_marker.bit_length() if marker else 0,
                _ENDINGS.get(line[-1:], 0),
            )
        )
        chars_to_next_marker = 0 if marker else chars_to_next_marker
    cardinalities = np.array(list(FEATURES.values()))
    return np.minimum(rows[::-1], cardinalities - 1) + (
        np.cumsum(cardinalities) - cardinalities
    )


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Decode the most likely state sequence from log probabilities. Ties go to the lower state.

    ``transitions`` is indexed by (from, to) and ``emissions`` by (step, state).
    """
    best_scores = initial + emissions[0]
    backpointers = np.empty(emissions.shape, np.int16)
    for step in range(1, len(emissions)):
        candidate_scores = best_scores[:, None] + transitions
        backpointers[step] = candidate_scores.argmax(axis=0)
        best_scores = candidate_scores.max(axis=0) + emissions[step]
    path = [int(best_scores.argmax())]
    for step in range(len(emissions) - 1, 0, -1):
        path.append(int(backpointers[step, path[-1]]))
    return path[::-1]
