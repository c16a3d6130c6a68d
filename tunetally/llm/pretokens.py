"""Pre-tokenization: splitting text into the pieces within which BPE merges apply.

``SPLIT_PATTERN`` defines the pre-tokens. Each boundary depends only on a few neighboring characters, so the same
boundaries can be computed for many texts at once with vectorized comparisons of shifted arrays.
"""

import sys
from collections.abc import Sequence

import numpy as np
import regex

# The pre-tokens used by the BPE rank files: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Code points of the letters and numbers added after Unicode 16. tiktoken treats them as symbols.
_POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_POST_UNICODE_16_CHARS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_CODE_POINTS
)
_LETTERS = rf"[\p{{L}}--[{_POST_UNICODE_16_CHARS}]]"
_NUMBERS = rf"[\p{{N}}--[{_POST_UNICODE_16_CHARS}]]"
_SPLIT_REGEX = regex.compile(
    SPLIT_PATTERN.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", _NUMBERS),
    regex.VERSION1,
)
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


def pretoken_start_mask(texts: Sequence[str]) -> np.ndarray:
    """Return a boolean mask over the concatenated texts that marks the first character of each pre-token."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.cumsum([0, *map(len, texts)])] = True
    char_classes = _CHAR_CLASSES.take(code_points)

    is_start = is_text_boundary.copy()
    class_changes = (char_classes[1:] != char_classes[:-1]) & ~is_text_boundary[1:-1]
    # The last character of a whitespace run is split off and, if it is a space, joins the next pre-token.
    is_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_start[:-2] |= class_changes & (char_classes[:-1] == _SPACE)

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[:-1]


def piece_lengths(text: str) -> np.ndarray:
    """Return the length of each pre-token in ``text``."""
    return np.diff(
        np.flatnonzero(pretoken_start_mask([text])), append=len(text)
    ).astype(np.int32)


def piece_end(text: str, start: int) -> int:
    """Return the end offset of the pre-token at ``start``, scanning only as far as needed."""
    return _SPLIT_REGEX.match(text, start).end()


def _build_char_classes() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    for code_range in _POST_UNICODE_16_CODE_POINTS.split():
        first, _, last = code_range.partition("-")
        char_classes[int(first, 16) : int(last or first, 16) + 1] = _SIGN
    return char_classes


_CHAR_CLASSES = _build_char_classes()
