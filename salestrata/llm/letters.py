"""Convert text to arrays of lower-case code points for vectorized hashing in character models."""

import sys
import unicodedata
from functools import cache

import numpy as np

# Only the first four Unicode planes contain letters.
_LETTER_CODE_POINT_LIMIT = 0x40000


@cache
def _build_case_fold_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = [
        c
        for c in map(chr, range(_LETTER_CODE_POINT_LIMIT))
        if unicodedata.category(c)[0] in "LM"
    ]
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def case_fold_letters(text: str) -> np.ndarray:
    """Map each letter or mark to its lower-case code point, and every other character to 0."""
    return _build_case_fold_table().take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
