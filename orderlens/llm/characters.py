"""Character class lookup table for vectorized word splitting."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

SPACE, UPPER, LOWER, DIGIT, SYMBOL = 0, 1, 2, 4, 8
IN_WORD = UPPER | LOWER | DIGIT
# Covers the four Unicode planes with letters. Higher code points clip to the last entry, a symbol.
CLASSIFIED = 0x40000


@cache
def character_classes() -> np.ndarray:
    """Return the class of each code point, for lookup with `take(..., mode="clip")`.

    Caseless letters are classified as lowercase.
    """

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category in ("Lu", "Lt"):
            return UPPER
        default_class = SPACE if character.isspace() else SYMBOL
        return {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], default_class)

    return np.array(
        [classify(chr(code_point)) for code_point in range(CLASSIFIED)], np.uint8
    )
