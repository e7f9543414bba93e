"""Code points of a text buffer and their classes."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import regex

SPACE, LETTER, NUMBER, OTHER = range(4)


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and the position of each one's first byte."""
    text = data.tobytes().decode("utf-8", "surrogatepass")
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.flatnonzero((data & 0xC0) != 0x80)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, everything):
            table[ord(found.group()[0]):ord(found.group()[-1]) + 1] = kind
    return table
