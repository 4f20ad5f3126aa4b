"""Characters of many texts as one array of code points, with tables made by rule."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

TOP = 0x32000  # code points from here on hold no letters in common use


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by a line feed, and where each text begins."""
    joined = [t or "" for t in texts.to_pylist()]
    begins = np.cumsum([0, *(len(t) + 1 for t in joined)])
    return np.frombuffer("\n".join([*joined, ""]).encode("utf-32-le", "surrogatepass"), np.uint32), begins


@lru_cache(1)
def lower_letters() -> np.ndarray:
    """Per code point its lower-case letter, or 0 if it is no letter."""
    chars = map(chr, range(TOP))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], np.uint32)


# Characters often written for a Latin letter that they resemble, and the letter.
LOOKALIKES = dict(zip(
    "аеорсухіјѕһԁԛԝɡαεοριυνκτ" "0134578@$",
    "aeopcyxijshdqwgaeopiuvkt" "oieastbas",
))


@lru_cache(1)
def folded_letters() -> np.ndarray:
    """Per code point the plain lower-case letter that it stands for, a space, or 0 if it goes.

    Accents go, also those that follow their letter; vowel signs are part of a word. So do joiners, and so do disguises: lookalikes from other scripts, and digits for letters.
    """
    table = np.full(TOP, 32, np.uint32)
    for code in range(TOP):
        char = chr(code)
        if char in LOOKALIKES or char.isalpha():
            # A Korean syllable would be cut to its first consonant.
            base = char if "가" <= char <= "힣" else unicodedata.normalize("NFKD", char.lower())[0]
            table[code] = ord(LOOKALIKES.get(base, base))
        elif unicodedata.category(char)[0] == "M":
            kind = unicodedata.combining(char)
            table[code] = 0 if kind in (7, 8) or 10 <= kind <= 36 or kind >= 200 or 0xFE00 <= code <= 0xFE0F else code
        elif char in "\u200c\u200d":
            table[code] = 0
    table[10] = 10  # the end of a text
    return table


def look_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return table[np.minimum(codes, TOP - 1)]
