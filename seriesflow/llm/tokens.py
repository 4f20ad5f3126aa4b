"""Token ids of whole texts with a ``tokenizers`` vocabulary file, many texts at a time.

A tokenizer that drops white space gives a text the ids of its words, one after the other.
So each distinct word of a block is encoded once and its ids are copied to all its places.
Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 120_000


class TokenEncoder:
    """``encode(texts)`` returns all ids and, per text, where its ids begin."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            plan = json.load(f)
        self.pattern = _word_pattern(plan)
        self.split = regex.compile(self.pattern).findall if self.pattern else None
        # Below U+0100 lower case and composed form need no context, so the pieces of such
        # words go to the model directly, unless a special token could begin there.
        special = "".join({t["content"][0] for t in plan.get("added_tokens", [])})
        self.plain = regex.compile(rf"[[!-~¡-ÿ]--[\u00ad{regex.escape(special)}]]+", regex.V1).fullmatch
        self.words: dict[str, int] = {}  # word -> its row in sizes and begins
        self.pieces: dict[str, list[int]] = {}
        self.ids, self.begins = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.split:
            found = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts.to_pylist()]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten().dictionary_encode()
        kept = len(self.words)
        distinct = words.dictionary.to_pylist()
        row = [*map(self.words.get, distinct)]
        for i, known in enumerate(row):
            if known is None:
                row[i] = self._add(distinct[i])
        row = np.array(row, np.int64)
        ids, begins = np.array(self.ids), np.array(self.begins)
        if kept > CACHED_WORDS:  # words of this block alone
            for word in list(islice(reversed(self.words), len(self.words) - kept)):
                del self.words[word]
            del self.begins[kept + 1 :], self.ids[self.begins[kept] :]
        at = row[words.indices.to_numpy(zero_copy_only=False)]
        n = begins[at + 1] - begins[at]
        to = np.concatenate([[0], np.cumsum(n)])
        place = np.arange(to[-1]) + np.repeat(begins[at] - to[:-1], n)
        return ids[place], to[parts.offsets.to_numpy() - parts.offsets[0].as_py()]

    def _add(self, word: str) -> int:
        self.ids.extend(self._encode_word(word))
        self.begins.append(len(self.ids))
        row = self.words[word] = len(self.words)
        return row

    def _encode_word(self, word: str) -> list[int]:
        if not self.plain(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        if word.isalpha():
            return self._piece(word)
        return [i for piece in self.split(word) for i in self._piece(piece)]

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            spelt = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_byte_alphabet())
            ids = [t.id for t in self.tokenizer.model.tokenize(spelt)]
            if len(self.pieces) < CACHED_WORDS:
                self.pieces[piece] = ids
        return ids


def _word_pattern(plan: dict) -> str | None:
    """The pattern of pieces if the tokenizer lower-cases, drops white space and spells bytes."""
    steps = (plan.get("pre_tokenizer") or {}).get("pretokenizers", [])
    norms = [n.get("type") for n in (plan.get("normalizer") or {}).get("normalizers", [])]
    if [s.get("type") for s in steps] != ["Split", "ByteLevel"] or norms != ["NFC", "Replace", "Lowercase"]:
        return None
    split, spell = steps
    if split["behavior"] != "Removed" or not split["invert"] or spell["add_prefix_space"] or spell["use_regex"]:
        return None
    return split["pattern"]["Regex"]


@lru_cache(1)
def _byte_alphabet() -> dict[int, str]:
    """Byte-level spelling: printable Latin-1 stands for itself, other bytes count up from U+0100."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in kept]
    return {b: chr(0x100 + i) for i, b in enumerate(rest)}


@lru_cache(2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per Python worker and vocabulary file."""
    return TokenEncoder(path)
