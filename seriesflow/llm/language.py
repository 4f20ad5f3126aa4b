"""Languages of texts, span by span.

Each word is scored for each language by its letter trigrams; the script of the word narrows
the candidates. The most likely path through the words (Viterbi), with a penalty for each
switch, splits mixed texts into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.chars import code_points, look_up, lower_letters
from seriesflow.llm.words import blocks

BINS = 1 << 15
SWITCH_PENALTY = 10.0
TEXT_BLOCK_BYTES = 2 << 20
CELLS = 200_000  # words held at a time in the path search

# First code point of each range of letters that tells a script; ranges reach to the next.
SCRIPTS = {
    "Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590, "Arabic": 0x0600,
    "Devanagari": 0x0900, "Bengali": 0x0980, "Gurmukhi": 0x0A00, "Gujarati": 0x0A80, "Oriya": 0x0B00, "Tamil": 0x0B80,
    "Telugu": 0x0C00, "Kannada": 0x0C80, "Malayalam": 0x0D00, "Sinhala": 0x0D80, "Thai": 0x0E00, "Lao": 0x0E80,
    "Tibetan": 0x0F00, "Burmese": 0x1000, "Georgian": 0x10A0, "Hangul jamo": 0x1100, "Ethiopic": 0x1200, "Khmer": 0x1780,
    "Mongolian": 0x1800, "Latin extended": 0x1D00, "Greek extended": 0x1F00, "Kana": 0x3040, "Han": 0x3400, "Hangul": 0xAC00,
    "Other": 0xD7B0, "Rare Han": 0x20000,
}
_SCRIPT_STARTS = np.array(list(SCRIPTS.values()))


@dataclass
class LanguageModel:
    names: list[str]
    scores: np.ndarray  # log-likelihood of each trigram bin by language
    writes: np.ndarray  # scripts x languages: whether the language uses the script


@dataclass
class Letters:
    """Words of letters in a block of texts: trigram bins per letter, and where words begin."""

    bins: np.ndarray
    scripts: np.ndarray
    begin: np.ndarray
    doc: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all texts of (text, lang); rows where either is null are left out.

    The counts summed over the table have one row per language and trigram bin at most.
    """
    docs = docs.where("lang is not null and text is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = docs.mapInArrow(_count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.zeros((BINS + len(SCRIPTS), len(names)))
    table[counts["bin"], np.searchsorted(names, counts["lang"])] = counts["n"]
    trigrams, scripts = table[:BINS] + 0.5, table[BINS:]
    return LanguageModel(names, np.log(trigrams / trigrams.sum(0)).astype(np.float32), scripts > 0.01 * scripts.sum(0))


def label_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label the texts of (doc_id, text): doc_id, language, score and spans.

    ``language`` has the most letters of the text and ``score`` is its share of them. ``spans``
    lists language, first word and number of words, where words are runs of letters. A text
    without letters, or null, has no language, score 0 and no spans.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size follows the languages, not the texts
    return docs.mapInArrow(
        lambda b: _label(b, shared.value, switch_penalty),
        "doc_id long, language string, score double, spans array<struct<language:string,first:int,words:int>>",
    )


def _letters(texts: pa.Array) -> Letters:
    codes, begins = code_points(texts)
    lower = look_up(lower_letters(), codes)
    at = np.flatnonzero(lower)
    before = np.where(at > 0, lower[at - 1], 0)
    after = lower[at + 1]  # a text ends with a line feed
    bins = (before * np.uint32(0x9E3779B1) ^ lower[at] * np.uint32(0x85EBCA6B) ^ after * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    begin = np.flatnonzero(before == 0)
    scripts = np.searchsorted(_SCRIPT_STARTS, lower[at[begin]], side="right") - 1
    return Letters(bins >> np.uint32(17), scripts, begin, np.searchsorted(begins, at[begin], side="right") - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for block in blocks(batch, limit=TEXT_BLOCK_BYTES):
            letters = _letters(block.column("text"))
            langs = block.column("lang").dictionary_encode()
            names, of = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            sizes = np.diff(np.append(letters.begin, len(letters.bins)))
            own = of[letters.doc]
            for i, name in enumerate(names):
                total = totals.setdefault(name, np.zeros(BINS + len(SCRIPTS), np.int64))
                total[:BINS] += np.bincount(letters.bins[np.repeat(own == i, sizes)], minlength=BINS)
                total[BINS:] += np.bincount(letters.scripts[own == i], sizes[own == i], len(SCRIPTS)).astype(np.int64)
    for name, total in totals.items():
        bins = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(bins)), pa.array(bins, pa.int32()), pa.array(total[bins])], ["lang", "bin", "n"])


def _label(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    kinds = len(model.names)
    names = pa.array(model.names, pa.string())
    for batch in batches:
        for block in blocks(batch, limit=TEXT_BLOCK_BYTES):
            n, letters = block.num_rows, _letters(block.column("text"))
            language, share = np.full(n, -1), np.zeros(n)
            path = np.zeros(0, np.int64)
            if len(letters.begin) and kinds:
                scores = np.stack([np.add.reduceat(model.scores[:, k][letters.bins], letters.begin) for k in range(kinds)], axis=1)
                may = model.writes[letters.scripts]
                scores[~may & may.any(axis=1)[:, None]] = -1e4  # a script that no language uses decides nothing
                path = best_paths(scores, np.searchsorted(letters.doc, np.arange(n + 1)), penalty)
                sizes = np.diff(np.append(letters.begin, len(letters.bins)))
                by = np.bincount(letters.doc * kinds + path, sizes, n * kinds).reshape(n, kinds)
                some = by.sum(axis=1) > 0
                language[some] = by[some].argmax(axis=1)
                share[some] = by[some].max(axis=1) / by[some].sum(axis=1)
            first = np.searchsorted(letters.doc, np.arange(n + 1)) if len(path) else np.zeros(n + 1, np.int64)
            doc = letters.doc[: len(path)]
            new = np.ones(len(path), bool)
            new[1:] = (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])
            at = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays([
                names.take(pa.array(path[at], pa.int32())), pa.array(at - first[doc[at]], pa.int32()),
                pa.array(np.diff(np.append(at, len(path))), pa.int32()),
            ], ["language", "first", "words"])
            found = names.take(pa.array(language, pa.int32(), mask=language < 0))
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), found, pa.array(share),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first), pa.int32()), spans),
            ], ["doc_id", "language", "score", "spans"])


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best state of every word; text d has the words first[d]:first[d + 1].

    Texts of similar length run through the search side by side.
    """
    path = np.zeros(len(scores), np.int64)
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    while len(order):
        longest = int(sizes[order[0]])
        group, order = np.split(order, [max(1, min(512, CELLS // longest))])
        inside = np.arange(longest)[:, None] < sizes[group]
        at = np.where(inside, first[group] + np.arange(longest)[:, None], 0)
        padded = np.where(inside[:, :, None], scores[at], 0)  # words x texts x states
        came = np.empty(padded.shape, np.int16)
        stay, rows = np.arange(scores.shape[1], dtype=np.int16), np.arange(len(group))
        value = padded[0]
        for t in range(1, longest):
            top = value.argmax(axis=1)
            switch = value[rows, top][:, None] - penalty
            came[t] = np.where(switch > value, top[:, None], stay)
            value = np.maximum(value, switch) + padded[t]
        state = value.argmax(axis=1)
        states = np.empty((longest, len(group)), np.int64)
        for t in range(longest - 1, -1, -1):
            states[t] = state
            state = came[t, rows, state] if t else state
        path[at[inside]] = states[inside]
    return path
