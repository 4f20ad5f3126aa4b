"""Toxicity of texts by a weighted lexicon of word stems.

Words of up to three letters are learnt whole, longer ones by how they begin. Scripts without
spaces between words are searched at every letter.

Texts are folded first, so that accents, lookalike characters and digits do not hide a word.
An Aho-Corasick automaton finds all stems of a block of texts in one pass. Hits within an
exception phrase do not count. The weight found is set against the length of the text.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesflow.llm.chars import code_points, folded_letters, look_up
from seriesflow.llm.words import blocks

STEM_LENGTHS = range(4, 11)  # a shorter word is an entry with a space behind it
UNSPACED_LENGTHS = range(1, 7)
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u3400-\u9fff\U00020000-\U00031fff]+")
LEAST_DOCS, LEAST_WEIGHT = 4, 2.0


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> str:
    """Learn stems, weights and exception phrases from labelled documents; returns JSON.

    ``labels`` has doc_id and toxic (0 or 1; null rows are left out). At most ``sample``
    documents of each label are used, those with the smallest hash of their id. Without toxic
    examples the lexicon is empty and nothing scores.
    """
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col("toxic") == label).select(F.col("doc_id").alias("_id"), "toxic")
        part = part.orderBy(F.xxhash64("_id"), "_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    share = labels.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0] or 0.0
    # The sample is bounded, so it is broadcast and the texts stay where they are.
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", F.col("toxic").cast("int"))
    # Only the sampled rows meet in one task; the tables are read by many.
    model = rows.repartition(1).sortWithinPartitions("toxic", "text").mapInArrow(lambda b: _fit(b, share), "model string").first()
    return model[0] if model else json.dumps({"stems": {}})  # an empty table has no task


def score_toxicity(docs: DataFrame, lexicon: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score every text: the columns to ``keep``, hits, weight and score from 0 to 1.

    ``hits`` counts matched words outside exception phrases. Null and empty texts have none.
    Kept columns go through the scoring, so no join is needed to filter by the result.
    """
    found = StructType.fromDDL("_hits int, _weight double, _score double")
    schema = StructType([*docs.select(*keep).schema, *found])
    scored = docs.select(*keep, F.col("text").cast("string").alias("_text")).mapInArrow(lambda b: _score(b, lexicon), schema)
    new = {"hits", "weight", "score"}
    return scored.select(*(c for c in keep if c not in new), *(F.col(f"_{c}").alias(c) for c in ("hits", "weight", "score")))


class Lexicon:
    def __init__(self, stems: dict[str, float], exceptions: list[str] = (), bias: float = -4.0, slope: float = 4.0):
        self.stems, self.exceptions, self.bias, self.slope = stems, set(exceptions), bias, slope
        self.automaton = ahocorasick.Automaton()
        for stem, weight in stems.items():
            self.automaton.add_word(stem if UNSPACED.match(stem) else f" {stem}", (len(stem), weight))
        self.automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[int, int, float, str]]:
        """Place, length, weight and phrase (with the word before) of every stem in folded text."""
        if self.stems:
            for end, (length, weight) in self.automaton.iter(text):
                begin = end - length + 1
                if UNSPACED.match(text, begin):  # the letters on both sides stand for the phrase
                    yield begin, length, weight, text[max(0, begin - 1) : end + 2]
                    continue
                stop, before = text.find(" ", begin), text.rfind(" ", 0, max(0, begin - 1))
                yield begin, length, weight, text[before + 1 : stop if stop >= 0 else len(text)]

    def weigh(self, text: str, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and total weight of the words hit in each text; a word counts by its best stem."""
        best: dict[int, float] = {}
        for begin, _, weight, phrase in self.hits(text):
            if phrase not in self.exceptions:
                best[begin] = max(weight, best.get(begin, 0.0))
        at = np.searchsorted(begins, np.fromiter(best, np.int64, len(best)), side="right") - 1
        weights = np.fromiter(best.values(), float, len(best))
        # Without hits numpy counts in integers, whatever the weights.
        return np.bincount(at, minlength=len(begins) - 1), np.bincount(at, weights, len(begins) - 1).astype(float)

    def score(self, weights: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.bias + self.slope * density(weights, words))))


def density(weights: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Weight against length: long texts need more of it, though not in proportion."""
    return np.log1p(weights / np.maximum(words / 100, 1) ** 0.5)


@lru_cache(4)
def load(model: str) -> Lexicon:
    return Lexicon(**json.loads(model))


def fold(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts as one folded string of words, where each begins, and its number of words."""
    codes, begins = code_points(texts)
    folded = look_up(folded_letters(), codes)
    folded[begins[1:] - 1] = 32
    folded[:-1][folded[:-1] == 10] = 32
    kept = folded != 0
    begins, folded = np.concatenate([[0], np.cumsum(kept)])[begins], folded[kept]
    starts = (folded != 32) & (np.concatenate([[32], folded[:-1]]) == 32)
    words = np.diff(np.concatenate([[0], np.cumsum(starts)])[begins])
    # One space in front, so that a first word is found as well.
    text = " " + folded.tobytes().decode("utf-32-le", "replace")
    for run in UNSPACED.finditer(text):  # two letters make about a word
        words[np.searchsorted(begins, run.start() - 1, side="right") - 1] += (run.end() - run.start() - 1) // 2
    return text, begins + 1, words


def _score(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    lexicon = load(model)
    for batch in batches:
        for block in blocks(batch, "_text"):
            text, begins, words = fold(block.column("_text"))
            hits, weights = lexicon.weigh(text, begins)
            yield pa.RecordBatch.from_arrays(
                [*block.columns[:-1], pa.array(hits, pa.int32()), pa.array(weights), pa.array(lexicon.score(weights, words))],
                [*block.schema.names[:-1], "_hits", "_weight", "_score"],
            )


def _fit(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for batch in batches:
        for block in blocks(batch):
            text, begins, _ = fold(block.column("text"))
            texts += [text[a - 1 : b] for a, b in zip(begins.tolist(), begins[1:].tolist())]
            toxic += block.column("toxic").to_pylist()
    model = learn(texts, np.array(toxic, bool), share)
    yield pa.RecordBatch.from_arrays([pa.array([json.dumps(model)])], ["model"])


def learn(texts: list[str], toxic: np.ndarray, share: float) -> dict:
    """Lexicon of folded texts with labels; ``share`` is the part of toxic texts at large."""
    many, few = int(toxic.sum()), int((~toxic).sum())
    least = max(LEAST_DOCS, many // 200)
    if not many or not few:
        return {"stems": {}}
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for n in range(1, STEM_LENGTHS[-1] + 1):  # an entry can be frequent only if the one it extends is
        found = Counter()
        for text in (t for t, own in zip(texts, toxic) if own):
            found.update(_entries(text, n, seen[1]))
        seen[1].update({stem: docs for stem, docs in found.items() if docs >= least})
    for text in (t for t, own in zip(texts, toxic) if not own):
        seen[0].update({e for n in range(1, STEM_LENGTHS[-1] + 1) for e in _entries(text, n, seen[1]) if e in seen[1]})
    likely = {s: 1.0 for s, n in seen[1].items() if n / many > 1.5 * seen[0][s] / few}

    # A phrase that clean texts repeat more than toxic ones do is an exception.
    where: tuple[dict, dict] = ({}, {})
    phrases: tuple[Counter, Counter] = (Counter(), Counter())
    finder = Lexicon(likely)
    for i, (text, own) in enumerate(zip(texts, toxic.tolist())):
        found = {(text[b : b + n], phrase) for b, n, _, phrase in finder.hits(text)}
        phrases[own].update({phrase for _, phrase in found})
        for stem, phrase in found:
            where[own].setdefault(stem, []).append((i, phrase))
    exceptions = {p for p, n in phrases[0].items() if n > 1 and n / few > phrases[1][p] / many}
    count = lambda own, stem: len({i for i, phrase in where[own].get(stem, ()) if phrase not in exceptions})
    weights: dict[str, float] = {}
    for stem in sorted(likely, key=lambda s: (len(s), s)):
        n = count(1, stem)
        weight = float(np.log((n + 0.5) / (many + 1)) - np.log((count(0, stem) + 0.5) / (few + 1)))
        starts = range(len(stem)) if UNSPACED.match(stem) else (0,)
        shorter = max((weights.get(stem[a:b], 0.0) for a in starts for b in range(a + 1, len(stem) + 1)), default=0.0)
        if n >= least and weight >= LEAST_WEIGHT and weight > shorter + 1:
            weights[stem] = weight
    exceptions = sorted(p for p in exceptions if any(s in p if UNSPACED.match(s) else f"{p} ".find(s, p.rfind(" ") + 1) == p.rfind(" ") + 1 for s in weights))

    lexicon = Lexicon(weights, exceptions)
    found = np.array([lexicon.weigh(t, np.array([0, len(t) + 1]))[1][0] for t in texts])
    x = density(found, np.array([len(t.split()) for t in texts]))
    share = min(max(share, 0.01), 0.99)
    bias, slope = _logistic(x, toxic, np.where(toxic, share / many, (1 - share) / few) * len(x))
    return {"stems": weights, "exceptions": exceptions, "bias": bias, "slope": slope}


def _entries(text: str, n: int, known: Counter) -> set[str]:
    """What a folded text has as possible entries of ``n`` letters; longer ones must extend a known one."""
    found = set()
    for word in set(text.split()):
        if len(word) >= n and not UNSPACED.match(word):
            if n < STEM_LENGTHS[0]:
                found.update([f"{word} "] if len(word) == n else [])
            elif n == STEM_LENGTHS[0] or word[: n - 1] in known:
                found.add(word[:n])
    if n in UNSPACED_LENGTHS:
        for run in UNSPACED.findall(text):
            found.update(run[k : k + n] for k in range(len(run) - n + 1) if n == 1 or run[k : k + n - 1] in known)
    return found


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic curve, by Newton's method with a slight pull to 0."""
    columns, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(columns @ beta)))
        slope = columns.T @ (weight * (y - p)) - 0.01 * beta
        step = np.linalg.solve((columns * (weight * p * (1 - p))[:, None]).T @ columns + 0.01 * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])
