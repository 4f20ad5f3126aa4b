"""Benchmark items in training documents, word for word or paraphrased.

Passages of documents and benchmark items are compared in a latent space: the leading singular
vectors of the TF-IDF table of passages, found by a distributed randomised decomposition.
Pairs that are near in it are confirmed by their longest common subsequence of words and by
the answer words, the rarest ones of the item. Word-for-word copies are found by hashes of whole
items, whatever stands around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.staging import Stage
from seriesflow.llm.words import Words, blocks, mix, ngram_hashes, segment_hash, split_words

FEATURES = 1 << 13
BEGIN = 1 << 15  # added to the first feature of a passage
RANK = 128
STEP = 24  # words; passages begin at every step
NEAR = 0.25  # cosine from which a pair is checked, at most; unrelated passages scatter by 1 / sqrt(RANK)
SHORT_WORDS = 8  # shorter items count only word for word
TELLING_WORDS = 3  # that a shorter item must hold; words that fill over 1/200 of all text don't tell
LEAST_RARITY = 0.05
FULL_WORDS = 16  # shorter items must agree in more of their words, and in all answer words
TEXT_BLOCK_BYTES = 1 << 19


@dataclass
class Item:
    """A benchmark item, or a part of a long one: word hashes in order, and its answer words."""

    item_id: int
    words: list[int]
    answer: set[int]


def find_leaks(docs: DataFrame, items: DataFrame, overlap: float = 0.6, item_block: int = 5000) -> DataFrame:
    """Find the items of (item_id, text) in the documents of (doc_id, text).

    A document leaks an item if a passage has at least ``overlap`` of its words in the same
    order, within a stretch half as long again as the item, and at least half of its answer
    words. Items of fewer than ``FULL_WORDS`` words need all answer words and a larger share, and
    those of fewer than ``SHORT_WORDS`` must occur whole; of these, items without ``TELLING_WORDS``
    words that are not frequent, such as "today", are found nowhere, since clean texts hold them too.
    Case does not matter; long items are searched in parts. Returns one row per document and
    item: doc_id, item_id, similarity (cosine) and overlap, both the best found, and both 1 for
    a word-for-word copy. Null and empty texts match nothing. The latent space is fitted on all
    documents; every passage of every document is searched, for ``item_block`` items at a time.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    count = items.count()
    found = spark.createDataFrame([], "doc_id long, item_id long, similarity double, overlap double")
    if not count:
        return found
    space, rarity = fit_space(docs)
    blocks_ = -(-count // item_block)
    for i in range(blocks_):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks_)) == i).toArrow()
        shared = spark.sparkContext.broadcast((space, _parts(block, rarity), overlap))  # at most a block of items
        found = found.unionByName(docs.mapInArrow(lambda b, s=shared: _search(b, *s.value), found.schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max("overlap").alias("overlap"))


def fit_space(docs: DataFrame, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Project hashed words to the latent space; also how rare each hashed word is.

    Fitted on the passages of all documents. Each product of the TF-IDF table, its transpose
    and a thin matrix is summed over tasks.
    """
    # The sums of a task have a fixed size, so their number follows the cores, not the files.
    tasks = max(16, docs.sparkSession.sparkContext.defaultParallelism)
    passages = Stage(docs.sparkSession, "latent").save(docs.select("text").mapInArrow(_passages, "features binary"), "passages").coalesce(tasks)
    counts = np.zeros(FEATURES)
    for row in passages.mapInArrow(_count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        counts[row["feature"]] = row["n"]
    rarity = np.log((counts.sum() + FEATURES) / (counts + 1))
    rarity = np.maximum(rarity - np.log(200), LEAST_RARITY).astype(np.float32)  # words that fill every text say little
    basis = np.random.default_rng(seed).standard_normal((FEATURES, RANK))
    for _ in range(2):
        basis = np.linalg.qr(_gram_times(passages, rarity, basis))[0]
    product = _gram_times(passages, rarity, basis, within=True)
    values, turn = np.linalg.eigh((product + product.T) / 2)
    # Directions are scaled alike, so that what all texts share does not drown the rest. Those
    # in which no passage reaches, as in a small corpus, say nothing and go.
    least = max(values.max(), 1e-9) * 1e-6
    scale = np.where(values > least, 1 / np.sqrt(np.maximum(values, least)), 0)
    return (rarity[:, None] * (basis @ turn * scale)).astype(np.float32), rarity


def _features(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - 13)).astype(np.int64)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each passage of a text, as 16-bit numbers; ``BEGIN`` marks a passage's first.

    A feature counts once in a passage, so that texts which repeat one word do not make up
    the leading directions.
    """
    for batch in batches:
        for block in blocks(batch):
            words = split_words(block.column("text"), lower=True)
            per_doc = -(-np.diff(words.first) // (2 * STEP))
            first, doc = np.cumsum(per_doc) - per_doc, words.doc
            key = (first[doc] + (np.arange(len(doc)) - words.first[doc]) // (2 * STEP)) * FEATURES + _features(words.hash)
            key.sort()
            row, feature = np.divmod(key[np.diff(key, prepend=-1) > 0], FEATURES)
            ends = 2 * np.searchsorted(row, first + per_doc)
            marked = (feature + BEGIN * (np.diff(row, prepend=-1) > 0)).astype("<u2")
            offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(marked)])], ["features"])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """What ``_passages`` gives, as one array for each block of texts."""
    for batch in batches:
        for block in blocks(batch, "features"):
            marked = np.frombuffer(b"".join(block.column("features").to_pylist()), "<u2")
            if len(marked):
                yield marked


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES, np.int64)
    for marked in _marked(batches):
        total += np.bincount(marked % BEGIN, minlength=FEATURES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES), pa.int32()), pa.array(total)], ["feature", "n"])


def _sum_rows(table: np.ndarray, at: np.ndarray, group: np.ndarray, groups: int, width: int) -> np.ndarray:
    """Sum of the rows ``at`` of a table for each group; ``group`` is sorted.

    Groups are filled up to pieces of ``width`` rows, and few pieces are fetched at a time, so
    that they stay in the processor's cache.
    """
    size = np.bincount(group, minlength=groups)
    pieces = -(-size // width)
    rows, used = np.zeros(pieces.sum() * width, np.int64), np.zeros((pieces.sum(), 1, width), table.dtype)
    place = np.arange(len(group)) + np.repeat((np.cumsum(pieces) - pieces) * width - np.cumsum(size) + size, size)
    rows[place], used.reshape(-1)[place] = at, 1
    sums, step = np.empty((len(used), table.shape[1]), table.dtype), max(1, 2048 // width)
    for a in range(0, len(sums), step):
        part = table.take(rows[a * width : (a + step) * width], axis=0, mode="clip")
        np.matmul(used[a : a + step], part.reshape(-1, width, table.shape[1]), out=sums[a : a + step, None])
    total = np.zeros((groups, table.shape[1]), table.dtype)
    if len(sums):
        total[pieces > 0] = np.add.reduceat(sums, (np.cumsum(pieces) - pieces)[pieces > 0])
    return total


def _gram_times(passages: DataFrame, rarity: np.ndarray, basis: np.ndarray, within: bool = False, slices: int = 16) -> np.ndarray:
    """The TF-IDF table's transpose times the table times ``basis``; tasks send partial sums.

    Passages have unit length. With ``within``, the result is multiplied by the transpose of ``basis``.
    """
    shared = passages.sparkSession.sparkContext.broadcast((rarity, (rarity[:, None] * basis).astype(np.float32)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, matrix = shared.value
        total = np.zeros((RANK if within else FEATURES, RANK))
        for marked in _marked(batches):
            row, feature = np.cumsum(marked >= BEGIN) - 1, marked % BEGIN
            image = _sum_rows(matrix, feature, row, row[-1] + 1, 2 * STEP)
            scaled = image / np.bincount(row, weight[feature] ** 2)[:, None].astype(np.float32)
            if within:
                total += image.T @ scaled
            else:
                order = np.argsort(feature, kind="stable")
                total += _sum_rows(scaled, row[order], feature[order], FEATURES, 32)
        if not within:
            total *= weight[:, None]
        parts = [p.astype(np.float32).tobytes() for p in np.split(total, slices)]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(parts, pa.binary())], ["slice", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s, np.float32).astype(float) for s in table.column("sums").to_pylist())
        return pa.table({"slice": table.column("slice")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    sums = passages.mapInArrow(multiply, "slice int, sums binary").groupBy("slice").applyInArrow(add, "slice int, sums binary")
    rows = sorted((r["slice"], bytes(r["sums"])) for r in sums.collect())
    return np.concatenate([np.frombuffer(s) for _, s in rows]).reshape(-1, RANK) if rows else np.zeros((RANK if within else FEATURES, RANK))


def _parts(table: pa.Table, rarity: np.ndarray) -> list[Item]:
    """Items with their words; one longer than three steps is cut into parts of that length."""
    found = []
    for batch in table.to_batches():
        words = split_words(batch.column("text"), lower=True)
        for item, a, b in zip(batch.column("item_id").to_pylist(), words.first.tolist(), words.first[1:].tolist()):
            pieces = max(1, round((b - a) / (3 * STEP) + 0.49)) if b > a else 0
            for part in np.array_split(words.hash[a:b], pieces) if pieces else []:
                rare = rarity[_features(part)]
                if len(part) < SHORT_WORDS and np.count_nonzero(rare > np.float32(LEAST_RARITY)) < TELLING_WORDS:
                    continue
                rarest = np.argsort(-rare, kind="stable")[: max(1, min(6, len(part) // 4))]
                found.append(Item(item, part.tolist(), set(part[rarest].tolist())))
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _search(batches: Iterator[pa.RecordBatch], space: np.ndarray, items: list[Item], overlap: float) -> Iterator[pa.RecordBatch]:
    # Passages of two steps hold any item of one step whole; those of four hold any of three.
    scales = [_Scale(steps, own, space) for steps, own in (
        (2, [i for i in items if SHORT_WORDS <= len(i.words) <= STEP]), (4, [i for i in items if len(i.words) > STEP]),
    ) if own]
    copies = _Copies(items)
    for batch in batches:
        for block in blocks(batch, limit=TEXT_BLOCK_BYTES):
            words = split_words(block.column("text"), lower=True)
            per_doc = -(-np.diff(words.first) // STEP)
            if not per_doc.sum():
                continue
            doc, first = np.repeat(np.arange(len(per_doc)), per_doc), np.cumsum(per_doc) - per_doc
            step = first[words.doc] + (np.arange(len(words.hash)) - words.first[words.doc]) // STEP
            passages = _passage_sums(step, _features(words.hash), doc, space, [scale.steps for scale in scales])
            begin = words.first[doc] + STEP * (np.arange(len(doc)) - first[doc])
            rows = [(d, item, 1.0, 1.0) for d, item in copies.find(words)]
            for scale in scales:
                for p, i, cosine in scale.candidates(passages[scale.steps], doc, words.hash, step):
                    passage = words.hash[begin[p] : min(begin[p] + scale.steps * STEP, words.first[doc[p] + 1])]
                    n = len(scale.items[i].words)
                    share = _common(n, scale.places[i], passage.tolist(), least := _least_share(n, overlap))
                    if share >= least:
                        rows.append((int(doc[p]), scale.items[i].item_id, cosine, share))
            if rows:
                docs, ids, cosines, shares = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(docs)), pa.array(ids, pa.int64()), pa.array(cosines), pa.array(shares)],
                    ["doc_id", "item_id", "similarity", "overlap"],
                )


def _passage_sums(step: np.ndarray, feature: np.ndarray, doc: np.ndarray, space: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """Latent sums of the passages that begin at each step, for each length in steps.

    A feature counts once in a passage, so that a repeated word does not drown the others.
    ``step`` has the step of each word, ``doc`` the text of each step.
    """
    steps, most = len(doc), max(lengths, default=0)
    key = feature * steps + step
    key.sort()
    feature, step = np.divmod(key[np.diff(key, prepend=-1) > 0], steps)
    # Steps since the same text last had the feature: passages that begin before count it there.
    since = np.full(len(step), most)
    again = 1 + np.flatnonzero((feature[1:] == feature[:-1]) & (doc[step[1:]] == doc[step[:-1]]))
    since[again] = np.minimum(step[again] - step[again - 1], most)
    order = np.argsort(step, kind="stable")
    step, feature, since = step[order], feature[order], since[order]
    sums = _sum_rows(space, feature, step, steps, STEP)
    total, found = sums.copy(), {}
    for k in range(1, most + 1):
        if k in lengths:
            found[k] = total.copy()
        if k < most:
            old = since == k
            sums -= _sum_rows(space, feature[old], step[old], steps, 8)
            total[:-k] += np.where((doc[k:] == doc[:-k])[:, None], sums[k:], 0)
    return found


class _Copies:
    """Finds items word for word: by the hash of their first words, then by that of the whole."""

    def __init__(self, items: list[Item]):
        whole: dict[tuple[int, int], set[int]] = {}
        begins: dict[int, set[tuple[int, int]]] = {}
        for item in items:
            words, n = np.array(item.words, np.uint64), len(item.words)
            size = min(n, SHORT_WORDS)
            begins.setdefault(size, set()).add((int(ngram_hashes(words[:size], size)[0]), n))
            whole.setdefault((n, int(segment_hash(words, np.array([0]), np.array([n]))[0])), set()).add(item.item_id)
        self.whole = whole
        self.hashes = np.array(sorted({h for _, h in whole}), np.uint64)
        # Items that begin alike are looked up once for each length, not one by one.
        self.begins = {size: tuple(np.array(c, t) for c, t in zip(zip(*sorted(own)), (np.uint64, np.int64))) for size, own in begins.items()}

    def find(self, words: Words) -> set[tuple[int, int]]:
        """Text and item of every copy."""
        found = set()
        for size, (begin, lengths) in self.begins.items():
            grams = ngram_hashes(words.hash, size)
            left = np.searchsorted(begin, grams)
            at = np.flatnonzero(begin[np.minimum(left, len(begin) - 1)] == grams)
            many = np.searchsorted(begin, grams[at], "right") - left[at]
            n = lengths[np.arange(many.sum()) + np.repeat(left[at] - np.cumsum(many) + many, many)]
            at = np.repeat(at, many)
            doc = np.searchsorted(words.first, at, "right") - 1
            inside = at + n <= words.first[doc + 1]
            at, n, doc = at[inside], n[inside], doc[inside]
            hashes = segment_hash(words.hash, at, at + n)
            same = np.isin(hashes, self.hashes)
            for key in set(zip(doc[same].tolist(), n[same].tolist(), hashes[same].tolist())):
                found.update((key[0], item) for item in self.whole.get(key[1:], ()))
        return found


class _Scale:
    """Items that are searched in passages of the same number of steps."""

    def __init__(self, steps: int, items: list[Item], space: np.ndarray):
        self.steps, self.items = steps, items
        self.latent = _unit(np.stack([space[np.unique(_features(np.array(i.words, np.uint64)))].sum(axis=0) for i in items]))
        # An item that fills only part of a passage cannot be very near to it.
        self.near = np.minimum(NEAR, 0.3 * np.sqrt([len(i.words) / (steps * STEP) for i in items]))
        self.places = [_places(i.words) for i in items]
        answers = sorted((word, i) for i, item in enumerate(items) for word in item.answer)
        self.answers = np.array([word for word, _ in answers], np.uint64)
        self.owner = np.array([i for _, i in answers])
        self.needed = np.array([len(i.answer) if len(i.words) < FULL_WORDS else -(-len(i.answer) // 2) for i in items])

    def candidates(self, passages: np.ndarray, doc: np.ndarray, hashes: np.ndarray, step: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passages near an item that also hold enough of its answer words: passage, item, cosine."""
        cosine = _unit(passages) @ self.latent.T
        left, right = (np.searchsorted(self.answers, hashes, side) for side in ("left", "right"))
        many = right - left
        answer = np.arange(many.sum()) + np.repeat(left - np.cumsum(many) + many, many)
        last = np.repeat(step, many)
        held = []
        for k in range(self.steps):  # a word belongs to the passages that begin up to so many steps before
            p = last - k
            ok = (p >= 0) & (doc[p] == doc[last])
            held.append(p[ok] * len(self.answers) + answer[ok])
        p, answer = np.divmod(np.unique(np.concatenate(held)), len(self.answers))
        pair, n = np.unique(p * len(self.items) + self.owner[answer], return_counts=True)
        p, i = np.divmod(pair, len(self.items))
        good = (n >= self.needed[i]) & (cosine[p, i] >= self.near[i])
        yield from zip(p[good].tolist(), i[good].tolist(), cosine[p, i][good].tolist())


def _places(words: list[int]) -> dict[int, int]:
    """Each word's places as the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _least_share(n: int, overlap: float) -> float:
    """The share of an item of ``n`` words that must be found; at 8 words one may differ, for an ``overlap`` of 0.6."""
    return 1 - (1 - overlap) * min(1, (n - 4) / (FULL_WORDS - 4))


def _common(n: int, places: dict[int, int], passage: list[int], least: float) -> float:
    """Longest common subsequence within a stretch of 1.5 times the item's ``n`` words, as a share of the item.

    If the whole passage has less than ``least`` in common, no stretch is tried.
    """
    stretch, full = n + n // 2, (1 << n) - 1

    def length(words: list[int]) -> int:
        row = full
        for word in words:
            hit = row & places.get(word, 0)
            row = ((row + hit) | (row - hit)) & full
        return n - row.bit_count()

    most, best = length(passage), 0
    if most < least * n or len(passage) <= stretch:
        return most / n
    for begin, word in enumerate(passage):
        if word in places and best < most:
            best = max(best, length(passage[begin : begin + stretch]))
    return best / n
