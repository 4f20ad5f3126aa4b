"""Ranked search for words: the best documents for each item of a query set, with integer scores.

The words of the items are dealt out to owners, the rarest to the first one. Documents stand
in blocks, and within a block each item has a bundle of the documents found so far with their
scores. The bundles pass from owner to owner; each adds what its words contribute. After each
owner a histogram of the scores shows what the k-th best of an item has at least, and documents
that the owners to come cannot lift up to that leave the bundle. So frequent words, which come
last, only add to documents that can still win, and the result is that of scoring everything.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.staging import Stage

TERMS = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall  # ASCII letters and digits, and all beyond ASCII
BLOCK_ROWS = 4096
BUNDLE = "block long, item int, docs array<int>, scores array<long>, best array<long>"


def search(docs: DataFrame, items: DataFrame, k: int = 50, owners: int = 4, item_block: int = 1000) -> DataFrame:
    """The k best documents of (doc_id, text) for each item of (item_id, text).

    Only A to Z are lower-cased. Rows of ``items`` with equal ids, null included, form one item.
    Every row of ``docs`` is a document, also where ids are null or repeat. Returns item_id, rank
    from 1, doc_id and score: documents with a score above 0, ties to the smaller doc_id, null
    first. Items without a match, and empty tables, give no rows. Items are handled in blocks of
    about ``item_block``, each with its own pass over ``docs``.
    """
    spark, stage, found = docs.sparkSession, Stage(docs.sparkSession, "lexical-search"), None
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    items = items.select("item_id", F.col("text").cast("string").cast("binary"))
    id_type = items.schema["item_id"].dataType.simpleString()
    blocks = -(-items.select("item_id").distinct().count() // item_block)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        terms: dict = {}
        for row in own:
            terms.setdefault(row["item_id"], set()).update(TERMS((row["text"] or b"").lower()))
        best = _search(docs, [sorted(t) for t in terms.values()], k, owners, stage)
        if best is not None:
            names = spark.createDataFrame(list(enumerate(terms)), f"item int, item_id {id_type}")
            best = best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
            found = best if found is None else found.unionByName(best)
    return found if found is not None else spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")


def _search(docs: DataFrame, items: list[list[bytes]], k: int, owners: int, stage: Stage) -> DataFrame | None:
    """Matches of one block of items, each given by its distinct terms."""
    term_ids = {t: i for i, t in enumerate(sorted(set(chain.from_iterable(items))))}
    hits = stage.save(docs.mapInArrow(
        lambda b: _find_terms(b, term_ids), "block long, doc int, doc_id long, n long, terms array<int>, times array<int>"
    ), "hits")
    totals = hits.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(term_ids), np.int64)
    for term, n in hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of the items
        held[term] = n
    if not held.any():
        return None
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    rarest = np.argsort(held, kind="stable")
    owner = np.zeros(len(held), np.int32)  # owners have about equal numbers of postings
    owner[rarest] = np.minimum(np.cumsum(held[rarest]) * owners // (held.sum() + 1), owners - 1)
    index = stage.save(hits.mapInArrow(
        lambda b: _contributions(b, weights, owner, *totals), "owner int, block long, term int, docs array<int>, gains array<long>"
    ), "index")
    most = np.zeros(len(held), np.int64)
    for term, gain in index.groupBy("term").agg(F.max(F.array_max("gains"))).collect():
        most[term] = gain

    wanted = [np.array([term_ids[t] for t in item], np.int64) for item in items]
    bundles = docs.sparkSession.createDataFrame([], BUNDLE)
    floor = np.ones(len(items), np.int64)
    for turn in range(owners):
        terms = [t[owner[t] == turn] for t in wanted]
        to_come = np.array([most[t[owner[t] > turn]].sum() for t in wanted], np.int64)
        pairs = bundles.groupBy("block").cogroup(index.where(F.col("owner") == turn).groupBy("block"))
        bundles = stage.save(pairs.applyInArrow(_owner(terms, floor - to_come, k, turn == owners - 1), BUNDLE), f"owner-{turn}")
        upto = F.sum("n").over(Window.partitionBy("item").orderBy(F.desc("score")))
        scores = bundles.select("item", F.explode("best").alias("score")).groupBy("item", "score").agg(F.count("*").alias("n"))
        kth = scores.withColumn("upto", upto).where(F.col("upto") >= k).groupBy("item").agg(F.max("score"))
        for item, score in kth.collect():
            floor[item] = max(floor[item], score)

    found = bundles.select("block", "item", F.explode(F.arrays_zip("docs", "scores")).alias("m")).select(
        "block", "item", F.col("m.docs").alias("doc"), F.col("m.scores").alias("score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "block", "doc")
    return found.join(hits.select("block", "doc", "doc_id"), ["block", "doc"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _find_terms(batches: Iterator[pa.RecordBatch], term_ids: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Number of terms of each text, and how often it has those of the items.

    Documents of a block are numbered in order of doc_id, so that ties can be settled within it.
    """
    numbers = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending")], null_placement="at_start"))
            sizes, counts = [], []
            for text in rows.column("text"):
                words = TERMS((text.as_py() or b"").lower())
                sizes.append(len(words))
                counts.append(Counter(filter(term_ids.__contains__, words)))
            ends = np.cumsum([0, *map(len, counts)])
            terms = np.fromiter(map(term_ids.__getitem__, chain.from_iterable(counts)), np.int32, ends[-1])
            times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int32, ends[-1])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(rows), next(numbers))), pa.array(np.arange(len(rows), dtype=np.int32)), rows.column("doc_id"),
                pa.array(sizes, pa.int64()), _lists(ends, terms), _lists(ends, times),
            ], ["block", "doc", "doc_id", "n", "terms", "times"])


def _contributions(batches: Iterator[pa.RecordBatch], weights: np.ndarray, owner: np.ndarray, docs: int, words: int) -> Iterator[pa.RecordBatch]:
    """What each term adds to the score of each document, by owner, block and term."""
    for batch in batches:
        each = pc.list_value_length(batch.column("terms")).to_numpy()
        block, doc, n = (np.repeat(batch.column(c).to_numpy(), each) for c in ("block", "doc", "n"))
        term, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
        length = 50 + 50 * n * docs // words
        gain = weights[term] * (1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 20 * length))
        order = np.lexsort([doc, term, block])
        order = order[gain[order] > 0]
        block, doc, term, gain = block[order], doc[order], term[order], gain[order]
        first = np.flatnonzero(np.r_[True, (np.diff(block) != 0) | (np.diff(term) != 0)][: len(order)])
        ends = np.r_[first, len(order)]
        yield pa.RecordBatch.from_arrays([
            pa.array(owner[term[first]]), pa.array(block[first]), pa.array(term[first]), _lists(ends, doc), _lists(ends, gain),
        ], ["owner", "block", "term", "docs", "gains"])


def _owner(terms: list[np.ndarray], least: np.ndarray, k: int, last: bool):
    return lambda carried, postings: _add(carried, postings, terms, least, k, last)


def _add(carried: pa.Table, postings: pa.Table, terms: list[np.ndarray], least: np.ndarray, k: int, last: bool) -> pa.Table:
    """Bundles of a block after one owner, without documents whose score is below ``least``.

    ``best`` holds the block's k best scores of an item, rounded down to a few leading bits. The
    last owner keeps only the documents with these scores.
    """
    block = (carried if carried.num_rows else postings).column("block")[0].as_py()
    bundles = {i: (d.values.to_numpy(), s.values.to_numpy()) for i, d, s in zip(*(carried.column(c) for c in ("item", "docs", "scores")))}
    bundles = {i.as_py(): pair for i, pair in bundles.items()}
    lists: dict[int, list] = {}
    for term, docs, gains in zip(*(postings.column(c) for c in ("term", "docs", "gains"))):
        lists.setdefault(term.as_py(), []).append((docs.values.to_numpy(), gains.values.to_numpy()))
    out = []
    for item, own in enumerate(terms):
        parts = [p for t in own.tolist() for p in lists.get(t, [])] + ([bundles[item]] if item in bundles else [])
        if not parts:
            continue
        scores = np.zeros(BLOCK_ROWS, np.int64)
        for docs, gains in parts:
            scores[docs] += gains
        docs = np.flatnonzero(scores >= max(1, least[item]))
        if not len(docs):
            continue
        best = docs[np.argsort(-scores[docs], kind="stable")[:k]]
        docs = best if last else docs
        low_bits = np.maximum(np.frexp(scores[best].astype(np.float64))[1] - 10, 0)
        out.append((item, docs.astype(np.int32), scores[docs], scores[best] >> low_bits << low_bits))
    columns = list(zip(*out)) or [[]] * 4
    types = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.Table.from_arrays([pa.array([block] * len(out), pa.int64()), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                ["block", "item", "docs", "scores", "best"])
