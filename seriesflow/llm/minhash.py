"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A signature needs two permutations only: one scrambles the shingles, the other ranks them, and
each coordinate ranks them after a further circular shift. Documents that agree in a band are
compared on their full shingle sets. Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.components import connected_components
from seriesflow.llm.staging import Stage
from seriesflow.llm.words import blocks, mix, ngram_hashes, split_words

BANDS, ROWS = 24, 6  # misses a pair at similarity 0.85 once in 80,000 times, at 0.8 once in 1,300
SKETCH_BITS = 4  # of each coordinate, kept to judge a pair before its texts are fetched
SKETCH_WORDS = BANDS * ROWS * SKETCH_BITS // 64
PART = 256


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link the documents of (doc_id, text) whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100.

    Words are runs of non-space bytes, with A to Z lower-cased; shingles are ``shingle``
    consecutive words, and a shorter text is one shingle. Returns doc_id, n_shingles (distinct),
    component_id (the smallest doc_id reachable over links) and kept (doc_id is that one).
    Texts without words, null ones included, have no shingles and no links.
    """
    stage = Stage(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stage.save(
        docs.mapInArrow(lambda b: _sign(b, shingle), "doc_id long, n_shingles long, content string, bands array<long>, sketch array<long>"),
        "signatures",
    )
    sets = stage.save(
        signed.where("n_shingles > 0").groupBy("content")
        .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "sets"
    )
    labels = _labels(docs, sets, shingle, percent, stage).toDF("doc", "component")
    groups = sets.select("content", "doc").join(labels, "doc", "left").select("content", F.coalesce("component", "doc").alias("component"))
    return (
        signed.drop("bands").join(groups, "content", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))
    )


def _labels(docs: DataFrame, sets: DataFrame, shingle: int, percent: int, stage: Stage) -> DataFrame:
    """Component of every document that has a link, over verified links within the buckets.

    First each member of a bucket is compared with the smallest one, which joins most copies at
    a cost that follows their number. In buckets that still hold several components, members
    of different components are then compared with each other.
    """
    buckets = _shared(sets.select("doc", F.explode("bands").alias("bucket"), F.col("doc").alias("component")))
    buckets = stage.save(buckets, "buckets")
    centres = buckets.groupBy("bucket").agg(F.min("doc").alias("a"))
    pairs = buckets.join(centres, "bucket").where("a <> doc").select("a", F.col("doc").alias("b")).distinct()
    texts = pairs.join(docs.toDF("a", "text_a"), "a").join(docs.toDF("b", "text_b"), "b")
    links = stage.save(texts.mapInArrow(lambda b: _similar(b, shingle, percent), "a long, b long"), "star-links")
    labels = connected_components(links, stage).toDF("doc", "label")
    labelled = buckets.join(labels, "doc", "left").select("doc", "bucket", F.coalesce("label", "doc").alias("component"))
    more = stage.save(_compared(docs, sets, stage.save(_shared(labelled), "open"), shingle, percent), "links")
    return labels if more.isEmpty() else connected_components(links.union(more), stage)


def _compared(docs: DataFrame, sets: DataFrame, open_: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between members of different components in each bucket.

    A task group holds two parts of a bucket, so memory is bounded and a large bucket is spread;
    only links leave the group.
    """
    members = _in_parts(open_).join(sets.drop("content"), "doc").join(docs.toDF("doc", "text"), "doc").withColumn("with", F.explode("with"))
    groups = members.groupBy("bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    return groups.applyInArrow(lambda table: _pairs_within(table, shingle, percent), "a long, b long").distinct()


def _in_parts(open_: DataFrame, size: int = PART) -> DataFrame:
    """Cut each bucket into parts of about ``size`` members: adds part and with, the parts to meet.

    Members of the largest component have parts of their own, which meet those of the others but
    not each other. So a few outliers among very many copies don't multiply the copies.
    """
    sizes = open_.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n")
    )
    parts = sizes.select(
        "bucket", F.col("largest.component").alias("largest"),
        F.ceil((F.col("n") - F.col("largest.n")) / size).alias("others"), F.ceil(F.col("largest.n") / size).alias("copies"),
    )
    inside, spread = F.col("component") == F.col("largest"), F.xxhash64("doc")
    part = F.when(inside, F.col("others") + F.pmod(spread, "copies")).otherwise(F.pmod(spread, "others")).cast("int")
    last = F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("copies")).cast("int") - 1
    return open_.join(parts, "bucket").select(*open_.columns, part.alias("part"), F.sequence(F.lit(0), last).alias("with"))


def _most_different(percent: int) -> int:
    """Bits in which the sketches of a similar enough pair differ at most.

    Half the kept bits of an unequal coordinate differ on average. Five standard deviations
    above the mean leave out one such pair in three million.
    """
    unequal, n = 1 - percent / 100, BANDS * ROWS
    variance = unequal * (0.25 + 0.25 / SKETCH_BITS) - (unequal / 2) ** 2
    return int(SKETCH_BITS * (n * unequal / 2 + 5 * (n * variance) ** 0.5)) + 1


def _shared(buckets: DataFrame) -> DataFrame:
    """The buckets that still hold members of different components."""
    mixed = buckets.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    return buckets.join(mixed.select("bucket"), "bucket", "left_semi")


def _sign(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch):
            words = split_words(block.column("text"), lower=True)
            grams = ngram_hashes(words.hash, shingle)
            sets = []
            for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
                if b - a >= shingle:
                    sets.append(np.unique(grams[a : b - shingle + 1]))
                else:  # all words as one shingle, or none
                    sets.append(ngram_hashes(words.hash[a:b], b - a) + np.uint64(b - a) if b > a else grams[:0])
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            content = np.zeros((len(sets), 2), np.uint64)
            bands, sketch = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), SKETCH_WORDS), np.uint64)
            if len(some):
                items, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[some]
                content[some] = np.stack([np.add.reduceat(mix(items ^ np.uint64(salt)), starts) for salt in (1, 2)], axis=1)
                bands[some], sketch[some] = _signature(items, starts)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array([f"{n:x}.{a:x}.{b:x}" for n, (a, b) in zip(sizes.tolist(), content.tolist())]),
                _lists(bands), _lists(sketch),
            ], ["doc_id", "n_shingles", "content", "bands", "sketch"])


def _lists(rows: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(rows.view(np.int64).ravel()))


def _rank(x: np.ndarray, out: np.ndarray) -> np.ndarray:
    """The ranking permutation of the 32-bit integers, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        np.right_shift(x, np.uint32(shift), out=out)
        np.bitwise_xor(x, out, out=x)
        if factor > 1:
            np.multiply(x, np.uint32(factor), out=x)
    return x


def _signature(items: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per set a hash of each band, and some bits of every coordinate.

    Set i is items[starts[i]:starts[i + 1]].
    """
    scrambled = (mix(items) >> np.uint64(32)).astype(np.uint32)
    shifted, spare = np.empty_like(scrambled), np.empty_like(scrambled)
    bands, sketch = np.zeros((len(starts), BANDS), np.uint64), np.zeros((len(starts), SKETCH_WORDS), np.uint64)
    for k in range(BANDS * ROWS):
        np.add(scrambled, np.uint32(k + 1), out=shifted)  # circular: modulo 2**32
        least = np.minimum.reduceat(_rank(shifted, spare), starts)
        band = k // ROWS
        bands[:, band] = mix(bands[:, band] * np.uint64(3) + least + np.uint64(band + 1))
        word = k * SKETCH_BITS // 64
        sketch[:, word] = (sketch[:, word] << np.uint64(SKETCH_BITS)) | (least & np.uint32((1 << SKETCH_BITS) - 1))
    return bands, sketch


@lru_cache(256)
def shingles(text: str, n: int) -> frozenset:
    """The distinct shingles themselves, for exact comparison."""
    words = text.encode().lower().split()
    if len(words) < n:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[i:] for i in range(n))))


def _alike(a: frozenset, b: frozenset, percent: int) -> bool:
    common = len(a & b)
    return 100 * common >= percent * (len(a) + len(b) - common)


def _similar(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for text_a, text_b in zip(batch.column("text_a"), batch.column("text_b")):
            keep.append(_alike(shingles(text_a.as_py(), shingle), shingles(text_b.as_py(), shingle), percent))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _pairs_within(table: pa.Table, shingle: int, percent: int) -> pa.Table:
    """Similar pairs of different components among two parts of a bucket (or within one).

    Pairs whose sketches differ too much are passed over, and so are those that agree in an
    earlier band, since they meet in that bucket too.
    """
    doc, component, part = (table.column(c).to_numpy() for c in ("doc", "component", "part"))
    bucket = table.column("bucket")[0].as_py()
    bands, sketch = (_matrix(table.column(c)) for c in ("bands", "sketch"))
    band = int(np.flatnonzero(bands[0] == bucket)[0])
    sets = [shingles(t, shingle) for t in table.column("text").to_pylist()]
    limit, within, found = _most_different(percent), len(set(part.tolist())) == 1, []
    for i in range(len(doc) - 1):
        rest = slice(i + 1, None)
        near = component[rest] != component[i]
        if not within:
            near &= part[rest] != part[i]
        near &= np.bitwise_count(sketch[rest] ^ sketch[i]).sum(axis=1) <= limit
        near[near] = ~(bands[rest][near][:, :band] == bands[i, :band]).any(axis=1)
        for j in np.flatnonzero(near) + i + 1:
            if _alike(sets[i], sets[j], percent):
                found.append((doc[i], doc[j]))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
