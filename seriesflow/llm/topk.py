"""Exact top-k search by inner product, through histograms of all scores.

For a block of queries every vector is scored, and each task counts scores in bins. The
summed histogram shows in which bin a query's k-th best score lies; that bin is cut into finer
ones until its width is one integer score. A last pass returns what lies above the k-th
score, and the ties at it with the smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.staging import Stage

SCALE = 256
BINS = 1024
CELLS = 2 << 20  # scores held at a time


def top_k(vectors: DataFrame, is_query: str, k: int = 5, query_block: int = 4096) -> DataFrame:
    """The k best matches of every vector for which the SQL condition ``is_query`` holds.

    ``vectors`` has vec_id and embedding; components become floor(256 * x), and a score is the
    integer inner product. A query's own id is no match for it. Vectors that are null or empty
    or hold a null or non-finite component take no part; a shorter vector counts as continued
    with zeros. Returns query_id, rank from 1, vec_id and score: all matches if there are fewer
    than k, ties to the smaller vec_id. Queries are handled in blocks of about ``query_block``.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))  # NaN is the largest value
    )
    vectors = usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.floor(x * SCALE).cast("double") ** 2)
    dim, norm = vectors.agg(F.max(F.size("embedding")), F.max(squares)).first()
    queries = vectors.where(is_query)
    count = queries.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks, stage, found = -(-count // query_block), Stage(spark, "top-k"), None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        if own:
            ids = np.array([r["vec_id"] for r in own])
            matrix = _integers(pa.array([r["embedding"] for r in own], pa.list_(pa.float64())), dim)
            best = stage.save(_search(vectors, ids, matrix, k, math.ceil(norm) + 1), f"block-{block}")
            found = best if found is None else found.unionByName(best)
    return found


def _search(vectors: DataFrame, ids: np.ndarray, matrix: np.ndarray, k: int, bound: int) -> DataFrame:
    """Matches of one block of queries; every score lies within plus or minus ``bound``."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, matrix))  # at most a block of queries
    low, width = np.full(len(ids), -bound, np.int64), 2 * bound + 1
    above = np.zeros(len(ids), np.int64)
    while width > 1:
        step = -(-width // BINS)
        state = (low, low + width, step, k - above)
        counts = vectors.mapInArrow(lambda b, s=state: _histogram(b, shared, *s), "query int, bin int, n long")
        upto = Window.partitionBy("query").orderBy(F.desc("bin"))
        bins = counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(upto))
        need = vectors.sparkSession.createDataFrame([(q, int(n)) for q, n in enumerate(k - above)], "query int, need long")
        # The highest bin that reaches the k-th score; the lowest there is if there are fewer.
        reached = bins.join(F.broadcast(need), "query").groupBy("query").agg(
            F.max(F.when(F.col("upto") >= F.col("need"), F.struct("bin", (F.col("upto") - F.col("n")).alias("before")))).alias("at"),
        ).collect()
        for row in reached:
            if row["at"] is not None:
                low[row["query"]] += row["at"]["bin"] * step
                above[row["query"]] += row["at"]["before"]
        short = np.setdiff1d(np.arange(len(ids)), [r["query"] for r in reached if r["at"] is not None])
        low[short] = -bound  # fewer than k vectors: all are above the least score
        width = step
    last = (low, k - above)
    matches = vectors.mapInArrow(lambda b: _matches(b, shared, *last), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _integers(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Rows of floor(256 * x) as doubles, in which sums of products are exact up to 2**53."""
    flat = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False) * SCALE)
    sizes = np.diff(embeddings.offsets.to_numpy())
    if (sizes == dim).all():
        return flat.reshape(-1, dim)
    out = np.zeros((len(sizes), dim))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vector ids, scores (vectors x queries), and which of them are a query's own row."""
    rows = max(1, CELLS // len(ids))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            vec_ids = part.column("vec_id").to_numpy()
            scores = (_integers(part.column("embedding"), matrix.shape[1]) @ matrix.T).astype(np.int64)
            yield vec_ids, scores, vec_ids[:, None] == ids[None, :]


def _histogram(batches, shared, low, high, step, need) -> Iterator[pa.RecordBatch]:
    ids, matrix = shared.value
    counts = np.zeros((len(ids), BINS), np.int64)
    for _, scores, own in _scores(batches, ids, matrix):
        bins = (scores - low) // step + np.arange(len(ids)) * BINS
        counts += np.bincount(bins[(scores >= low) & (scores < high) & ~own], minlength=counts.size).reshape(counts.shape)
    # Bins below the one that reaches this task's own k-th score cannot hold the overall k-th.
    before = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query, bin_ = np.nonzero((counts > 0) & (before < need[:, None]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(query, pa.int32()), pa.array(bin_, pa.int32()), pa.array(counts[query, bin_], pa.int64())], ["query", "bin", "n"]
    )


def _matches(batches, shared, kth, ties) -> Iterator[pa.RecordBatch]:
    ids, matrix = shared.value
    tied = np.zeros((2, 0), np.int64)  # query, vec_id: the smallest ids at the k-th score so far
    for vec_ids, scores, own in _scores(batches, ids, matrix):
        row, query = np.nonzero((scores > kth) & ~own)
        yield _found(ids[query], vec_ids[row], scores[row, query])
        row, query = np.nonzero((scores == kth) & ~own)
        tied = np.concatenate([tied, [query, vec_ids[row]]], axis=1)
        tied = tied[:, np.lexsort(tied[::-1])]
        place = np.arange(tied.shape[1]) - np.searchsorted(tied[0], tied[0])
        tied = tied[:, place < ties[tied[0]]]
    yield _found(ids[tied[0]], tied[1], kth[tied[0]])


def _found(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (query_ids, vec_ids, scores)], ["query_id", "vec_id", "score"])
