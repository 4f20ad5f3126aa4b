"""Documents to shards of near equal bytes, keeping equal texts together.

Longest-processing-time scheduling: groups go, largest first, to the least loaded shard, by a
heap. The plan is made on counts of group sizes, not on groups: those of one size are alike, so
the plan says how many of them each shard takes, and groups take their places by rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.ranking import with_rank
from seriesflow.llm.staging import Stage


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and place of every document of (doc_id, text).

    A document's size is its UTF-8 length plus 1; null counts as empty. Returns doc_id, size,
    text_crc32, shard and slot, which counts from 0 without gaps in each shard. Documents with
    equal texts share a shard. Ids should not repeat; an empty table gives no rows.
    """
    spark, stage = docs.sparkSession, Stage(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = stage.save(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("content"),
    ), "sizes")
    groups = stage.save(sized.groupBy("content").agg(F.sum("size").alias("bytes")), "groups")
    # Different sizes add up, so n bytes hold at most sqrt(2 n) of them, however many groups there are.
    counts = groups.groupBy("bytes").agg(F.count("*").alias("n")).toArrow()
    runs = list(schedule(zip(*(c.to_pylist() for c in counts.columns)), shards))
    names = {"bytes": pa.int64(), "first_rank": pa.int64(), "n": pa.int64(), "shard": pa.int32()}
    columns = zip(*runs) if runs else [[]] * len(names)
    plan = spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, names.values())], list(names)))
    turn = F.col("rank") - F.col("first_rank")
    homes = with_rank(groups, ["bytes"], ["content"]).join(plan, "bytes").where((turn >= 0) & (turn < F.col("n"))).select("content", "shard")
    result = stage.save(sized.join(homes, "content").drop("content"), "shards")
    return with_rank(result, ["shard"], ["doc_id"], "slot")


def schedule(counts: Iterable[tuple[int, int]], shards: int) -> Iterator[tuple[int, int, int, int]]:
    """Place groups, given as (size, how many), largest first, each in the least loaded shard.

    Yields runs (size, first rank, how many, shard). While more groups of one size are left than
    there are shards, the rounds that the heap would go through are taken at once.
    """
    loads = [0] * shards
    for size, left in sorted(counts, reverse=True):
        rank = 0
        if left > shards:
            level = _level(sorted(loads), size * left)
            for shard, load in enumerate(loads):
                take = max(0, (level - load) // size)
                if take:
                    yield size, rank, take, shard
                    loads[shard], rank = load + take * size, rank + take
        heap = [(load, shard) for shard, load in enumerate(loads)]
        heapq.heapify(heap)
        for rank in range(rank, left):
            load, shard = heap[0]
            yield size, rank, 1, shard
            heapq.heapreplace(heap, (load + size, shard))
        for load, shard in heap:
            loads[shard] = load


def _level(loads: list[int], amount: int) -> int:
    """The height that the lowest loads reach together when ``amount`` is poured on them."""
    total = 0
    for i, load in enumerate(loads, 1):
        total += load
        level = (total + amount) // i
        if i == len(loads) or level <= loads[i]:
            return level
    return amount
