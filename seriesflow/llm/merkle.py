"""A Merkle manifest of a dataset: one root for all rows, and for each row a proof that it belongs.

The rows of each source form a tree of their own in the given order; the roots of the sources
form a last tree, whose root stands for the dataset. A node is the SHA-256 of up to three
consecutive nodes below it, as hexadecimal text.

Trees grow in blocks of consecutive leaves, a few levels at a time, so no source is ever held
by one task. For the proofs, each block works out which nodes outside it are needed by any of
its leaves, fetches each once, derives the nodes that its leaves share, and writes out the
proofs of its own leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.staging import Stage

WIDTH = 3  # nodes hashed together

STEPS = "array<struct<before: string, after: string>>"
NODE = "tree long, level int, position long, size long, digest string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row. Each value goes in with its length, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf with this digest and proof leads to."""
    return F.aggregate(proof, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def prove(leaves: DataFrame, source: str, order: list[str], digest: str = "leaf", levels: int = 7) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have their digest in column ``digest``.

    Leaves of a source follow each other by ``order``, nulls first and equal ones by digest; a
    null source is a source like others and comes first. A proof lists, from the leaf to the
    root, the nodes hashed before and after its own. Repeated rows are leaves of their own, and
    an empty table gives no rows. Other columns stay; those named like new ones are replaced.
    A block has WIDTH ** ``levels`` leaves.
    """
    stage = Stage(leaves.sparkSession, "merkle")
    leaves = leaves.drop("subroot", "root", "proof")
    columns = leaves.columns
    # The tie spreads rows that are equal in everything, which may stand in any order.
    rows = stage.save(leaves.withColumn("_tie", F.monotonically_increasing_id()), "leaves")
    rows, runs = _sorted(rows, stage, [source, *order, digest, "_tie"], [source])
    sources, parts = _sorted(runs.groupBy(source).agg(F.sum("_n").alias("_size")), stage, [source], [])
    sources = _numbered(sources, parts, [], "_tree")
    runs = runs.join(sources.select(F.col(source).alias("_source"), "_size", "_tree"), F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    rows = _numbered(rows, runs, [source], "_position", ["_tree", "_size"])
    rows = stage.save(rows.select(*columns, "_tree", "_position", "_size"), "numbered")

    own = rows.select(F.col("_tree").alias("tree"), F.lit(0).alias("level"), F.col("_position").alias("position"), F.col("_size").alias("size"), F.col(digest).alias("digest"))
    nodes, subroots = _grow(own, stage, levels)
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("position"), F.lit(subroots.count()).alias("size"), "digest")
    top_nodes, roots = _grow(top, stage, levels)
    of_source = _expand(top.withColumnsRenamed({"tree": "_tree", "position": "_position", "size": "_size"}).drop("level"), "digest", top_nodes, roots, None, levels)
    above = stage.save(of_source.select(F.col("_position").alias("tree"), F.col("digest").alias("subroot"), F.col("subroot").alias("root"), "proof"), "sources")
    return _expand(rows, digest, nodes, above, "root", levels).select(*columns, "subroot", "root", "proof")


def _sorted(rows: DataFrame, stage: Stage, order: list[str], keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows stored in order over many tasks, and the runs of equal ``keys`` in each task."""
    rows = stage.save(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "sorted")
    return rows, rows.groupBy(*keys, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))


def _numbered(rows: DataFrame, runs: DataFrame, keys: list[str], name: str, keep: list[str] | None = None) -> DataFrame:
    """Number sorted rows from 0 among those equal in ``keys``, from the sizes of their runs."""
    upto = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = runs.select(F.col("_part").alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *(keep or []),
                        (F.coalesce(F.sum("_n").over(upto), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = [F.col("_part") == F.col("_p"), *[F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]]
    return rows.join(shift, same).withColumn(name, F.col("_row") + F.col("_shift"))


def _grow(leaves: DataFrame, stage: Stage, levels: int) -> tuple[DataFrame, DataFrame]:
    """The nodes that tie the blocks of every tree together, and the root of each tree."""
    layer, level, nodes = leaves, 0, leaves.where("size = 1")
    left = leaves.agg(F.max("size")).first()[0] or 0
    while left > 1:
        block = F.floor(F.col("position") / WIDTH**levels).alias("block")
        grown = stage.save(layer.where("size > 1").groupBy("tree", block).applyInArrow(lambda b: _grow_block(b, levels), NODE), f"level-{level}")
        nodes, level, left = nodes.unionByName(grown), level + levels, -(-left // WIDTH**levels)
        layer = grown.where(F.col("level") == level)
    return nodes, nodes.where("size = 1").select("tree", "digest")


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i : i + WIDTH]).encode()).hexdigest() for i in range(0, len(digests), WIDTH)]


def _grow_block(nodes: pa.Table, levels: int) -> pa.Table:
    """Nodes above a block, without those inside the blocks of leaves, which no other block needs."""
    nodes = nodes.sort_by("position")
    tree, level, position, size = (nodes.column(c)[0].as_py() for c in ("tree", "level", "position", "size"))
    digests, inner, out = nodes.column("digest").to_pylist(), level > 0, []
    for step in range(1, levels + 1):
        digests, position, size = _parents(digests), position // WIDTH, -(-size // WIDTH)
        if inner or step == levels or size == 1:
            out += [(tree, level + step, position + i, size, d) for i, d in enumerate(digests)]
        if size == 1:
            break
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["tree", "level", "position", "size", "digest"])


def missing_nodes(first: int, last: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and position of the fewest nodes that prove leaves first to last of a tree of ``size``."""
    level = 0
    while size > 1:
        for position in range(first - first % WIDTH, min(last - last % WIDTH + WIDTH, size)):
            if not first <= position <= last:
                yield level, position
        first, last, size, level = first // WIDTH, last // WIDTH, -(-size // WIDTH), level + 1


def _needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coordinates of the nodes that each block has to fetch."""
    for batch in batches:
        out = [(r["tree"], r["block"], *node) for r in batch.to_pylist() for node in missing_nodes(r["first"], r["last"], r["size"])]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int64()])],
                                         ["tree", "block", "level", "position"])


def _expand(rows: DataFrame, digest: str, nodes: DataFrame, above: DataFrame, root: str | None,
            levels: int) -> DataFrame:
    """Rows with their proofs. ``above`` has what follows the root of each tree, if anything does."""
    rows = rows.withColumn("_block", F.floor(F.col("_position") / WIDTH**levels))
    blocks = rows.groupBy(F.col("_tree").alias("tree"), F.col("_block").alias("block")).agg(
        F.min("_position").alias("first"), F.max("_position").alias("last"), F.first("_size").alias("size"))
    wanted = blocks.mapInArrow(_needed, "tree long, block long, level int, position long")
    fetched = wanted.join(nodes.select("tree", "level", "position", "digest"), ["tree", "level", "position"]).groupBy("tree", "block").agg(
        F.collect_list(F.struct("level", "position", "digest")).alias("nodes"))  # a few for each level
    if root is None:
        above = above.select("tree", F.col("digest").alias("subroot"), F.lit(None).cast("string").alias("root"), F.array().cast(STEPS).alias("proof"))
    outside = blocks.select("tree", "block").join(fetched, ["tree", "block"], "left").join(above, "tree")
    kept = [f for f in rows.schema if f.name not in ("_tree", "_block", "_size")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + f", subroot string, root string, proof {STEPS}"
    names = [f.name for f in kept]
    return rows.groupBy("_tree", "_block").cogroup(outside.groupBy("tree", "block")).applyInArrow(
        lambda own, other: _prove_block(own, other, digest, names), schema)


def _prove_block(leaves: pa.Table, outside: pa.Table, digest: str, names: list[str]) -> pa.Table:
    leaves = leaves.sort_by("_position")
    other = outside.to_pylist()[0]
    positions, size = leaves.column("_position").to_numpy(), leaves.column("_size")[0].as_py()
    known = {(n["level"], n["position"]): n["digest"] for n in other["nodes"] or []}
    own, first, level = leaves.column(digest).to_pylist(), int(positions[0]), 0
    before, after, steps = [], [], []  # of each node; per level, the step that each leaf takes
    while size > 1:
        begin, end = first - first % WIDTH, first + len(own)
        end = min(-(-end // WIDTH) * WIDTH, size)
        row = [known.get((level, p)) or own[p - first] for p in range(begin, end)]
        steps.append(positions // WIDTH**level - first + len(before))
        for at in range(first - begin, first - begin + len(own)):
            run = at - at % WIDTH
            before.append("".join(row[run:at]))
            after.append("".join(row[at + 1 : run + WIDTH]))
        own, first, size, level = _parents(row), first // WIDTH, -(-size // WIDTH), level + 1
    for step in other["proof"]:
        steps.append(np.full(len(positions), len(before)))
        before.append(step["before"])
        after.append(step["after"])
    taken = pa.array(np.array(steps, np.int64).reshape(len(steps), len(positions)).T.ravel())
    pairs = pa.StructArray.from_arrays([pa.array(c, pa.string()).take(taken) for c in (before, after)], ["before", "after"])
    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(positions) + 1, dtype=np.int32) * len(steps)), pairs)
    out = leaves.select(names)
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([other[name]] * len(positions), pa.string()))
    return out.append_column("proof", proof)
