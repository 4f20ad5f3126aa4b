"""Token counts of whole texts, without making the token ids of any text.

A sentencepiece model never joins letters to the white space behind them, so a text falls
into parts (white space and what follows it) that are tokenised independently. Each block of
texts is reduced to its distinct parts and how often each text has them. Equal parts of all
blocks meet once to be counted, and the counts go back to the blocks, where they are summed.
A block sends a part once, however many texts hold it, so frequent words are no hot keys.
Parts travel in compressed lists, since as rows of their own they would outweigh the texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.staging import Stage
from seriesflow.llm.words import blocks, text_hashes

BLOCK_BYTES = 16 << 20
BUCKET_PARTS = 1_000_000
SPACE = "▁"  # how a model spells a space; it may also stand in a text
PARTS = re.compile(f"[ {SPACE}]+[^ {SPACE}\n]*|[^ {SPACE}\n]+|\n").findall


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Bytes and tokens of every row of (doc_id, text) under the sentencepiece file ``model``.

    Returns doc_id, n_bytes (UTF-8) and n_tokens, one row for each row of ``docs``, also where
    ids are null or repeat. Null and empty texts have no tokens; further columns are ignored.
    The counts are those of the library for whole texts, without begin and end tokens.
    """
    piece_counter(model)  # refuses an unsuitable model before any work is done
    docs = docs.select("doc_id", F.col("text").cast("string"))
    kept = docs.schema["doc_id"].dataType.simpleString()
    stored = Stage(docs.sparkSession, "token-counts").save(docs.mapInArrow(
        _frequencies, f"block long, n_parts long, parts binary, frequencies binary, doc_ids array<{kept}>, sizes array<long>, held array<int>"
    ), "frequencies")
    buckets = (stored.agg(F.sum("n_parts")).first()[0] or 0) // BUCKET_PARTS + 1
    dealt = stored.select("block", "parts").mapInArrow(lambda b: _deal(b, buckets), "block long, bucket long, parts binary")
    counted = dealt.groupBy("bucket").applyInArrow(lambda t: _count_parts(t, model), "block long, bucket long, counts binary")
    return stored.drop("n_parts", "parts").groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        _sum_counts, f"doc_id {kept}, n_bytes long, n_tokens long"
    )


@lru_cache(2)
def piece_counter(path: str):
    """A function that gives the number of tokens of each part in a list."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    # A line feed keeps the model from treating a part as the beginning of a text.
    lead = model.encode("\n", out_type=str)
    unchanged = "".join(model.encode("ﬁ  x", out_type=str)) == f"{SPACE}ﬁ{SPACE * 2}x"
    if not unchanged or any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError(f"{path} changes texts or joins words, so their parts cannot be counted apart")
    return lambda parts: [len(ids) - len(lead) for ids in model.encode([f"\n{p}" for p in parts], num_threads=1)]


def _pack(*columns: pa.Array) -> bytes:
    """Columns of one length as compressed bytes."""
    batch = pa.RecordBatch.from_arrays([*columns], [str(i) for i in range(len(columns))])
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpack(data: pa.Scalar) -> list[pa.Array]:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch().columns


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its distinct parts in order of hash, and how often each text has them."""
    numbers = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for block in blocks(batch, limit=BLOCK_BYTES):
            listed = defaultdict(count().__next__)
            found = [Counter(PARTS(f" {t}")) if t else {} for t in block.column("text").to_pylist()]
            held = np.fromiter(map(len, found), np.int32, len(found))
            places = np.fromiter(map(listed.__getitem__, chain.from_iterable(found)), np.int32, held.sum())
            times = np.fromiter(chain.from_iterable(f.values() for f in found), np.int32, held.sum())
            parts = pa.array(listed, pa.string())
            by_hash = np.argsort(text_hashes(parts), kind="stable")
            places = np.argsort(by_hash).astype(np.int32)[places]
            order = np.lexsort([places, np.repeat(np.arange(len(found)), held)])
            steps = np.diff(places[order], prepend=np.int32(0))  # small numbers, which compress well
            sizes = pc.binary_length(block.column("text")).cast(pa.int64()).fill_null(0)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), c) for c in (block.column("doc_id"), sizes, pa.array(held))]
            yield pa.RecordBatch.from_arrays([
                pa.array([next(numbers)]), pa.array([len(parts)]), pa.array([_pack(parts.take(pa.array(by_hash)))], pa.binary()),
                pa.array([_pack(pa.array(steps), pa.array(times[order]))], pa.binary()), *lists,
            ], ["block", "n_parts", "parts", "frequencies", "doc_ids", "sizes", "held"])


def _deal(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The parts of each block by ranges of their hash, so that equal parts share a bucket."""
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("parts")):
            (parts,) = _unpack(data)
            bucket = (text_hashes(parts) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            numbers, first = np.unique(bucket, return_index=True)
            slices = [_pack(parts[a:b]) for a, b in zip(first, [*first[1:], len(parts)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), block)), pa.array(numbers.astype(np.int64)), pa.array(slices, pa.binary())], ["block", "bucket", "parts"]
            )


def _count_parts(bucket: pa.Table, model: str) -> pa.Table:
    """Tokens of the parts that each block has sent; those that are equal are counted once."""
    lists = [_unpack(data)[0] for data in bucket.column("parts")]
    parts = pa.chunked_array(lists).combine_chunks().dictionary_encode()
    n = np.array(piece_counter(model)(parts.dictionary.to_pylist()), np.int32)[parts.indices.to_numpy()]
    ends = np.cumsum([0, *map(len, lists)])
    counts = [_pack(pa.array(n[a:b])) for a, b in zip(ends, ends[1:])]
    return bucket.select(["block", "bucket"]).append_column("counts", pa.array(counts, pa.binary()))


def _sum_counts(texts: pa.Table, counted: pa.Table) -> pa.Table:
    """Frequencies times counts, summed over the parts of each text of a block."""
    counts = [_unpack(data)[0].to_numpy() for data in counted.sort_by("bucket").column("counts")]
    steps, times = (c.to_numpy() for c in _unpack(texts.column("frequencies")[0]))
    n = np.concatenate([np.zeros(0, np.int64), *counts])[np.cumsum(steps)] * times
    doc_ids, sizes, held = (texts.column(c)[0].values for c in ("doc_ids", "sizes", "held"))
    upto, ends = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(held.to_numpy())])
    return pa.Table.from_arrays([doc_ids, sizes, pa.array(upto[ends[1:]] - upto[ends[:-1]])], ["doc_id", "n_bytes", "n_tokens"])
