"""Best-fit packing of tokenised documents into sequences of fixed capacity.

The plan is made on the histogram of piece lengths, which has at most ``capacity`` entries
however many documents there are. Best-fit decreasing runs over counts: equal sequences are
filled together. Documents then take the planned slots by their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.ranking import with_rank
from seriesflow.llm.staging import Stage
from seriesflow.llm.tokens import encoder
from seriesflow.llm.words import blocks

TOKEN_BLOCK_BYTES = 4 << 20


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Place every document of (doc_id, text) in a sequence of at most ``capacity`` tokens.

    A document is its token ids and the separator; a null or empty text is the separator
    alone. Only documents longer than ``capacity`` are cut, into pieces of that length and a
    rest. Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Other
    columns of ``docs`` are ignored; an empty table gives no rows. Repeated rows are packed
    as often as they occur, in places that may be swapped among them.
    """
    stage = Stage(docs.sparkSession, "packing")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stage.save(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(lambda batches: _pieces(batches, vocabulary, capacity, separator), schema),
        "pieces",
    )
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "length long, first_rank long, n long, sequence long, per_sequence long, at long"
    )
    turn = F.col("rank") - F.col("first_rank")
    ranked = with_rank(pieces, ["length"], ["doc_id", "piece"])
    return (
        # At most a few rows per length up to the capacity, whatever the number of documents.
        ranked.join(F.broadcast(slots), "length").where((turn >= 0) & (turn < F.col("n")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.floor(turn / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("at") + turn % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first rank, n, first sequence, pieces per sequence, offset): the n
    pieces of that length from that rank on fill consecutive sequences from that offset.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)
    rooms: list[int] = []
    runs, opened = [], 0

    def release(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in free:
                insort(rooms, room)
            free.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (capacity // length))
                release(capacity, opened, new)
                opened += new
                continue
            room = rooms[at]
            first, many = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
            fit = room // length
            full = min(many, left // fit)
            rest = 0 if full == many else left - full * fit  # less than a sequence takes
            rest = min(rest, fit)
            n = full * fit + rest
            runs.append((length, rank, n, first, fit, capacity - room))
            release(room - fit * length, first, full)
            if rest:
                release(room - rest * length, first + full, 1)
            release(room, first + full + (rest > 0), many - full - (rest > 0))
            rank, left = rank + n, left - n
    return runs


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, separator: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(vocabulary).encode
    end = np.array([separator], "<u4").tobytes()
    for batch in batches:
        for block in blocks(batch, limit=TOKEN_BLOCK_BYTES):
            ids, to = encode(block.column("text"))
            data, to = memoryview(ids.astype("<u4").tobytes()), to.tolist()
            rows = []
            for doc, a, b in zip(block.column("doc_id").to_pylist(), to, to[1:]):
                for piece, start in enumerate(range(0, b - a + 1, capacity)):
                    length = min(capacity, b - a + 1 - start)
                    last = start + length > b - a
                    crc = zlib.crc32(data[4 * (a + start) : 4 * (a + start + length - last)])
                    rows.append((doc, piece, start, length, zlib.crc32(end, crc) if last else crc))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
