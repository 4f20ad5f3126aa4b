"""Binary files of token ids with a shared compression dictionary and access by document.

A file holds documents in ascending order of id. Each document is a zstandard frame of its
own, made with one dictionary for all files, so that a short document compresses well and is
read without its neighbours. Layout:

    magic "TOKF1\\n" | frames | index | footer
    index:  doc ids (int64), ends of the frames (uint64), token counts (uint32)
    footer: number of documents (uint64), bytes per id (uint32), SHA-256 of the dictionary (32 bytes)

The dictionary lies beside the files as ``dictionary``.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.files import open_folder
from seriesflow.llm.packing import TOKEN_BLOCK_BYTES
from seriesflow.llm.staging import Stage
from seriesflow.llm.tokens import encoder
from seriesflow.llm.words import blocks

MAGIC = b"TOKF1\n"
FOOTER = struct.Struct("<QI32s")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, files: int | None = None,
                      dictionary_bytes: int = 32768, sample_docs: int = 1000) -> DataFrame:
    """Encode every text of (doc_id, text), write the files, and return their manifest.

    The files hold ascending ranges of doc_id; ``end_id`` ends each document, and a null or
    empty text is that id alone. The dictionary is trained on ``sample_docs`` documents with
    the smallest hash of their id, from the first 64 KB of each; it changes sizes, never contents. Manifest: file number,
    path, docs, tokens, and ``start``, the tokens in all files before. An empty table gives no
    files. Rows with a null doc_id come first and get the id -1.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    width = 2 if encoder(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 else 4
    sample = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    trained = sample.mapInArrow(lambda b: _train(b, vocabulary, width, dictionary_bytes), "dictionary binary").collect()
    dictionary = bytes(trained[0][0]) if trained else b""
    store, root = open_folder(folder, create=True)
    with store.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        lambda b: _write(_compress(b, vocabulary, end_id, width, dictionary), folder, width, dictionary),
        "file int, path string, docs long, tokens long",
    )
    # Stored at once: only files of attempts that Spark has accepted are in the manifest.
    manifest = Stage(spark, "token-files").save(written, "manifest")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Decode every document: doc_id, start (tokens before it), n_tokens and ids_crc32."""
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path", "start").repartition(tasks, "path").mapInArrow(
        lambda b: _read(b, folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


class TokenFile:
    """Access to single documents: reads the index once, then one frame per document."""

    def __init__(self, folder: str, path: str):
        import zstandard

        store, root = open_folder(folder)
        with store.open_input_stream(f"{root}/dictionary") as f:
            dictionary = f.read()
        self.file = store.open_input_file(path)
        size = self.file.size()
        docs, self.width, digest = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"{path} was written with another dictionary")
        index = self.file.read_at(20 * docs, size - FOOTER.size - 20 * docs)
        self.doc_ids = np.frombuffer(index, "<i8", docs)
        self.ends = np.frombuffer(index, "<u8", docs, 8 * docs)
        self.counts = np.frombuffer(index, "<u4", docs, 16 * docs)
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        self.decompress = zstandard.ZstdDecompressor(**shared).decompress

    def read(self, i: int) -> np.ndarray:
        """Token ids of the i-th document of the file."""
        begin = int(self.ends[i - 1]) if i else len(MAGIC)
        return self._ids(self.file.read_at(int(self.ends[i]) - begin, begin), i)

    def _ids(self, frame: bytes, i: int) -> np.ndarray:
        ids = np.frombuffer(self.decompress(frame), f"<u{self.width}").astype("<u4")
        if len(ids) != self.counts[i]:
            raise ValueError(f"document {self.doc_ids[i]} has {len(ids)} ids, not {self.counts[i]}")
        return ids

    def all(self, chunk: int = 8 << 20) -> Iterator[np.ndarray]:
        """Every document in order, reading about ``chunk`` bytes at a time."""
        i, begin = 0, len(MAGIC)
        while i < len(self.ends):
            to = max(i + 1, int(np.searchsorted(self.ends, begin + chunk, side="right")))
            data = self.file.read_at(int(self.ends[to - 1]) - begin, begin)
            at = 0
            for k in range(i, to):
                size = int(self.ends[k]) - begin - at
                yield self._ids(data[at : at + size], k)
                at += size
            i, begin = to, int(self.ends[to - 1])


def _train(batches: Iterator[pa.RecordBatch], vocabulary: str, width: int, size: int) -> Iterator[pa.RecordBatch]:
    import zstandard

    samples = []
    for batch in batches:
        for block in blocks(batch, limit=TOKEN_BLOCK_BYTES):
            ids, to = encoder(vocabulary).encode(block.column("text"))
            ids = ids.astype(f"<u{width}")
            samples += [ids[a:b].tobytes()[:65536] for a, b in zip(to, to[1:]) if b > a]
    try:
        dictionary = zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little to learn from
        dictionary = b""
    yield pa.RecordBatch.from_arrays([pa.array([dictionary], pa.binary())], ["dictionary"])


def _compress(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, width: int,
              dictionary: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Document ids, token counts and frames of each block of texts."""
    import zstandard

    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    compress = zstandard.ZstdCompressor(level=3, **shared).compress
    end = np.array([end_id], f"<u{width}").tobytes()
    for batch in batches:
        for block in blocks(batch, limit=TOKEN_BLOCK_BYTES):
            ids, to = encoder(vocabulary).encode(block.column("text"))
            data = ids.astype(f"<u{width}").tobytes()
            frames = [compress(data[width * a : width * b] + end) for a, b in zip(to.tolist(), to[1:].tolist())]
            yield block.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False), np.diff(to) + 1, frames


def _write(parts: Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]], folder: str, width: int, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId()
    store, root = open_folder(folder)
    path = f"{root}/tokens-{number:06d}-{uuid.uuid4().hex[:8]}.bin"
    docs, ends, counts, at, out = [], [], [], len(MAGIC), None
    for ids, n, frames in parts:
        if out is None:
            out = store.open_output_stream(path)
            out.write(MAGIC)
        out.write(b"".join(frames))
        sizes = np.cumsum([len(f) for f in frames], dtype=np.int64) + at
        at = int(sizes[-1])
        docs.append(ids)
        ends.append(sizes)
        counts.append(n)
    if out is None:
        return
    docs, ends, counts = map(np.concatenate, (docs, ends, counts))
    out.write(docs.astype("<i8").tobytes() + ends.astype("<u8").tobytes() + counts.astype("<u4").tobytes())
    out.write(FOOTER.pack(len(docs), width, hashlib.sha256(dictionary).digest()))
    out.close()
    yield pa.RecordBatch.from_pydict({
        "file": pa.array([number], pa.int32()), "path": [path],
        "docs": pa.array([len(docs)], pa.int64()), "tokens": pa.array([int(counts.sum())], pa.int64()),
    })


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            file = TokenFile(folder, path)
            crcs = np.fromiter((zlib.crc32(ids.tobytes()) for ids in file.all()), np.int64, len(file.doc_ids))
            counts = file.counts.astype(np.int64)
            columns = [file.doc_ids, start + np.cumsum(counts) - counts, counts, crcs]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])
