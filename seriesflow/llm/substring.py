"""Removal of long passages that repeat across documents, on a compacted de Bruijn graph.

Edges of the graph are windows of ``window`` consecutive words. Consecutive windows of a
document that share their anchor (the least hash among their short word groups) form a path
without branches and travel as one row. Equal windows have equal anchors, so joining paths on
the anchor brings every repeat together:

* paths with equal contents repeat as a whole;
* where paths of one anchor differ, the graph branches, and the windows of one path of each
  content are compared one by one.

A repeated window is removed wherever a document with a smaller id holds it. Each repeated path
carries the coordinates of such a source. Paths that follow one another both in their document
and in the source are joined to the longest span, and the words of every span are compared with
those at its source before anything is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.staging import Stage
from seriesflow.llm.words import blocks, letters, mix, ngram_hashes, segment_hash, split_words, text_bytes

ANCHOR_WORDS = 4
PIECE = 256  # windows of a source that are compared at once
PATH = ["anchor", "content", "doc_id", "start", "windows", "source_doc", "source_start"]
PATHS = "anchor long, content long, doc_id long, start int, windows int, source_doc long, source_start int, open boolean"


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut from the texts of (doc_id, text) each word covered by a window of ``window`` words
    that also starts in a document with a smaller doc_id. Windows are judged on the input.

    Returns doc_id, text without these words, n_words before, and n_removed. The white space
    after a removed word goes with it; texts that lose nothing stay as they are. Null stays
    null and counts no words. doc_id must not be null or repeat.
    """
    stage = Stage(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    paths = docs.mapInArrow(lambda b: _settled_here(_paths(b, window)), PATHS)
    judged = stage.save(_judge(paths), "paths")
    branching = judged.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    singles = docs.join(branching, "doc_id").mapInArrow(lambda b: _settled_here(_windows(b, window)), PATHS)
    repeats = stage.save(judged.where("not open").unionByName(_judge(singles).where("not open")), "repeats")
    pieces = stage.save(source_pieces(join_paths(repeats)), "pieces")
    spans = confirm(docs, pieces, window, stage).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        lambda b: _cut(b, window), "doc_id long, text string, n_words long, n_removed long"
    )


def join_paths(repeats: DataFrame) -> DataFrame:
    """The longest spans that repeated paths form: doc_id, start, windows, source_doc, source_start.

    A start that is no other path's end, in the document and in the source, begins a span, and an
    end that is no start closes one. Each window belongs to one path, so the spans of a document
    do not overlap, and its starts and ends pair up in order.
    """
    place = ["doc_id", "at", "source_doc", "source_at"]
    starts = repeats.select("doc_id", F.col("start").alias("at"), "source_doc", F.col("source_start").alias("source_at"), F.lit(True).alias("starts"))
    ends = repeats.select(
        "doc_id", (F.col("start") + F.col("windows")).alias("at"), "source_doc",
        (F.col("source_start") + F.col("windows")).alias("source_at"), F.lit(True).alias("ends"),
    )
    edges = starts.join(ends, place, "full").where("starts is null or ends is null")
    paired = edges.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("starts"), F.struct("at", "source_doc", "source_at")))).alias("first"),
        F.sort_array(F.collect_list(F.when(F.col("ends"), F.col("at")))).alias("last"),
    )
    return paired.select("doc_id", F.explode(F.arrays_zip("first", "last")).alias("s")).select(
        "doc_id", F.col("s.first.at").alias("start"), (F.col("s.last") - F.col("s.first.at")).alias("windows"),
        F.col("s.first.source_doc").alias("source_doc"), F.col("s.first.source_at").alias("source_start"),
    )


def source_pieces(spans: DataFrame) -> DataFrame:
    """Spans cut at every ``PIECE``-th window of their source.

    Copies of one passage then ask for the same pieces, and what is asked of a source is bounded
    by its own length, however many documents repeat it.
    """
    end = F.col("source_start") + F.col("windows")
    cells = F.sequence(F.floor(F.col("source_start") / PIECE), F.floor((end - 1) / PIECE))
    begin, stop = F.greatest("source_start", F.col("cell") * PIECE), F.least(end, (F.col("cell") + 1) * PIECE)
    return spans.withColumn("cell", F.explode(cells)).select(
        "doc_id", (F.col("start") + begin - F.col("source_start")).cast("int").alias("start"),
        (stop - begin).cast("int").alias("windows"), "source_doc", begin.cast("int").alias("source_start"),
    )


def confirm(docs: DataFrame, pieces: DataFrame, window: int, stage: Stage) -> DataFrame:
    """The pieces whose words equal those at their source.

    Both sides are read from the texts and compared by digest. Equal claims on a source are
    combined before the shuffle, so only those that are refuted meet the pieces again.
    """
    source = ["source_doc", "source_start", "windows"]
    own = pieces.select(F.col("source_doc").alias("doc_id"), F.col("source_start").alias("start"), *source).distinct()
    asked = pieces.select("doc_id", "start", *source).unionByName(own)
    spans = asked.groupBy("doc_id").agg(F.collect_list(F.struct("start", *source)).alias("spans"))
    read = "doc_id long, start int, source_doc long, source_start int, windows int, digest binary"
    digests = stage.save(docs.join(spans, "doc_id").mapInArrow(lambda b: _digests(b, window), read), "digests")
    is_source = (F.col("doc_id") == F.col("source_doc")) & (F.col("start") == F.col("source_start"))
    refuted = digests.groupBy(*source, "digest").agg(F.max(is_source).alias("held")).where("not held")
    wrong = digests.join(refuted, [*source, "digest"]).select("doc_id", "start")
    return pieces.join(wrong, ["doc_id", "start"], "left_anti")


def _judge(paths: DataFrame) -> DataFrame:
    """Bring paths of one anchor together and mark which repeat a smaller document."""
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["anchor", "content", "doc_id", "start"]
    return paths.repartition(parts, "anchor").sortWithinPartitions(*order).mapInArrow(_settle, PATHS)


Columns = dict[str, np.ndarray]


def _paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Windows of each block of texts, joined to paths along a common anchor."""
    for batch in batches:
        for block in blocks(batch):
            words = split_words(block.column("text"))
            if len(words.hash) < window:
                continue
            doc = words.doc
            at = np.flatnonzero(doc[: len(doc) - window + 1] == doc[window - 1 :])
            if not len(at):
                continue
            groups = mix(ngram_hashes(words.hash, ANCHOR_WORDS))
            anchor = _sliding_min(groups, window - ANCHOR_WORDS + 1)[at]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (anchor[1:] != anchor[:-1])
            first = np.flatnonzero(new)
            windows = np.diff(np.append(first, len(at)))
            begin = at[first]
            yield {
                "anchor": anchor[first].view(np.int64),
                "content": segment_hash(words.hash, begin, begin + windows + window - 1).view(np.int64),
                "doc_id": block.column("doc_id").to_numpy()[doc[begin]],
                "start": (begin - words.first[doc[begin]]).astype(np.int32),
                "windows": windows.astype(np.int32),
            }


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """The single windows of the given spans; each is its own anchor."""
    for batch in batches:
        for block in blocks(batch):
            words = split_words(block.column("text"))
            hashes = ngram_hashes(words.hash, window)
            spans, doc = _spans(block)
            first = words.first[doc] + spans["start"]
            at = _ranges(first, spans["windows"])
            doc = np.repeat(doc, spans["windows"])
            yield {
                "anchor": hashes[at].view(np.int64), "content": np.zeros(len(at), np.int64),
                "doc_id": block.column("doc_id").to_numpy()[doc],
                "start": (at - words.first[doc]).astype(np.int32), "windows": np.ones(len(at), np.int32),
            }


def _settled_here(parts: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
    """Settle repeats within a block first, so that a passage shared by very many documents
    sends only its smallest document of each block on. Settled paths are joined to spans."""
    for p in parts:
        order = np.lexsort((p["doc_id"], p["content"], p["anchor"]))
        anchor, content = p["anchor"][order], p["content"][order]
        new = np.ones(len(order), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        least = np.empty(len(order), np.int64)  # the first path of each one's content
        least[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else 0
        p |= {"source_doc": p["doc_id"][least], "source_start": p["start"][least]}
        repeat = p["doc_id"] > p["source_doc"]
        yield _batch({c: v[~repeat] for c, v in p.items()}, np.ones((~repeat).sum(), bool))
        doc, start, windows, source, source_start = (p[c][repeat] for c in PATH[2:])
        if len(doc):
            new = np.ones(len(doc), bool)
            new[1:] = (
                (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + windows[:-1])
                | (source[1:] != source[:-1]) | (source_start[1:] != source_start[:-1] + windows[:-1])
            )
            first = np.flatnonzero(new)
            key = mix((doc[first] * 31 + start[first]).view(np.uint64)).view(np.int64)  # spreads them, nothing else
            spans = {"anchor": key, "content": key, "doc_id": doc[first], "start": start[first],
                     "windows": np.add.reduceat(windows, first).astype(np.int32),
                     "source_doc": source[first], "source_start": source_start[first]}
            yield _batch(spans, np.zeros(len(first), bool))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge paths that come sorted by anchor, content and document.

    A path repeats if a smaller document has the same content. The others are the first of
    their content; they stay open if their anchor has several contents, else they are unique
    and go. A group may span batches: what is held back is one document's paths.
    """
    held, branched = None, False  # the first paths of the last content; whether others came before it
    for batch in batches:
        columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
        settled = ~columns["open"]
        if settled.any():
            yield _batch({c: v[settled] for c, v in columns.items()}, np.zeros(settled.sum(), bool))
            columns = {c: v[~settled] for c, v in columns.items()}
        if not len(columns["anchor"]):
            continue
        old = len(held["anchor"]) if held else 0
        if held:
            columns = {c: np.concatenate([held[c], v]) for c, v in columns.items()}
        anchor, content, doc = (columns[c] for c in ("anchor", "content", "doc_id"))
        new_anchor = np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new = new_anchor.copy()
        new[1:] |= content[1:] != content[:-1]
        group, kind = np.cumsum(new_anchor) - 1, np.cumsum(new) - 1
        source = np.flatnonzero(new)[kind]
        repeat = doc > doc[source]
        columns |= {"source_doc": doc[source], "source_start": columns["start"][source]}
        contents = np.bincount(group, weights=new)
        if branched and old and anchor[0] == held["anchor"][0]:
            contents[0] += 1
        first = ~repeat
        last = first & (kind == kind[-1])  # may go on in the next batch
        yield _batch({c: v[repeat] for c, v in columns.items()}, np.zeros(repeat.sum(), bool))
        out = first & ~last & (contents[group] > 1)
        yield _batch({c: v[out] for c, v in columns.items()}, np.ones(out.sum(), bool))
        held, branched = {c: v[last] for c, v in columns.items()}, contents[-1] > 1
    if held and branched:
        yield _batch(held, np.ones(len(held["anchor"]), bool))


def _digests(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """A digest of the words of each span: their letters and their lengths."""
    for batch in batches:
        for block in blocks(batch):
            words = split_words(block.column("text"))
            spans, doc = _spans(block)
            text, sizes = letters(words.data), words.end - words.start
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            begin = words.first[doc] + spans["start"]
            end = begin + spans["windows"] + window - 1
            digests = [
                hashlib.blake2b(text[a:b].tobytes() + sizes[i:j].tobytes(), digest_size=16).digest()
                for i, j, a, b in zip(begin.tolist(), end.tolist(), offsets[begin].tolist(), offsets[end].tolist())
            ]
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id").to_numpy()[doc], "start": spans["start"].astype(np.int32),
                "source_doc": spans["source_doc"], "source_start": spans["source_start"].astype(np.int32),
                "windows": spans["windows"].astype(np.int32), "digest": pa.array(digests, pa.binary()),
            })


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch):
            text = block.column("text")
            words = split_words(text)
            spans, doc = _spans(block)
            begin = words.first[doc] + spans["start"]
            depth = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + spans["windows"] + window - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            if gone.any():
                data, offsets = text_bytes(text)
                # A word reaches to the next one, or to the end of its text.
                reach = np.minimum(np.append(words.start[1:], len(data)), offsets[1:][words.doc])
                edge = np.zeros(len(data) + 1, np.int8)
                np.add.at(edge, words.start[gone], 1)
                np.add.at(edge, reach[gone], -1)
                keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
                to = np.concatenate([[0], np.cumsum(keep)])[offsets]
                cut = pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(to.astype(np.int64)), pa.py_buffer(data[keep]))
                text = pa.compute.if_else(text.is_valid(), cut.cast(text.type), text)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), text, pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )


def _spans(block: pa.RecordBatch) -> tuple[Columns, np.ndarray]:
    """The spans of a block's rows, flat, and the row of each."""
    lists = block.column("spans")
    sizes = pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    return {f.name: flat.field(f.name).to_numpy().astype(np.int64) for f in flat.type}, np.repeat(np.arange(len(lists)), sizes)


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for sizes[0] values, then those of first[1], and so on."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by doubling."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _batch(columns: Columns, open_: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(columns[c]) for c in PATH), pa.array(open_)], [*PATH, "open"])
