"""Word search, the dataset manifest and token counts against plain computations on made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F

from seriesflow.llm import jobs, lexical_search, merkle, token_counts

# Made-up texts: empty, blank, with special strings, in several scripts, repeated and very long.
TEXTS = [None, "", " ", "\n", "a\n b", " ▁ ▁x▁", "  lead  trail  ", "日本語 テキスト\r\n\t x", "<s> </s><unk> <0x0A>", "É é ﬁ ① x　y\0z",
         "same words here", "same words here", "Same WORDS here\n", "x" * 5000 + " " * 100 + "\n\n\n", "here and there " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with clashing column names, a null id, and one row twice."""
    rows = [(i or None, t, "s" if i % 3 else None, -1, "r", 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string, n_tokens int, root string, score int").repartition(3)


def _rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_token_counts_are_those_of_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in _rows(docs))
    assert Counter(map(tuple, token_counts.count_tokens(docs, path).collect())) == expected
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def _terms(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower())


def _ranking(docs, items, k):
    """Every document scored for every item."""
    held = [(i, Counter(_terms(t))) for i, t in docs]
    count, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    found = set()
    for item, terms in items.items():
        scores = []
        for i, c in held:
            length = 50 + 50 * c.total() * count // words
            score = 0
            for t in terms & c.keys():
                df = sum(t in other for _, other in held)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
            scores.append((-score, i is not None, i or 0))
        for rank, (score, known, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            found.add((item, rank, i if known else None, -score))
    return found


def test_search_finds_what_scoring_everything_finds(spark, docs):
    random.seed(3)
    words = [f"w{int(random.paretovariate(0.6))}" for _ in range(9000)]  # few are frequent, most are rare
    many = [(100 + i, " ".join(words[i * 15 : i * 15 + 15])) for i in range(600)]
    table = docs.select("doc_id", "text", "score").unionByName(spark.createDataFrame(many, "doc_id long, text string"), allowMissingColumns=True).repartition(2)
    asked = [(1, "same HERE there x"), (1, "é"), (2, None), (3, "nowhere-found"), (None, "テキスト y"), *((10 + i, " ".join(words[i::700])) for i in range(20))]
    items = {}
    for item, text in asked:
        items.setdefault(item, set()).update(_terms(text))
    asked = spark.createDataFrame(asked, "item_id long, text string")
    expected = _ranking(_rows(table), items, 5)
    for owners, item_block in ((4, 1000), (1, 7)):
        rows = lexical_search.search(table, asked, 5, owners, item_block).collect()
        assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert lexical_search.search(table.limit(0), asked).count() == lexical_search.search(table, asked.limit(0)).count() == 0


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root, and per leaf the nodes before and after its own on each level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, places):
            run = at - at % 3
            proof.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 3])))
        nodes, places = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in places]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_lead_every_row_to_the_root(spark, docs, levels):
    sources = spark.range(120).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, F.concat(F.lit("é"), F.col("id") % 7 * (F.col("id") % 2))).alias("source"))
    rows = docs.unionByName(sources, allowMissingColumns=True).withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text"), F.col("source")))
    given = sorted(((r.source is not None, (r.source or "").encode()), (r.doc_id is not None, r.doc_id or 0), r.leaf) for r in rows.collect())
    groups = {}
    for source, _, leaf in given:
        groups.setdefault(source, []).append(leaf)
    trees = [_tree(leaves) for leaves in groups.values()]
    root, tops = _tree([subroot for subroot, _ in trees])
    expected = Counter((leaf, subroot, root, tuple(proof + top)) for leaves, (subroot, proofs), top in zip(groups.values(), trees, tops)
                       for leaf, proof in zip(leaves, proofs))
    proven = merkle.prove(rows, "source", ["doc_id"], levels=levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    got = proven.collect()
    assert Counter((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == expected
    assert {r.folded for r in got} == {root} and proven.columns[:3] == ["doc_id", "text", "source"]


def test_a_row_alone_is_its_own_root_and_no_rows_have_none(docs):
    rows = docs.withColumn("leaf", merkle.row_digest(F.col("text")))
    alone = merkle.prove(rows.where("doc_id = 4"), "source", ["doc_id"]).first()
    assert alone.root == alone.subroot == alone.leaf == _hash("4:a\n b") and alone.proof == []
    assert merkle.prove(rows.limit(0), "source", ["doc_id"]).count() == 0


def test_manifest_job_notices_deleted_line_feeds(spark, docs, tmp_path):
    stored = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select(
        "doc_id", "text", "source", F.lit(None).cast("string").alias("lang"), F.length("text").cast("long").alias("n_chars"))
    stored.write.parquet(str(tmp_path / "documents.parquet"))
    for r in jobs.dataset_manifest(spark, str(tmp_path)).join(stored, "doc_id").collect():
        damaged = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (r.text or "")
        assert r.verified == (r.folded_root == r.root) == (not damaged)
        fields = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        assert r.leaf == _hash(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])
