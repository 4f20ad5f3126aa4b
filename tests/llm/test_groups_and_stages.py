"""Grouping, shard planning and pipeline stages on small made-up rows that are hard to get right."""

import heapq
import itertools
import random

import pytest

import corpus_pipeline
from seriesflow.llm import decontamination, minhash, sharding, substring
from seriesflow.llm.components import connected_components
from seriesflow.llm.staging import Stage


class CountedStage(Stage):
    def __init__(self, spark):
        super().__init__(spark, "counted")
        self.saved = 0

    def save(self, df, name):
        self.saved += 1
        return super().save(df, name)


def test_long_chains_need_few_rounds(spark):
    shuffled = random.Random(1).sample(range(2000, 3000), 1000)
    chains = [list(range(1000)), shuffled]
    links = spark.createDataFrame([pair for chain in chains for pair in itertools.pairwise(chain)], "a long, b long")
    stage = CountedStage(spark)
    got = {r.node: r.component for r in connected_components(links, stage).collect()}
    assert got == {n: min(chain) for chain in chains for n in chain}
    assert stage.saved < 50


def test_outliers_meet_all_copies_without_multiplying_them(spark):
    component = {doc: 0 if doc < 900 else doc for doc in range(905)}
    rows = minhash._in_parts(spark.createDataFrame([(d, 7, c) for d, c in component.items()], "doc long, bucket long, component long"), 100).collect()
    groups = {}
    for r in rows:
        for other in r["with"]:
            groups.setdefault((min(r.part, other), max(r.part, other)), []).append(r.doc)
    met = {frozenset(pair) for docs in groups.values() for pair in itertools.combinations(docs, 2)}
    assert all(frozenset((a, b)) in met for a in range(900, 905) for b in range(905) if a != b)
    assert sum(len(r["with"]) for r in rows if r.doc < 900) == 900


def test_shards_are_planned_as_a_heap_would():
    rng = random.Random(2)
    for _ in range(50):
        counts = {rng.randint(1, 60): rng.randint(1, 90) for _ in range(8)}
        loads = [0] * 5
        for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
            heapq.heapreplace(loads, loads[0] + size)
        planned, ranks = [0] * 5, {}
        for size, first, n, shard in sharding.schedule(counts.items(), 5):
            planned[shard] += size * n
            ranks.setdefault(size, []).extend(range(first, first + n))
        assert sorted(planned) == sorted(loads)
        assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(n)) for s, n in counts.items()}


def test_items_of_common_words_are_no_leaks(spark):
    words = [f"w{i}" for i in range(300)]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words, k=60)) + " today it is") for i in range(600)] + [(600, "w1 today zebra quagga okapi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "today"), (2, "today it is"), (3, "zebra quagga okapi")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(600, 3)]


COLUMNS = "doc_id long, text string, lang string, n_chars long, score string, hits int, _row_note string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels, whose insult is "blorp", and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(100, 160)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(f"b{i}" for i in range(20))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _documents(spark, texts):
    rows = [(i, t, None, len(t or ""), f"s{n}", n, "kept") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def _result(stage, spark, docs, tables):
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    return sorted((r.hits, r.score, r.text) for r in kept.collect())


def test_stages_treat_missing_and_repeated_ids_as_documents_of_their_own(spark, tables):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randint(0, 400)}" for _ in range(n))
    one, two, shared, item = text(60), text(60), text(30), " ".join(f"b{i}" for i in range(20))
    texts = [(1, one), (None, one), (2, two), (2, text(50)), (2, two), (None, None), (None, ""), (3, f"{shared} {text(9)}"),
             (None, f"{text(8)} {shared}"), (4, f"{text(30)} {item}"), (4, text(40)), (None, f"{item} {text(30)}")]
    docs = _documents(spark, texts)
    unique = _result(corpus_pipeline.drop_near_duplicates, spark, docs, tables)
    assert {n for n, *_ in unique} - {2, 4} == {0, 3, 5, 6, 7, 8, 9, 10, 11} and len(unique) == 10
    cut = {n: t for n, _, t in _result(corpus_pipeline.cut_repeats, spark, docs, tables)}
    assert len(cut) == len(texts) and cut[0] == one and cut[1] == "" and cut[5] is None
    assert sorted([cut[2], cut[4]]) == ["", two] and cut[7] == texts[7][1] and len(cut[8].split()) == 8
    clean = _result(corpus_pipeline.drop_leaks, spark, docs, tables)
    assert {n for n, *_ in clean} == set(range(12)) - {9, 11}
    assert corpus_pipeline.pack(spark, docs, tables).count() == len(texts)


def test_toxic_stage_keeps_columns_that_share_names_with_its_results(spark, tables):
    rng = random.Random(5)
    text = lambda i: " ".join(f"w{rng.randint(0, 400)}" for _ in range(20)) + (" blorp" if i % 2 else "")
    docs = _documents(spark, [(i, text(i)) for i in range(100, 160)] + [(None, text(1)), (None, text(0)), (7, None), (7, "")])
    kept = _result(corpus_pipeline.drop_toxic, spark, docs, tables)
    assert [n for n, *_ in kept] == [*range(0, 60, 2), 61, 62, 63] and all(score == f"s{n}" for n, score, _ in kept)


def test_stages_keep_an_empty_table_empty(spark, tables):
    docs = _documents(spark, [(1, "a")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_repeated_paths_are_joined_and_compared_with_their_source(spark):
    words = [f"w{i}" for i in range(700)]
    docs = spark.createDataFrame(
        [(1, " ".join(words)), (2, "x \n " + "  ".join(words[5:650])), (3, " ".join(words[:30] + ["other"] + words[31:60]))],
        "doc_id long, text string",
    )
    # Document 2 follows its source from word 5 on; the last path of document 3 is a false claim.
    paths = [(2, 1, 300, 1, 5), (2, 301, 333, 1, 305), (3, 0, 10, 1, 0), (3, 10, 8, 1, 10), (3, 20, 5, 1, 20)]
    repeats = spark.createDataFrame(paths, "doc_id long, start int, windows int, source_doc long, source_start int")
    spans = substring.join_paths(repeats)
    assert sorted(map(tuple, spans.collect())) == [(2, 1, 633, 1, 5), (3, 0, 18, 1, 0), (3, 20, 5, 1, 20)]
    pieces = substring.source_pieces(spans)
    own = sorted((r.start, r.windows, r.source_start) for r in pieces.where("doc_id = 2").collect())
    assert own == [(1, 251, 5), (252, 256, 256), (508, 126, 512)]
    confirmed = substring.confirm(docs, pieces, 13, Stage(spark, "test"))
    assert sorted((r.doc_id, r.start) for r in confirmed.collect()) == [(2, 1), (2, 252), (2, 508), (3, 0)]
