"""Each operator against a plain computation on small made-up texts, odd rows included."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from seriesflow.llm import decontamination, language, minhash, packing, sharding, substring, token_files, topk, toxicity, warc
from seriesflow.llm.jobs import default_vocabulary
from seriesflow.llm.words import split_words

random.seed(5)
VOCABULARY = [f"w{i}" for i in range(400)]


def _words(n):
    return [random.choice(VOCABULARY) for _ in range(n)]


def _texts():
    base, shared = _words(120), _words(30)
    near = [w if i % 60 else "changed" for i, w in enumerate(base)]
    return [None, "", "  \n", "one", "one", "Two words", " ".join(base), " ".join(base), " ".join(near), "\t".join(_words(40) + shared),
            " ".join(_words(20) + shared + _words(9)), " ".join(_words(3000)), "é ñ ü İ 日本 <|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The further columns bear names that the operators use for results.
    rows = [(i, t, "x", -1, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, start int, score string").repartition(3)


def test_empty_tables_give_no_rows(spark, docs, tmp_path):
    none = docs.limit(0)
    assert packing.pack_documents(none, default_vocabulary()).count() == 0
    assert minhash.near_duplicates(none).count() == 0
    assert substring.remove_repeats(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    manifest = token_files.write_token_files(none, str(tmp_path / "t"), default_vocabulary())
    assert token_files.read_token_files(manifest, str(tmp_path / "t")).count() == 0
    model = toxicity.fit_lexicon(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).where("hits > 0").count() == 0
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_packing_fills_sequences_without_gaps(docs, texts):
    rows = packing.pack_documents(docs, default_vocabulary(), capacity=256).collect()
    tokenizer, sequences = Tokenizer.from_file(default_vocabulary()), {}
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        own = np.array(ids[row.start : row.start + row.length], "<u4")
        assert (row.length, row.ids_crc32) == (min(256, len(ids) - row.start), zlib.crc32(own.tobytes()))
        assert row.start == 256 * row.piece
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    # No packing needs fewer: two pieces of more than half a sequence never share one.
    assert len(sequences) == max(-(-sum(r.length for r in rows) // 256), sum(r.length > 128 for r in rows))


def test_plan_places_every_piece_once():
    counts = {random.randint(1, 64): random.randint(1, 50) for _ in range(30)}
    used, ranks = {}, {}
    for length, rank, n, first, fit, at in packing.plan_slots(counts, 64):
        for k in range(n):
            ranks.setdefault(length, []).append(rank + k)
            used.setdefault(first + k // fit, []).append((at + k % fit * length, length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
    for places in used.values():
        assert sum(n for _, n in places) == max(at + n for at, n in places) <= 64


def test_token_files_give_back_every_document(docs, texts, tmp_path):
    folder = str(tmp_path / "tokens")
    manifest = token_files.write_token_files(docs, folder, default_vocabulary(), files=3)
    tokenizer, at = Tokenizer.from_file(default_vocabulary()), 0
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    for row in token_files.read_token_files(manifest, folder).orderBy("doc_id").collect():
        ids = want[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    one = token_files.TokenFile(folder, manifest.orderBy("file").first().path)
    assert one.read(len(one.doc_ids) - 1).tolist() == want[int(one.doc_ids[-1])]


def test_archives_give_back_pages_and_name_copies(spark, tmp_path):
    long, copy = "".join(_words(9000)), "same page " * 20
    html = {1: long, 2: copy, 3: copy, 4: "short", 5: "short", 6: None, 7: "ü" * 99, 8: copy}
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x", h) for i, h in html.items()], "page_id long, url string, html string")
    manifest = warc.write_archives(pages.repartition(3), str(tmp_path / "w"), segment_bytes=1000)
    rows = {r.page_id: r for r in warc.read_archives(manifest).collect()}
    for i, text in html.items():
        payload = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert rows[i].complete and (rows[i].record_type == "revisit") == (i in (3, 8))
    assert bytes(rows[1].payload) == long.encode() and rows[3].refers_to == rows[8].refers_to == 2 and rows[2].refers_to is None
    heads = [r.partition(b"\r\n\r\n")[0].decode() for f in manifest.collect() for r in warc.members(open(f.path, "rb"))]
    ids = re.findall(r"WARC-Record-ID: (\S+)", "\n".join(heads))
    assert len(set(ids)) == len(ids) and set(re.findall(r"WARC-Refers-To: (\S+)", "\n".join(heads))) <= set(ids)


def test_archives_keep_rows_that_repeat_a_page(spark, tmp_path):
    text = "all alike " * 500
    pages = spark.createDataFrame([(1, None, text), (1, None, text), (2, None, text), (None, None, text)], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, str(tmp_path / "w"), segment_bytes=1000)).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to, r.complete) for r in rows) == [
        (0, "revisit", 1, True), (1, "response", None, True), (1, "response", None, True), (2, "revisit", 1, True)
    ]


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {i: minhash.shingles(t or "", 3) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = minhash.near_duplicates(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeats_match_plain_windows(docs, texts):
    first, want = {}, {}
    for i, text in texts.items():
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    rows = {r.doc_id: r for r in substring.remove_repeats(docs).collect()}
    assert {i: (r.n_words, r.n_removed, (r.text or "").encode().split()) for i, r in rows.items()} == want
    assert rows[0].text is None and rows[9].text == texts[9]  # what loses nothing stays as it was


def test_top_k_breaks_ties_by_id_and_skips_bad_vectors(spark):
    vectors = {i: [float(i % 3), 0.5] for i in range(40)} | {40: None, 41: [float("nan"), 1.0], 42: [None, 1.0], 43: [9.0, float("inf")]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(4)
    good = {i: np.floor(256 * np.array(v)) for i, v in vectors.items() if i < 40}
    want = set()
    for q in range(0, 40, 10):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in topk.top_k(frame, "vec_id % 10 = 0", 5, query_block=2).collect()} == want
    assert topk.top_k(frame.where("vec_id < 3"), "vec_id = 0", 5).count() == 2


def test_languages_are_told_apart_within_a_text(spark):
    one, two = ["ka", "kaka", "kati", "tika"], ["zum", "muzu", "zuzum", "umz"]
    text = lambda words, n: " ".join(random.choice(words) for _ in range(n))
    known = spark.createDataFrame([(text(one, 50), "a"), (text(two, 50), "b"), ("где когда " * 20, "c"), (None, "a"), ("x", None)], "text string, lang string")
    model = language.fit_languages(known)
    rows = [(0, text(one, 30) + " " + text(two, 60)), (1, "когда"), (2, None), (3, "12 !?"), (4, "")]
    got = {r.doc_id: r for r in language.label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [(s.language, s.first, s.words) for s in got[0].spans] == [("a", 0, 30), ("b", 30, 60)]
    assert [got[i].language for i in range(5)] == ["b", "c", None, None, None]


def test_leaks_are_found_whole_and_paraphrased(spark):
    items = {1: _words(20), 2: _words(60), 3: _words(5), 4: _words(25)}
    changed = [w if i % 6 else "other" for i, w in enumerate(items[2])]
    rows = [(10, _words(70) + items[1] + _words(80)), (11, _words(33) + changed), (12, items[3]), (13, _words(400)), (14, [])]
    rows = [(i, " ".join(w).upper()) for i, w in rows] + [(15, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10, 1), (11, 2), (12, 3)}


def test_copies_are_found_among_words_that_drown_them(spark):
    items = {1: _words(25), 2: _words(8), 3: _words(3), 4: _words(200)}
    items[5] = items[2] + _words(4)  # begins like another item
    rows = [(1, items[1] + ["rare"] * 70), (2, ["rare"] * 40 + items[2]), (3, ["rare"] * 90 + items[3] + ["rare"] * 90),
            (4, ["rare"] * 500 + items[4] + ["rare"] * 500), (5, items[5]), (6, items[1][:12]), (7, items[1][12:])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows + [(i, _words(300)) for i in range(10, 90)]], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    want = {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (5, 2)}
    assert want == {(r.doc_id, r.item_id) for r in found.collect() if r.overlap == 1}


def test_short_and_scattered_items_are_no_leaks(spark):
    items = {1: "who is the author of the book dracula", 2: " ".join(f"v{i}" for i in range(20))}
    scattered = [w for i in range(7, 20) for w in (f"v{i}", "so", "on")]  # 13 of 20 words in order, over 37 words
    texts = {1: "she is the author of the plan", 2: "who was the author of the book dracula", 3: " ".join(scattered),
             4: " ".join(f"v{i}" if i not in (1, 3, 5, 6) else "so" for i in range(20))}
    others = [(i, " ".join(_words(100)) + " v6 v5 v4 v3 v2 v1 v0") for i in range(10, 60)]
    docs = spark.createDataFrame([*texts.items(), *others], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (4, 2)}


def test_repeated_words_count_once_in_a_passage():
    space = np.random.default_rng(1).standard_normal((decontamination.FEATURES, decontamination.RANK)).astype(np.float32)
    doc = np.repeat([0, 1], [5, 2])
    step = np.repeat(np.arange(7), decontamination.STEP)
    feature = np.random.default_rng(2).integers(0, 60, len(step))
    for steps, sums in decontamination._passage_sums(step, feature, doc, space, [2, 4]).items():
        for p in range(7):
            own = np.unique(feature[(step >= p) & (step < p + steps) & (doc[step] == doc[p])])
            assert np.allclose(sums[p], space[own].sum(axis=0), atol=1e-3)


def test_word_rarity_comes_from_all_documents(spark):
    # More documents than any fixed sample would hold; the last word is frequent in a few of them only.
    docs = spark.range(0, 12000, 1, 4).selectExpr("id as doc_id", "if(id % 3 = 0, 'Common other', 'common') as text")
    space, rarity = decontamination.fit_space(docs)
    counts = np.zeros(decontamination.FEATURES)
    for word, n in (("common", 12000), ("other", 4000)):
        counts[decontamination._features(split_words(pa.array([word])).hash)] += n
    want = np.log((16000 + len(counts)) / (counts + 1)) - np.log(200)
    assert np.allclose(rarity, np.maximum(want, 0.05), atol=1e-4) and np.isfinite(space).all()


def test_shards_level_bytes_and_keep_equal_texts_together(spark):
    texts = [" ".join(_words(random.randint(0, 60))) for _ in range(600)] + ["copy"] * 50 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs, 4).collect()
    homes, loads, slots = {}, [0] * 4, [[] for _ in range(4)]
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r["size"] == len(text) + 1 and homes.setdefault(text, r.shard) == r.shard
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 4 and len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_lexicon_sees_through_disguise_and_minds_exceptions():
    # Made-up insult and phrases.
    lexicon = toxicity.Lexicon({"blorp": 5.0}, ["happy blorp"])
    text, begins, words = toxicity.fold(pa.array(["you BL0RP", "blоrping blörp", "happy blorp", "a b", None, ""]))
    assert lexicon.weigh(text, begins)[0].tolist() == [1, 2, 0, 0, 0, 0] and words.tolist() == [2, 2, 2, 2, 0, 0]


def test_lexicon_learns_short_unspaced_and_accented_words():
    # Made-up insults: a short word, one inside a run of Chinese letters, one with vowel signs.
    random.seed(11)
    insults, han = ["zug", "坏蛋", "मूरख"], "天地人山水火木金土日月星"
    clean = lambda: " ".join(_words(20)) + " " + "".join(random.choice(han) for _ in range(12))
    insult = lambda w: clean() + w + "".join(random.choice(han) for _ in range(5)) if w == "坏蛋" else f"{clean()} {w}"
    texts = [clean() for _ in range(90)] + [insult(w) for w in insults * 30]
    folded, begins, _ = toxicity.fold(pa.array(texts))
    model = toxicity.learn([folded[a - 1 : b] for a, b in zip(begins, begins[1:])], np.arange(180) >= 90, 0.5)
    lexicon = toxicity.Lexicon(**model)
    text, begins, _ = toxicity.fold(pa.array(["you zu\u0301g", "天地坏蛋人", "ab मूरख", "zugab", "天地人", "cafe\u0301s"]))
    assert (lexicon.weigh(text, begins)[0] > 0).tolist() == [True, True, True, False, False, False]
    assert text.split()[-1] == "cafes"


def test_toxicity_holds_on_unseen_labels(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "labels"))
    model = toxicity.fit_lexicon(docs, labels.where("doc_id % 4 <> 0"))
    rows = toxicity.score_toxicity(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) > 0.9 * len(rows)


def test_best_paths_beat_all_others_and_may_have_many_states():
    rng = np.random.default_rng(4)
    first = np.array([0, 5, 5, 6, 10])
    scores = rng.normal(size=(10, 3))
    path = language.best_paths(scores, first, 0.7)

    def value(own, states):
        return own[np.arange(len(own)), states].sum() - 0.7 * np.count_nonzero(np.diff(states))

    for a, b in zip(first, first[1:]):
        best = max((value(scores[a:b], np.array(s, int)) for s in itertools.product(range(3), repeat=b - a)), default=0)
        assert value(scores[a:b], path[a:b]) == pytest.approx(best)
    many = np.zeros((6, 200))
    many[:3, 199] = many[3:, 131] = 5
    assert language.best_paths(many, np.array([0, 6]), 1.0).tolist() == [199] * 3 + [131] * 3


def test_two_hundred_languages_are_told_apart(spark):
    texts = [(i, " ".join(random.Random(i).choices([f"{chr(97 + i % 26)}{chr(97 + i // 26)}{c}{d}" for c in "aeiou" for d in "xyz"], k=60))) for i in range(200)]
    docs = spark.createDataFrame([(i, t, f"l{i:03}") for i, t in texts], "doc_id long, text string, lang string")
    rows = language.label_languages(docs, language.fit_languages(docs)).collect()
    assert sum(r.language == f"l{r.doc_id:03}" for r in rows) >= 190
