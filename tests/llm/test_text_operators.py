"""The text operators against brute force, exact round trips and held-out accuracy.

All texts and vectors built here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import (line_frequency, mixing, near_copies, packing, quality_model, token_files,
                        tokens, url_filter, vector_search)
from quarry.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, spans string"


def documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in documents(spark, folder).select("doc_id", "text").collect()}


def words(n, seed):
    pick = random.Random(seed)
    return [f"w{pick.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, repeated rows, one long text, and an extra column named like an inner one."""
    long = " ".join(words(60_000, 1))
    return spark.createDataFrame([(1, None, None, "x"), (2, "", "a", None), (3, " \n\t ", "a", "x"), (4, "one", "b", "x"),
                                  (4, "one", "b", "x"), (5, long, "b", "x"), (6, long + " end", None, "x")], DOCS)


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 7), (200, 201), (300, 300)] + [(500, i) for i in range(501, 600)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found[100] == found[40] == found[0] == 0 and found[201] == 200 and found[599] == 500 and 300 not in found


def test_url_rules_and_parts(spark):
    urls = ["HTTP://A.Example.NET/en/x?q#f", "http://b.net/", "http://example.com/de/1", "http://x.org/fr/2", None, "plain", "a://b?c://d/e", "http://net", ""]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages, url_filter.train_url_model(url_filter.labelled_urls())).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("b.net", "/", "net/", "block")
    assert got[2][2:] == ("example.com/de/", "block") and got[3][2:] == ("org/fr/", "allow")
    assert got[4][:3] == got[5][:3] == got[8][:3] == ("", "", None) and got[6][:2] == ("b", "") and got[7][2] is None


def test_url_model_generalises():
    model = url_filter.train_url_model([r for r in url_filter.labelled_urls() if not r[0].startswith("m.")])
    import pyarrow as pa
    scores = model.score(pa.array(["m.casino-bets.example.com", "m.cheap-pills-win.example.org", "m.libraries.example.net", "m.thingston.example.com"]),
                         pa.array(["/en/9"] * 4))
    assert (scores[:2] > 0.5).all() and (scores[2:] < 0.5).all()


def test_urls_of_sites_unlike_any_in_training(spark):
    """Site names made up for this test; the training table holds none of them."""
    unwanted = ["lucky-poker-casino", "mega-slots", "pharmacy-pills-direct", "adult-cams-online", "porn-videos", "payday-loans-now"]
    wanted = ["village-school", "historical-society", "cooking-at-home", "botanik-verein", "musique-ancienne", "museo-naval",
              "linux-notes", "cycling-routes", "kelderby", "family-doctors"]
    model = url_filter.train_url_model(url_filter.labelled_urls())
    trained = {host for host, _, _ in url_filter.labelled_urls()}
    pages = spark.createDataFrame([(i, f"https://{name}.example.com/en/7") for i, name in enumerate(unwanted + wanted)], "page_id long, url string")
    assert not trained & {f"{name}.example.com" for name in unwanted + wanted}
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, model).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(unwanted) + ["allow"] * len(wanted)
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = quality_model.document_quality(spark, sf001)
    rows = scored.join(labels, "doc_id").filter("held_out").select("quality", "predicted", "score").collect()
    good = [r.predicted == r.quality for r in rows if r.quality == 1]
    poor = [r.predicted == r.quality for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(poor) > 0.8
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


def base_facts(text):
    found = WORD.findall(text)
    seen, covered = {}, set()
    for i in range(len(found) - 7):
        seen.setdefault(tuple(found[i: i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered.update(j for i in at for j in range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_line_rules_against_plain_counts(spark, sf001):
    texts = texts_of(spark, sf001)
    for r in line_frequency.document_rules(spark, sf001).collect():
        assert tuple(r)[1:6] == base_facts(texts[r.doc_id]), r.doc_id


def test_frequent_lines_are_removed_and_depleted_documents_dropped(spark):
    notice = "all rights reserved by the publisher"
    rows = [(i, f"{notice}\n" + " ".join(words(40, i)), "a", "") for i in range(30)] + [(99, notice, "a", ""), (100, notice, "b", ""), (101, None, "b", "")]
    kept = {r.doc_id: r.text for r in line_frequency.remove_frequent_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert 99 not in kept and kept[100] == notice and kept[101] is None and kept[3] == " ".join(words(40, 3))


@pytest.mark.parametrize("size", [0, 1, 511, 512, 5000])
def test_blocks_round_trip(size):
    ids = np.random.default_rng(size).integers(0, 60_000, size).astype(np.uint32)
    ids[::97] = 2**32 - 1
    packed, starts = token_files.pack_blocks(ids)
    assert (token_files.unpack_blocks(packed, starts, size) == ids).all()


def plain_ids(name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [np.array([*e.ids, end], "<u4") for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_for_any_white_space(name):
    pick = random.Random(12)
    gaps = [" ", " ", " ", "\n", "\u00a0", "\u00a0 ", " \u00a0", "  ", "\t", "\r\n", "\u2003", "\u3000", "\x1c", "\x85", "\n\n", " \n"]
    parts = ["a", "Word", "don't", "1", "0", "...", "É", "e\u0301", "日本", "<|endoftext|>", "x0y", "\u200b", "🙂", "\0"]
    texts = ["".join(pick.choice(gaps) * pick.randrange(2) + pick.choice(parts) for _ in range(pick.randrange(30))) + pick.choice(["", *gaps]) for _ in range(4000)]
    texts += ["\u00a0 Hello", "Hello\u00a0", "\u00a0", " ", "\n", "", None]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    coder = tokens.WordEncoder(path)
    for at in range(0, len(texts), 500):
        part = texts[at: at + 500]
        ids, bounds = coder.encode(part)
        for i, text in enumerate(part):
            assert ids[bounds[i]: bounds[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_token_files_hold_the_tokenizers_ids(spark, sf001):
    texts = sorted(texts_of(spark, sf001).items())
    before, want = 0, []
    for (doc_id, _), ids in zip(texts, plain_ids("byte_bpe_50k.json", [t for _, t in texts], 2)):
        want.append((doc_id, before, len(ids), zlib.crc32(ids.tobytes())))
        before += len(ids)
    assert sorted(map(tuple, token_files.token_file_digest(spark, sf001).collect())) == want


def test_packing_is_whole_gapless_and_tight(spark, sf001):
    texts = sorted(texts_of(spark, sf001).items())
    want = sorted((d, i, at, len(ids[at: at + 4096]), zlib.crc32(ids[at: at + 4096].tobytes()))
                  for (d, _), ids in zip(texts, plain_ids("word_bpe_49k.json", [t for _, t in texts], 1)) for i, at in enumerate(range(0, len(ids), 4096)))
    rows = packing.packed_corpus(spark, sf001).collect()
    assert sorted(tuple(r)[:5] for r in rows) == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) <= -(-sum(ends.values()) // 4096) + 1


def fewest_bins(pieces, capacity):
    """The least number of bins for a few pieces, by trying every place for each."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[i]}:
            j = rooms.index(room)
            place(i + 1, rooms[:j] + [room - pieces[i]] + rooms[j + 1:])
        place(i + 1, rooms + [capacity - pieces[i]])

    place(0, [])
    return best


def test_plans_need_the_fewest_sequences():
    def sequences(counts, capacity):
        plan, placed = packing.plan_packing(counts, capacity), Counter()
        for filling, times in plan:
            assert sum(filling) <= capacity
            placed.update({n: filling.count(n) * times for n in filling})
        assert placed == Counter(counts)
        return sum(times for _, times in plan)

    assert sequences({2048: 50, 1843: 50, 1638: 50, 1024: 100, 1433: 150}, 4096) == 150
    assert sequences({1: 10**7, 4096: 3}, 4096) == 3 + -(-10**7 // 4096) and sequences({}, 4096) == 0
    pick = random.Random(5)
    for _ in range(150):
        pieces = [pick.randrange(15, 70) for _ in range(9)]
        assert sequences(Counter(pieces), 100) == fewest_bins(sorted(pieces, reverse=True), 100), pieces


def shingles(text, width):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(found[i: i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_near_copies_against_all_pairs(spark, sf001):
    sets = {d: shingles(t, 4) for d, t in texts_of(spark, sf001).items()}
    component = {d: d for d in sets}
    by_shingle = {}
    for d, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(d)
    for a, b in {(a, b) for ids in by_shingle.values() for a in ids for b in ids if a < b}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common) and component[a] != component[b]:
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = {d: new if c == old else c for d, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.document_copies(spark, sf001).collect()}
    assert got == {d: (len(s), component[d]) for d, s in sets.items()}


def test_large_groups_are_compared_in_blocks(spark):
    base = words(200, 5)
    rows = [(i, " ".join(base[: i * 3] + [f"new{i}"] + base[i * 3 + 1:]), "a", "") for i in range(60)]
    got = near_copies.near_copies(spark.createDataFrame(rows, DOCS), block=2000).collect()
    assert len(got) == 60 and {r.component_id for r in got} == {0}


def test_one_of_each_keeps_texts_without_or_under_one_id(spark):
    texts = [" ".join(words(60, seed)) for seed in range(5)]
    near = texts[0] + " end"
    rows = [(None, texts[0], "a", ""), (None, texts[1], "a", ""), (None, texts[1], "a", ""), (None, texts[2], "a", ""),
            (7, texts[3], "a", ""), (7, texts[4], "a", ""), (7, texts[4], "a", ""), (9, near, "a", "")]
    got = near_copies.one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(9, near), (0, texts[1]), (0, texts[2]), (7, texts[3]), (7, texts[4])])


def test_search_recall_and_scores(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and np.isfinite(np.array(r.embedding, float)).all() and any(r.embedding)}
    hits = total = 0
    found = {}
    for r in vector_search.embedding_neighbours(spark, sf001).collect():
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], abs=1e-12)
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    for q in (q for q in vectors if q % 20 == 0):
        best = sorted((-(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:20]
        assert sorted(k for k, _ in found[q]) == list(range(1, 21))
        hits += len({i for _, i in best} & {i for _, i in found[q]})
        total += 20
    assert hits / total >= 0.9


@pytest.mark.parametrize("size", [15, 400])
def test_search_finds_all_neighbours_of_vectors_of_any_length(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(size, 16)) * rng.lognormal(0, 1, (size, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.search(table, F.col("vec_id") % 5 == 0, block_rows=50).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: [i for i in np.argsort(-(vectors @ vectors[q])).tolist() if i != q][:20] for q in range(0, size, 5)}


def edit_distance(a, b):
    row = np.arange(len(b) + 1)
    codes = np.array([ord(c) for c in b])
    for i, c in enumerate(a, 1):
        best = np.concatenate(([i], np.minimum(row[1:] + 1, row[:-1] + (codes != ord(c)))))
        row = np.minimum.accumulate(best - np.arange(len(best))) + np.arange(len(best))
    return int(row[-1])


def test_flow_prefers_first_uses():
    flow = mixing.route({"ab": (100, ["a", "b"]), "a": (50, ["a"])}, {"a": 50, "b": 100})
    assert flow == {"ab": {"a": 0, "b": 100}, "a": {"a": 50}}


def test_mix_meets_its_targets(spark, sf001):
    rows = mixing.source_mix(spark, sf001).collect()
    source = {r.doc_id: r.source for r in documents(spark, sf001).select("doc_id", "source").collect()}
    taken, largest, target = {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        taken[s], largest[s], target[s] = taken.get(s, 0) + r.taken, max(largest.get(s, 0), r["size"]), r.target
        assert r.taken <= 3 * r["size"]
    assert len(rows) == len(source) and all(abs(taken[s] - target[s]) <= largest[s] for s in taken)


def test_repeated_rows_are_judged_like_one(spark):
    # Every document holds the same line; it makes up 40 of 100 words in the last one, which is given twice.
    line = " ".join(words(40, 9))
    rows = [(i, line + "\n" + " ".join(words(80, 900 + i)), "a", "") for i in range(30)] + [(99, line + "\n" + " ".join(words(60, 8)), "a", "")] * 2
    got = line_frequency.remove_frequent_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 32 and not any(line in r.text for r in got)
