"""License notices, spelling variants and lexical search against brute force.

All texts built here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import lexical, notices, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, places string, rank int, n long"


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in texts], DOCS)


def random_texts(n, seed, vocabulary=60):
    pick = random.Random(seed)
    names = [f"t{i}" for i in range(vocabulary)] + ["É1", "Straße", "日本"]
    return [(i, " ".join(pick.choices(names, weights=[1 / (j + 1) for j in range(len(names))], k=pick.randrange(1, 60)))) for i in range(n)]


def misspelt(text, edits, pick):
    for _ in range(edits):  # inside words, as a gap that loses its word would count twice
        at = pick.choice([i for i in range(1, len(text) - 1) if text[i - 1: i + 2].isalnum()])
        text = pick.choice([text[:at] + text[at + 1:], text[:at] + "q" + text[at:], text[:at] + "q" + text[at + 1:]])
    return text


def test_notice_places(spark):
    texts = [(1, None), (2, ""), (3, "The MIT-License, or the mit license."), (4, "mitlicense mit\nx license"), (4, "a GNU General  Public\tLicense"),
             (5, "word " * 30_000 + "Apache License" + " word" * 30_000), (6, "Es gilt: Relaesed under the MIT Licence!")]
    got = [(r.doc_id, r.n_words, [tuple(p)[:4] for p in r.places]) for r in notices.find_notices(table(spark, texts)).collect()]
    assert got[0] == (1, 0, []) and got[1] == (2, 0, [])
    assert got[2] == (3, 7, [("mit", "phrase", 1, 2), ("mit", "phrase", 5, 6)])
    assert got[3] == (4, 4, []) and got[4] == (4, 5, [("gpl", "phrase", 2, 4)])
    assert got[5] == (5, 60_002, [("apache", "phrase", 30_000, 30_001)])
    assert got[6][1:] == (7, []) and notices.allowed_edits("released under the mit license") == 2  # three edits are too many
    assert notices.find_notices(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("notice", list(notices.NOTICES))
def test_misspelt_notices_are_found(notice):
    finder, pick = notices.NoticeFinder({}, notices.NOTICES), random.Random(notice)
    for _ in range(40):
        text = misspelt(notice, notices.allowed_edits(notice), pick)
        _, places = finder.places(f"Some words. {text.capitalize()}, and more words")
        assert notices.NOTICES[notice] in {p[0] for p in places}, text
        assert all(p[4] <= len(notice) // 12 and p[2] in (1, 2) for p in places if p[0] == notices.NOTICES[notice] and len(notice) > 40)


def test_search_equals_brute_force(spark):
    docs = random_texts(1500, 1) + [(5000, None), (5001, ""), (5002, "..."), (3, "t5 t9"), (3, "t5 t9"), (5003, "t1 t40 " * 20_000)]
    items = [(i, t) for i, t in random_texts(25, 2)] + [(90, None), (91, "?"), (92, "unseen"), (93, "t5 t5 T9"), (93, "t5 t5 T9")]
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    expected = {}
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in terms(text) if c[t]), doc))
        expected |= {(item, i + 1): (doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:10]) if score < 0}
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    for size in (1 << 18, 500):  # one block of items, and many
        got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in lexical.search(table(spark, docs), queries, block_bytes=size).collect()}
        assert got == expected
    assert lexical.search(table(spark, docs).limit(0), queries).count() == 0
    assert lexical.search(table(spark, docs), queries.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("block", [4096, 7])
def test_neighbours_equal_brute_force(spark, block):
    pick = random.Random(4)
    words = {"".join(pick.choices("abcé", k=pick.randrange(5, 9))) for _ in range(500)} | {"x" * 5000, "x" * 5001, "x" * 4999 + "y"}
    n = {w: pick.randrange(5, 9) for w in words}
    rows = spark.createDataFrame(list(n.items()), "word string, n long")
    got = {r.word: (r.n_near, r.near, r.near_n) for r in spelling.neighbours(rows, block).collect()}
    for word in words:
        near = sorted((-n[w], w) for w in words if one_edit(word, w))
        assert got.get(word) == ((len(near), near[0][1], -near[0][0]) if near else None)


def test_spelling_variants(spark):
    counts = {"colour": 500, "color": 900, "colours": 60, "coloura": 12, "colourab": 2, "colouxa": 5, "harbour": 30, "harbor": 6,
              "planet": 5, "planets": 30, "planetsy": 200, None: 9}
    words = spark.createDataFrame([(w, "x", 1) for w, k in counts.items() for _ in range(k)], "word string, form string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == {"colour": (None, "colour", 500, 2, None), "colours": ("colour", "colour", 60, 2, 500),
                   "coloura": ("colour", "colour", 12, 3, 500), "colouxa": (None, "colouxa", 5, 1, None),
                   "harbour": (None, "harbour", 30, 1, None), "harbor": ("harbour", "harbour", 6, 1, 30),
                   "planet": ("planets", "planetsy", 5, 1, 30), "planets": ("planetsy", "planetsy", 30, 2, 200),
                   "planetsy": (None, "planetsy", 200, 1, None)}
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_document_words(spark):
    docs = table(spark, [(1, "ÀBCDEF x-Straßen abcde ABCDEFG1234567"), (2, None), (3, "")])
    assert [r.word for r in spelling.document_words(docs).collect()] == ["Àbcdef", "straßen", "abcdefg"]
