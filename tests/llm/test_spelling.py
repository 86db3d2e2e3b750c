"""Spelling variants against a comparison of all pairs, on words made up for these tests."""

import random
import re
from collections import Counter
from zlib import crc32

from tubelake.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=2):
    rows = {}
    for word, n in counts.items():
        others = [x for x in counts if near(word, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        rows[word] = (best if best and counts[best] >= ratio * n else None, n, len(others))
    found = {}
    for word, (form, n, many) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        found[word] = (form, root, n, many, form and counts[form])
    return found


def test_variants_match_all_pairs(spark):
    draw = random.Random(5)
    counts = {}
    for letters, sizes in (("ab", (5, 9)), ("abé", (5, 7)), ("abcdefgh", (5, 6))):
        for _ in range(150):
            counts["".join(draw.choice(letters) for _ in range(draw.randint(*sizes)))] = draw.randint(3, 60)
    counts |= {"a" * 3000: 3, "a" * 3001: 9, "ÿÿÿÿÿ": 3, "zzzzz": 4}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = spelling.spelling_variants(spark, words).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected(counts)
    assert len(got) == len(counts)
    assert spelling.spelling_variants(spark, words.limit(0)).count() == 0


def test_words_are_counted_with_planted_errors(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CHUNK", 50)
    draw = random.Random(2)
    texts = [(i, " ".join(draw.choice(["Hello", "wörld", "ÀÉÎ", "straße", "x", "naïve-té", "日本", "don't", "über×all"]) for _ in range(60)))
             for i in range(40)]
    texts += [(None, "nobody nobody"), (50, None), (51, ""), (52, "x" * 3000 + " " + "y" * 3000)] + texts[:3]
    want = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in run)
            h = crc32(f"{'' if doc is None else doc}:{run}".encode())
            want[run if h % 7 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    docs = spark.createDataFrame([(*x, 1, "old") for x in texts], "doc_id long, text string, n int, word string")
    got = spelling.count_words(docs, misspelt=7)
    assert {r.word: r.n for r in got.collect()} == {k: v for k, v in want.items() if len(k) >= 5}
    assert spelling.count_words(docs.limit(0)).count() == 0
