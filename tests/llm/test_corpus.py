"""The corpus operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tubelake.llm import (automaton, decontaminate, near_duplicates, neighbours, packing, shuffle, suffixes,
                          tokens, toxicity)

DOCS = "doc_id long, text string, n_words string, source string"


def words(seed, count, kinds=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}" for _ in range(count))


def odd_rows():
    """Null ids and texts, empty, blank and long texts, ties, repeated rows and copies; n_words clashes with a new column."""
    base, passage = words(1, 120), words(2, 60)
    texts = [(1, base), (2, base), (2, base), (3, base + " tail"), (4, None), (5, ""), (6, " \t\n "), (None, base), (None, None),
             (7, words(3, 50) + " " + passage + " " + words(4, 50)), (8, words(5, 30) + "\n" + passage), (9, "one two three"),
             (10, "One  two\tthree"), (11, "a b c d e " * 12), (12, words(6, 20_000)), (13, "é" * 80), (14, "é" * 80 + "è"), (15, "\x00 x")]
    return [(i, t, "old", "s") for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_contamination_matches_a_plain_search(spark, docs, empty):
    items = [(1, words(2, 60)), (2, "one two three"), (3, None), (4, "..."), (None, words(5, 14)), (2, "one two three")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    owners = {}
    for item, text in items:
        own = pattern.findall((text or "").lower())
        for start in range(max(0, len(own) - 13) + 1 if own else 0):
            owners.setdefault(tuple(own[start:start + 13]), set()).update([] if item is None else [str(item)])
    want = []
    for doc, text, _, _ in odd_rows():
        own, hit, found = pattern.findall((text or "").lower()), set(), set()
        for size in {len(x) for x in owners}:
            for start in range(len(own) - size + 1):
                if (key := tuple(own[start:start + size])) in owners:
                    hit.update(range(start, start + size))
                    found |= owners[key]
        want.append((doc, len(own), len(hit), sorted(found)))
    for block_chars in (1 << 25, 200):  # the second needs several passes
        got = decontaminate.find_contamination(spark, docs, benchmark, carry=["doc_id"], block_chars=block_chars)
        assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in got.collect())
    assert decontaminate.find_contamination(spark, empty, benchmark).count() == 0
    assert decontaminate.find_contamination(spark, docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_token_counts_equal_those_of_one_call(spark, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = tokens.load_tokenizer(file.read())
    want = sorted(str((i, len(tokenizer.encode(t or "", add_special_tokens=False)))) for i, t, _, _ in odd_rows())
    for by_piece in (False, True):
        got = tokens.count_tokens(spark, docs, path, chunk=5000, by_piece=by_piece).select("doc_id", "n_tokens")
        assert sorted(str(tuple(r)) for r in got.collect()) == want
    assert tokens.count_tokens(spark, empty, path).count() == 0
    for text in ("x" * 9000, "H̱ello, World! " * 700, "<|endoftext|>a " * 900, "don't " * 2000,
                 "A <|ENDOFTEXT|> b<|EndOfText|>, C <|endoftext|>" * 90):
        assert tokens.encode_long(tokenizer, text, 1000, 60) == tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.PieceCounter(tokenizer).count([text]) == [len(tokenizer.encode(text, add_special_tokens=False))]


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = spark.range(1003).withColumn("slot", F.lit("old"))
    got = shuffle.shuffle_into_shards(spark, rows, block_rows=50).collect()
    assert sorted(r.id for r in got) == list(range(1003))
    places = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in places.values())
    assert {len(x) for x in places.values()} == {125, 126}
    assert abs(np.corrcoef([r.id for r in got], [r.slot for r in got])[0, 1]) < 0.15
    assert shuffle.shuffle_into_shards(spark, docs).count() == len(odd_rows())
    assert shuffle.shuffle_into_shards(spark, empty).count() == 0


def test_hypergeometric_has_the_right_mean_and_spread():
    draw = np.random.default_rng(1)
    got = [shuffle.hypergeometric(draw, 300, 700, 50) for _ in range(5000)]
    assert abs(np.mean(got) - 15) < 0.2 and abs(np.var(got) - 50 * .3 * .7 * 950 / 999) < 0.8
    assert shuffle.hypergeometric(draw, 5, 0, 3) == 3 and shuffle.hypergeometric(draw, 0, 5, 3) == 0
    assert abs(shuffle.hypergeometric(draw, 3 * 10**10, 10**10, 10**7) - 7.5e6) < 1e4


def near_groups(rows):
    """The shingle set and the component of each document, by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        if doc is not None:
            sets[doc] = {tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set()
    component = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while before != component:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return sets, component


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    sets, component = near_groups([row[:2] for row in odd_rows()])
    got = near_duplicates.near_duplicate_groups(spark, docs).collect()
    assert len(got) == len(odd_rows())
    for row in got:
        if row.doc_id is not None:
            assert (row.component_id, row.n_shingles, row.kept) == \
                (component[row.doc_id], len(sets[row.doc_id]), component[row.doc_id] == row.doc_id)
    assert near_duplicates.near_duplicate_groups(spark, empty).count() == 0


def revised_copies(count, length=150):
    """Copies of one text with up to a tenth of the words replaced, dropped or added; every fifth revises an earlier copy."""
    draw, texts = random.Random(9), [words(8, length).split()]
    for i in range(1, count):
        own = list(texts[draw.randrange(i)] if i % 5 == 0 else texts[0])
        for turn in range(draw.randrange(length // 10)):
            at = draw.randrange(len(own))
            own[at:at + draw.choice([1, 1, 1, 0, 1])] = [f"new{i}_{turn}"] * draw.choice([1, 1, 1, 1, 0])
        texts.append(own)
    return [(i, " ".join(own)) for i, own in enumerate(texts)]


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    found = []

    def counted(*args, search=near_duplicates.possible_links):
        found.append(search(*args))
        return found[-1]

    monkeypatch.setattr(near_duplicates, "possible_links", counted)
    rows = revised_copies(240)
    sets, component = near_groups(rows)
    got = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in got} == component
    assert len(set(component.values())) > 40
    assert found[0].count() < 2 * len(rows)


@pytest.mark.parametrize("percent", [80, 65])
def test_possible_links_join_all_that_is_linked(spark, percent):
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(-2**63, 2**63, 90))]
    for _ in range(150):
        base = sets[draw.integers(len(sets))]
        kept = base[draw.random(len(base)) > draw.random() * 0.2]
        sets.append(np.unique(np.concatenate([kept, draw.integers(-2**63, 2**63, draw.integers(12))])))
    linked = {(a, b) for b, other in enumerate(sets) for a, one in enumerate(sets[:b])
              if (100 + percent) * len(np.intersect1d(one, other)) >= percent * (len(one) + len(other))}
    rows = [(i, np.sort(own.view(np.uint64)).view(np.int64).tolist()) for i, own in enumerate(sets)]
    members = spark.createDataFrame([(7, i, i, i % 3) for i in range(len(sets))], "hub long, doc long, component long, weight long")
    found = near_duplicates.possible_links(members, spark.createDataFrame(rows, "doc long, shingles array<long>"), percent).collect()

    def joined(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    assert len(linked) > 100
    assert joined(linked) == joined(linked & {(row.a, row.b) for row in found})


def test_repeated_bytes_stay_in_their_first_document(spark, docs, empty):
    rows = odd_rows()
    first = {}
    for doc, text, _, _ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc is not None:
                first[data[i:i + 50]] = min(doc, first.get(data[i:i + 50], doc))
    want = []
    for doc, text, _, _ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if doc is not None and first[data[i:i + 50]] < doc:
                gone[i:i + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want.append((doc, len(data), int(gone.sum()), int(np.diff(np.append(0, gone)).clip(0).sum()), hashlib.sha256(kept).hexdigest()))
    got = suffixes.remove_repeated_bytes(spark, docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)
    assert suffixes.remove_repeated_bytes(spark, empty).count() == 0


def test_suffixes_sort_like_strings():
    draw = np.random.default_rng(5)
    part = draw.integers(97, 99, 200).astype(np.uint8)
    data = np.concatenate([part, draw.integers(97, 99, 100).astype(np.uint8), part])
    order, new = suffixes.sort_suffixes(data, np.arange(len(data) - 50), 50)
    found = [data[i:i + 50].tobytes() for i in order]
    assert found == sorted(found)
    assert new.tolist() == [True] + [a != b for a, b in zip(found, found[1:])]


def test_repeated_passages_stay_where_they_occur_first(spark, docs, empty):
    rows = [r for r in odd_rows() if r[0] != 2]  # rows with one id have no order among them
    seen, want = set(), []
    for doc, text, _, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(own) - 19):
            key = tuple(own[i:i + 20])
            if key in seen:
                gone.update(range(i, i + 20))
            seen.add(key)
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        want.append((doc, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = automaton.remove_repeated_passages(spark, docs.where("doc_id is null or doc_id <> 2"))
    assert want == sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got.collect() if r.doc_id is not None)
    assert automaton.remove_repeated_passages(spark, empty).count() == 0


def test_packing_loses_nothing_and_overfills_nothing(spark, docs, empty):
    sized = docs.withColumn("size", F.octet_length("text"))
    got = packing.pack(sized, "size").collect()
    assert sum(r.length for r in got) == sum(len((t or "").encode()) for _, t, _, _ in odd_rows())
    assert sum(r.piece == 0 for r in got) == len(odd_rows())
    bins = {}
    for r in got:
        if r.sequence is not None:
            bins.setdefault((r.sequence, r.capacity), []).append((r.sequence_offset, r.length))
    assert len(bins) == len({s for s, _ in bins})
    for (_, capacity), held in bins.items():
        ends = 0
        for offset, length in sorted(held):
            assert offset == ends
            ends += length
        assert ends <= capacity and (capacity == 2048 or ends > capacity // 2)
    assert packing.pack(empty.withColumn("size", F.lit(1)), "size").count() == 0


def test_neighbours_reach_a_recall_of_nine_tenths(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((3000, 16)).astype(np.float32)
    vectors[500:900] = vectors[500]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (None, [1.0] * 16), (5300, [1.0, 2.0]), rows[7]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(spark, table, table.where("vec_id % 100 = 0"), leaf=50).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 100))
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(abs(score - distance[v]) < 1e-9 for _, v, score in found)
        hits += len({v for _, v, _ in found} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(got)
    assert neighbours.nearest(spark, table.limit(0), table).count() == 0


def test_neighbours_are_exact_and_each_slice_gives_only_the_nearest(spark, monkeypatch):
    found = []

    def counted(*args, search=neighbours.search_slices):
        found.append(search(*args))
        return found[-1]

    monkeypatch.setattr(neighbours, "search_slices", counted)
    monkeypatch.setattr(neighbours, "SLICES", 3)
    monkeypatch.setattr(neighbours, "QUERIES", 15)
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((4000, 48)).astype(np.float32)
    vectors[2000:] += 20 * draw.standard_normal((5, 48)).astype(np.float32)[draw.integers(5, size=2000)]  # far groups
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(spark, table, table.where("vec_id % 100 = 0"), leaf=100).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 4000, 100):
        distance = ((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1)
        distance[query] = np.inf
        assert got[query] == np.lexsort((np.arange(4000), distance))[:10].tolist()
    assert found[0].count() <= 3 * 11 * 40


def plain_kneser_ney(texts, order):
    """A function for the probability of a word after others, and the known words."""
    tables = {order: {}}
    for own in texts:
        own = ["<"] * (order - 1) + own + [">"]
        for i in range(len(own) - order + 1):
            key = tuple(own[i:i + order])
            tables[order][key] = tables[order].get(key, 0) + 1
    for size in range(order - 1, 0, -1):
        tables[size] = {}
        for key in tables[size + 1]:
            tables[size][key[1:]] = tables[size].get(key[1:], 0) + 1

    def cut(table, n):
        seen = [sum(x == k for x in table.values()) for k in range(5)]
        y = seen[1] / (seen[1] + 2 * seen[2]) if seen[1] + seen[2] else 0.5
        k = min(n, 3)
        return max(0.1, min(k - 0.1, k - (k + 1) * y * (seen[k + 1] / seen[k] if seen[k] else 0.5)))

    cuts = {size: {n: cut(table, n) for n in set(table.values())} for size, table in tables.items()}

    def chance(run):
        if not run:
            return 1 / (len(tables[1]) + 1)
        table, own = tables[len(run)], cuts[len(run)]
        beside = [n for key, n in table.items() if key[:-1] == run[:-1]]
        if not beside:
            return chance(run[1:])
        n = table.get(run, 0)
        return (n - own.get(n, 0) + sum(own[x] for x in beside) * chance(run[1:])) / sum(beside)

    return chance, [key[0] for key in tables[1]]


def test_toxicity_learns_words_and_finds_them_anywhere(spark, empty):
    bad = ["grumfix", "blortish", "snarvle"]  # invented insults
    draw = random.Random(9)

    def text(seed, toxic, size=150):
        own = words(seed, size).split()
        for _ in range(3 * toxic):
            own[draw.randrange(len(own))] = draw.choice(bad)
        return " ".join(own)

    network = toxicity.train([text(i, i % 2) for i in range(200)], np.arange(200) % 2.0, rounds=2, steps=60)
    late = words(1, 5000) + " grumfix blortish snarvle"
    rows = [(1000 + i, text(1000 + i, i % 2)) for i in range(40)] + [(1, late), (2, None), (3, ""), (None, "w1")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[1000 + i] >= 0.5) == bool(i % 2) for i in range(40)]) >= 0.9
    assert got[1] > 0.5 and got[2] == got[3] < 0.5
    assert toxicity.score_toxicity(spark, empty, network).count() == 0


def test_toxicity_is_trained_in_a_task(spark, empty, monkeypatch):
    driver, train = os.getpid(), toxicity.train

    def apart(texts, *rest):
        assert os.getpid() != driver or not texts
        return train(texts, *rest)

    monkeypatch.setattr(toxicity, "train", apart)
    rows = [(i, words(i, 80) + " grumfix" * (i % 2), i % 2) for i in range(60)]  # an invented insult
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    network = toxicity.fit_toxicity(table, table.select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, table, network).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in got]) >= 0.9
    assert toxicity.fit_toxicity(empty, table.select("doc_id", "toxic")).w.keys() == network.w.keys()


def test_toxicity_sees_the_middle_of_unknown_words(spark):
    draw = random.Random(12)

    def text(toxic):  # invented words; each occurs once, and only the middle tells the toxic ones
        own = ["".join(draw.choices("abcdefgh", k=4)) + ("zqzq" if toxic else "".join(draw.choices("abcdefgh", k=4)))
               + "".join(draw.choices("abcdefgh", k=4)) for _ in range(30)]
        return " ".join(own)

    network = toxicity.train([text(i % 2) for i in range(400)], np.arange(400) % 2.0)
    rows = spark.createDataFrame([(i, text(i % 2)) for i in range(60)], "doc_id long, text string")
    assert np.mean([(r.score >= 0.5) == bool(r.doc_id % 2) for r in toxicity.score_toxicity(spark, rows, network).collect()]) >= 0.9


def test_training_data_loses_all_documents_called_toxic(spark, tmp_path, monkeypatch):
    spark.range(11).selectExpr("id doc_id", "'x' text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(11).selectExpr("id doc_id", "0 toxic").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda *_: None)
    monkeypatch.setattr(toxicity, "score_toxicity", lambda spark, docs, *_, **__: docs.withColumn("score", F.col("doc_id") / 10))
    fine = {r.doc_id for r in toxicity.toxic_documents(spark, str(tmp_path)).where("predicted = 0").collect()}
    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == fine == {0, 1, 2}


def test_gradients_match_differences():
    network = toxicity.Network(np.array([1, 2], np.uint64), np.array([0.5, -0.5]), np.random.default_rng(1))
    network.w = {name: x.astype(np.float64) for name, x in network.w.items()}
    x = np.random.default_rng(2).standard_normal((6, 4, toxicity.INPUT))
    there = np.ones((6, 4), bool)

    def total():
        gates = {way: x @ network.w[f"in_{way}"] + network.w[f"shift_{way}"] for way in "fb"}
        return network.forward(gates, there)

    logits, seen = total()
    gradients, _ = network.backward(np.ones(4), x, seen)
    for name in ("in_f", "state_b", "attend", "out"):
        weight = network.w[name].reshape(-1)
        before, weight[3] = weight[3], weight[3] + 1e-2
        above = total()[0].sum()
        weight[3] = before - 1e-2
        below = total()[0].sum()
        weight[3] = before
        assert abs((above - below) / 2e-2 - np.asarray(gradients[name]).reshape(-1)[3]) < 2e-2
