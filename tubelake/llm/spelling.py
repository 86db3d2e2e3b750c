"""Group spelling variants: words one edit apart, found by composing automata.

A minimised acceptor of the vocabulary is composed with a transducer that makes one
edit, and with the acceptor again.  Every path through the composition is a pair of
words that are near.

The paths are divided by where they start.  Cut the shorter word of a pair in two:
one edit leaves one half as it is.  So words meet under each half that they can share,
and an automaton reads only what is left of them.  Each group of words under one
half is an initial state, and tasks hold the automata of many such groups.  A group is
as small as the number of words that share half their letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelake.llm.stage import staged
from tubelake.llm.text import blocks

#: Latin letters with the accents of Western Europe, and what lies between two of them in Unicode.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
OTHER = re.compile("[^A-Za-zÀ-ÿ]")
CHUNK = 1 << 20
KNOWN = 400_000
#: Entries under shared halves that one task holds; each word has up to four.
SHARD_ROWS = 100_000


class Acceptor:
    """Words of equal length below each initial state; states that accept the same endings are one."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = [{}]  # state 0 ends every word
        self.known: dict[tuple, int] = {(): 0}

    def _state(self, arcs: dict[str, int]) -> int:
        key = tuple(arcs.items())
        state = self.known.setdefault(key, len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
        return state

    def add(self, words: list[str]) -> int:
        """A new initial state for sorted distinct words of one length."""
        path: list[dict[str, int]] = [{} for _ in range(len(words[0]) + 1)]
        before = words[0]
        for word in [*words[1:], None]:
            same = 0
            while word is not None and word[same] == before[same]:
                same += 1
            for place in range(len(before) - 1, same - 1, -1):  # the states behind get no more arcs
                path[place][before[place]] = self._state(path[place + 1])
                path[place + 1] = {}
            before = word
        return self._state(path[0])

    def shared(self, one: int, other: int, but: str = "") -> Iterator[str]:
        """Endings that both states accept and that do not begin with ``but``."""
        stack = [(one, other, None)]
        while stack:
            one, other, path = stack.pop()
            if not one:
                letters = []
                while path:
                    path, letter = path
                    letters.append(letter)
                yield "".join(reversed(letters))
                continue
            there = self.arcs[other]
            for letter, following in self.arcs[one].items():
                if letter in there and (path or letter != but):
                    stack.append((following, there[letter], (path, letter)))

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Accepted pairs that differ in one letter, each once."""
        stack = [(start, "")]
        while stack:
            state, begin = stack.pop()
            arcs = self.arcs[state]
            for (a, one), (b, other) in combinations(arcs.items(), 2):
                for end in self.shared(one, other):
                    yield begin + a + end, begin + b + end
            stack += [(following, begin + letter) for letter, following in arcs.items() if following]

    def inserted(self, shorter: int, longer: int) -> Iterator[tuple[str, str]]:
        """Accepted pairs of which the second has one letter more, each once."""
        stack = [(shorter, longer, "")]
        while stack:
            one, other, begin = stack.pop()
            there = self.arcs[other]
            for letter, following in there.items():
                for end in self.shared(one, following, but=letter):  # in a run of equal letters, the last is the new one
                    yield begin + end, begin + letter + end
            stack += [(following, there[letter], begin + letter) for letter, following in self.arcs[one].items() if letter in there]


def count_words(docs: DataFrame, doc: str = "doc_id", text: str = "text", least: int = 5, misspelt: int | None = None) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of ``least`` letters or more; only A-Z are lower-cased.

    ``misspelt`` plants errors to learn from: where it divides a checksum of document
    and word, the word loses one letter, which the same checksum picks.  Null texts hold
    no words, and a null id counts as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()

        def made() -> pa.RecordBatch:
            kept = {word: n for word, n in totals.items() if len(word) >= least and n}
            totals.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in blocks(batch, "text"):
                for name, whole in zip(part.column("doc").to_pylist(), part.column("text").to_pylist(), strict=True):
                    begin, start = 0, crc32(f"{name or ''}:".encode())
                    while whole and begin < len(whole):
                        cut = OTHER.search(whole, begin + CHUNK)
                        end = cut.start() if cut else len(whole)
                        words = LETTERS.findall(whole[begin:end].encode().lower().decode())  # bytes lower-case A-Z only
                        begin = end
                        totals.update(words)
                        if misspelt:
                            wrong = [word for word in set(words) if crc32(word.encode(), start) % misspelt == 0]
                            many = Counter(words) if wrong else {}
                            for word in wrong:
                                at = crc32(word.encode(), start) % len(word)
                                totals[word] -= many[word]
                                totals[word[:at] + word[at + 1:]] += many[word]
                    if len(totals) > KNOWN:
                        yield made()
        yield made()

    return docs.select(F.col(doc).cast("string").alias("doc"), F.col(text).alias("text")) \
        .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(spark: SparkSession, words: DataFrame, least: int = 5) -> DataFrame:
    """For each of ``words`` (distinct, with ``n``) that has near ones: how many, and the most frequent with its ``n``."""
    size = F.length("word")

    def halves(length):
        """The entries of a word among pairs whose shorter word has ``length`` letters."""
        head, tail = F.floor(length / 2).cast("int"), (length - F.floor(length / 2)).cast("int")
        return [F.struct(length.alias("length"), F.lit(True).alias("is_head"), F.substring("word", F.lit(1), head).alias("half")),
                F.struct(length.alias("length"), F.lit(False).alias("is_head"), F.substring("word", size - tail + 1, tail).alias("half"))]

    entries = words.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("key")).where(F.col("key.length") >= least)
    shards = -(-words.count() * 4 // SHARD_ROWS) or 1

    def compose(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "ascending"), ("is_head", "ascending"), ("half", "ascending"), ("word", "ascending")])
        columns = [table.column(c).to_pylist() for c in ("length", "is_head", "half", "word", "n")]
        counts = dict(zip(columns[3], columns[4], strict=True))
        found: dict[str, list] = {}
        acceptor = Acceptor()

        def near(one: str, other: str) -> None:
            for word, its in ((one, other), (other, one)):
                own = found.setdefault(word, [0, 0, ""])
                own[0] += 1
                if (-counts[its], its) < (-own[1], own[2]):
                    own[1:] = counts[its], its

        def pairs(length: int, is_head: bool, half: str, members: list[str]) -> None:
            if len(members) < 2:
                return
            rest = len(half) if is_head else -len(half)
            left = [sorted({word[rest:] if is_head else word[:rest] for word in members if len(word) == size}) for size in (length, length + 1)]
            if not left[0]:
                return
            shorter = acceptor.add(left[0])
            whole = (lambda x: half + x) if is_head else (lambda x: x + half)
            for a, b in acceptor.replaced(shorter):
                near(whole(a), whole(b))
            if left[1]:
                for a, b in acceptor.inserted(shorter, acceptor.add(left[1])):
                    if is_head or b[:-1] != a:  # a letter between the halves was found under the first half
                        near(whole(a), whole(b))

        key, members = None, []
        for *own, word, _ in zip(*columns, strict=True):
            if own != key:
                if key:
                    pairs(*key, members)
                key, members = own, []
            members.append(word)
        if key:
            pairs(*key, members)
        return pa.table({"word": pa.array(found.keys(), pa.string()),
                         **{name: pa.array([x[i] for x in found.values()], kind)
                            for i, (name, kind) in enumerate((("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())))}})

    return entries.select("word", "n", "key.*", F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")) \
        .groupBy("shard").applyInArrow(compose, "word string, n_near long, best_n long, best string") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("x")) \
        .select("word", "n_near", F.col("x.best").alias("best"), (-F.col("x.less")).alias("best_n"))


def spelling_variants(spark: SparkSession, words: DataFrame, least: int = 5, ratio: int = 2) -> DataFrame:
    """``words`` (distinct ``word``, ``n``) with ``n_near``, ``form``, ``form_n`` and ``root``.

    Two words are near if one letter is replaced, left out or put in.  The form of a word
    is its most frequent near word (the first in code-point order among equals), if that is
    ``ratio`` times as frequent; else it is null.  The root is what forms lead to in the end, the
    word itself without one.  An empty table gives an empty result.
    """
    found = words.join(near_words(spark, words, least), "word", "left").withColumn("is_form", F.col("best_n") >= ratio * F.col("n"))
    found = staged(spark, found.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                       F.when(F.col("is_form"), F.col("best")).alias("form"),
                                       F.when(F.col("is_form"), F.col("best_n")).alias("form_n")), "spelling")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:  # each round doubles the steps taken; frequencies grow along the way, so it ends
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(spark, roots.join(following, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents that occur three times or more, with planted errors."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    words = staged(spark, count_words(docs, misspelt=97).where("n >= 3"), "spelling")
    return spelling_variants(spark, words)
