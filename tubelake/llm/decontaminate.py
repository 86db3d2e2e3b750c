"""Find benchmark passages in documents by Wu-Manber search over words.

A benchmark text of at least ``window`` words gives one pattern for each run of
``window`` consecutive words, a shorter one is a single pattern.  The search
looks at the last two words of a possible match.  A shift table says how far it
can move on when no pattern has that pair of words near its end, so most
positions are never looked at.  Where the shift is zero, a hash of the last four
words selects a bucket of patterns, and their words are compared one by one.

Words are compared by 64-bit hashes of their bytes: a wrong hit would need equal
hashes for every word of a pattern.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubelake.llm.stage import staged
from tubelake.llm.text import ALPHANUMERIC, LOWER, Block, find_words, map_text, mix, word_hashes

LANE = 256
SUFFIX = 4

FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("hit_mask", T.BinaryType()), T.StructField("items", T.ArrayType(T.StringType()))]


class Searcher:
    """Wu-Manber tables for patterns of one length; ``patterns`` has a row of word hashes for each."""

    def __init__(self, patterns: np.ndarray):
        count, self.length = patterns.shape
        self.block = min(2, self.length)
        self.suffix = min(SUFFIX, self.length)
        self.bits = max(10, int(4 * count * self.length).bit_length())
        self.shift = np.full(1 << self.bits, self.length - self.block + 1, np.int32)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self.slot(patterns[:, end - self.block + 1:end + 1]), self.length - 1 - end)
        keys = self.suffix_hash(patterns[:, self.length - self.suffix:])
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.patterns = keys[self.order], patterns[self.order]

    def slot(self, pair: np.ndarray) -> np.ndarray:
        key = pair[:, 0] if self.block == 1 else pair[:, 0] * np.uint64(3) + pair[:, 1]
        return (mix(key) >> np.uint64(64 - self.bits)).astype(np.int64)

    def suffix_hash(self, words: np.ndarray) -> np.ndarray:
        key = words[:, 0]
        for column in range(1, self.suffix):
            key = mix(key) + words[:, column]
        return key

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and pattern numbers of all occurrences.

        The words are cut into lanes that move on together, each by its own shift.
        """
        at = np.arange(self.length - 1, len(words), LANE)
        stop = np.minimum(at + LANE, len(words))
        found = []
        while len(at):
            slots = self.slot(words[at[:, None] + np.arange(1 - self.block, 1)])
            shift = self.shift[slots]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(found) if found else np.zeros(0, np.int64)
        if not len(ends):
            return ends, ends
        keys = self.suffix_hash(words[ends[:, None] + np.arange(1 - self.suffix, 1)])
        low = np.searchsorted(self.keys, keys)
        many = np.searchsorted(self.keys, keys, side="right") - low
        starts, numbers = [], []
        while (open_ := many > 0).any():
            ends, low, many = ends[open_], low[open_], many[open_]
            first = ends - self.length + 1
            same = np.ones(len(first), bool)
            for column in range(self.length):
                same &= words[first + column] == self.patterns[low, column]
            starts.append(first[same])
            numbers.append(self.order[low[same]])
            low, many = low + 1, many - 1
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *numbers])


def item_patterns(items: list[tuple[str | None, str | None]], window: int) -> list[tuple[np.ndarray, list[list[str]]]]:
    """For each pattern length, the distinct patterns and the ids of the items that hold them."""
    block = Block.of(pa.array([text for _, text in items], pa.string()))
    block.data = LOWER[block.data]
    words = find_words(block, ALPHANUMERIC)
    hashes = word_hashes(block, words)
    by_length: dict[int, dict[bytes, set]] = {}
    for number, (item, _) in enumerate(items):
        own = hashes[words.first[number]:words.first[number + 1]]
        if length := min(window, len(own)):
            for start in range(len(own) - length + 1):
                owners = by_length.setdefault(length, {}).setdefault(own[start:start + length].tobytes(), set())
                if item is not None:
                    owners.add(item)
    return [(np.frombuffer(b"".join(found), np.uint64).reshape(-1, length), [sorted(x) for x in found.values()])
            for length, found in by_length.items()]


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13,
                       carry: list[str] | None = None, block_chars: int = 1 << 25) -> DataFrame:
    """``docs`` with the words that benchmark passages cover.

    New columns: ``n_words``; ``n_hit``, the words inside any occurrence;
    ``hit_mask``, a bit for each word; ``items``, the sorted ids (as strings) of
    the benchmark texts found.  Words are lower-cased runs of digits, letters and
    anything beyond ASCII.  A null or empty text has no words and no hits.  A
    benchmark row without words is never found, and one without an id marks
    words but is not listed.

    Benchmarks of more than ``block_chars`` characters are searched for in
    several passes over the documents, so what is broadcast stays bounded.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // block_chars) or 1
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number)
        patterns = spark.sparkContext.broadcast(item_patterns([tuple(r) for r in part.collect()], window))
        if number:
            docs = staged(spark, docs, "decontaminate")
        keep = carry if carry is None or number == passes - 1 else [*carry, text]
        docs = _search(docs, patterns, text, keep, again=number > 0)
    return docs


def _search(docs: DataFrame, patterns, text: str, carry: list[str] | None, again: bool) -> DataFrame:
    tables: list = []
    if again and carry is not None:
        carry = [*carry, "hit_mask", "items"]

    def compute(part: pa.RecordBatch) -> list:
        if not tables:
            tables.extend((Searcher(found), owners) for found, owners in patterns.value)
        block = Block.of(part.column(text))
        block.data = LOWER[block.data]
        words = find_words(block, ALPHANUMERIC)
        hashes = word_hashes(block, words)
        texts = words.texts()
        cover = np.zeros(len(hashes) + 1, np.int64)
        items: list[set] = [set() for _ in range(part.num_rows)]
        if again:
            items = [set(x) for x in part.column("items").to_pylist()]
        for searcher, owners in tables:
            starts, numbers = searcher.search(hashes)
            within = texts[starts] == texts[starts + searcher.length - 1]
            starts, numbers = starts[within], numbers[within]
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + searcher.length, -1)
            for row, pattern in set(zip(texts[starts].tolist(), numbers.tolist(), strict=True)):
                items[row].update(owners[pattern])
        hit = np.cumsum(cover[:-1]) > 0
        masks = []
        for row in range(part.num_rows):
            own = hit[words.first[row]:words.first[row + 1]]
            if again:
                own |= np.unpackbits(np.frombuffer(part.column("hit_mask")[row].as_py(), np.uint8), count=len(own)).astype(bool)
            masks.append(np.packbits(own).tobytes())
        sums = np.concatenate([[0], np.cumsum(hit)])
        return [pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(sums[words.first]), pa.int64()),
                pa.array(masks, pa.binary()), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

    if again:  # the earlier marks are read, and replaced by those of both passes
        keep = [c for c in (carry or docs.columns) if c not in {"n_words", "n_hit"}]
        before = docs.select(*dict.fromkeys([*keep, text]))
        return map_text(before, compute, FIELDS, text, keep, also=["hit_mask", "items"])
    return map_text(docs, compute, FIELDS, text, carry)


def is_contaminated(share: int = 20) -> F.Column:
    """At least one word in ``share`` belongs to a benchmark passage."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's words in benchmark passages, and whether it counts as contaminated."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_contamination(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
