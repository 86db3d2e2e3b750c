"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters as the sum of four vectors: its own, if training knows it, those of its
first and last three bytes, and the mean over every three neighbouring bytes.  Two gated recurrent layers read windows of
words in both directions, attention pools their states, and a logistic unit scores
the window.  A document scores as its worst window.  Windows overlap, so that a
phrase at a border is seen whole.  The network is trained here, in numpy.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubelake.llm.stage import staged
from tubelake.llm.text import ALPHANUMERIC, LOWER, Block, blocks, find_words, map_text, mix, word_hashes

WINDOW, STEP = 64, 48
INPUT, HIDDEN, ATTENTION = 12, 8, 8
VOCABULARY, CHARACTERS = 20_000, 4096
#: Labelled documents that training reads at most, per class.
TRAINING_ROWS = 1200
#: Windows of a labelled document that training reads at most, the most suspicious ones, and their bytes together.
TRAINING_WINDOWS, TRAINING_BYTES = 6, 1 << 14

SCORE = [T.StructField("score", T.DoubleType())]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Inputs:
    """Word hashes and character keys of some texts, and their windows as rows of word positions (-1: none).

    ``kind`` numbers the distinct words.  The keys of all three neighbouring bytes of
    kind ``i`` are ``inner[first[i]:first[i + 1]]``.
    """

    words: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    kind: np.ndarray
    inner: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    text: np.ndarray


def read_inputs(texts: pa.Array) -> Inputs:
    block = Block.of(texts)
    block.data = LOWER[block.data]
    words = find_words(block, ALPHANUMERIC)
    data = np.concatenate([block.data, np.zeros(3, np.uint8)]).astype(np.uint64)

    def characters(begin: np.ndarray, length: np.ndarray | int = 3) -> np.ndarray:
        key = data[begin] | data[begin + 1] << np.uint64(8) | data[begin + 2] << np.uint64(16)
        key &= (np.uint64(1) << (8 * np.minimum(length, 3)).astype(np.uint64)) - np.uint64(1)
        return (mix(key) % np.uint64(CHARACTERS)).astype(np.int64)

    count = np.diff(words.first)
    many = np.maximum(1, -(-(count - WINDOW) // STEP) + 1)  # an empty text has one empty window
    text = np.repeat(np.arange(len(count)), many)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    begin = words.first[text] + turn * STEP
    windows = begin[:, None] + np.arange(WINDOW)
    windows[windows >= words.first[text + 1][:, None]] = -1
    hashes = word_hashes(block, words)
    _, one, kind = np.unique(hashes, return_index=True, return_inverse=True)
    length = (words.ends - words.starts)[one]
    size = np.maximum(length - 2, 1)
    first = np.append(0, np.cumsum(size))
    inner = characters(np.arange(first[-1]) + np.repeat(words.starts[one] - first[:-1], size), np.repeat(length, size))
    return Inputs(hashes, characters(words.starts), characters(np.maximum(words.ends - 3, words.starts)), kind, inner, first, windows, text)


def means(table: np.ndarray, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The mean of the rows ``table[keys[first[i]:first[i + 1]]]`` for each ``i``; none is empty."""
    if len(first) == 1:
        return np.zeros((0, table.shape[1]), table.dtype)
    return np.add.reduceat(table[keys], first[:-1]) / np.diff(first)[:, None].astype(table.dtype)


class Network:
    """Weights by name; ``vocabulary`` holds the sorted hashes of known words, row 0 of ``word`` all others."""

    def __init__(self, vocabulary: np.ndarray, odds: np.ndarray, random: np.random.Generator):
        def weights(*shape: int, scale: float = 0.3) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.vocabulary = vocabulary
        self.w = {"word": weights(len(vocabulary) + 1, INPUT, scale=0.05), "head": weights(CHARACTERS, INPUT, scale=0.02),
                  "tail": weights(CHARACTERS, INPUT, scale=0.02), "inner": np.zeros((CHARACTERS, INPUT), np.float32), "attend": weights(2 * HIDDEN, ATTENTION), "key": weights(ATTENTION),
                  "out": weights(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        self.w["word"][1:, 0] = odds  # how much more often toxic texts have the word
        for way in "fb":
            self.w |= {f"in_{way}": weights(INPUT, 3 * HIDDEN), f"state_{way}": weights(HIDDEN, 3 * HIDDEN), f"shift_{way}": np.zeros(3 * HIDDEN, np.float32)}

    def known(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)

    def forward(self, gates: dict[str, np.ndarray], there: np.ndarray, keep_states: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows from their gates' inputs (time, window, 3 * HIDDEN); training keeps the states on the way."""
        length, count = there.shape
        states = np.empty((length, count, 2 * HIDDEN), np.float32)
        kept: dict = {"f": [], "b": []}
        for way, offset, times in (("f", 0, range(length)), ("b", HIDDEN, range(length - 1, -1, -1))):
            state = np.zeros((count, HIDDEN), np.float32)
            for time in times:
                inner = state @ self.w[f"state_{way}"]
                both = sigmoid(gates[way][time][:, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
                keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
                new = np.tanh(gates[way][time][:, 2 * HIDDEN:] + reset * inner[:, 2 * HIDDEN:])
                if keep_states:
                    kept[way].append((time, state, keep, reset, inner[:, 2 * HIDDEN:], new))
                state = new + keep * (state - new)
                states[time, :, offset:offset + HIDDEN] = state
        hidden = np.tanh(states @ self.w["attend"])
        weight = np.where(there, hidden @ self.w["key"], -30.0)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        return pooled @ self.w["out"] + self.w["bias"][0], {"kept": kept, "states": states, "hidden": hidden, "weight": weight, "pooled": pooled}

    def backward(self, error: np.ndarray, x: np.ndarray, seen: dict) -> tuple[dict, np.ndarray]:
        """Gradients of the weights and of the inputs ``x``, from the error of each logit."""
        w, g = self.w, {}
        states, hidden, weight = seen["states"], seen["hidden"], seen["weight"]
        g["out"], g["bias"] = seen["pooled"].T @ error, np.array([error.sum()], np.float32)
        pooled = error[:, None] * w["out"]
        inner = (states * pooled).sum(axis=2)
        score = weight * (inner - (weight * inner).sum(axis=0))
        g["key"] = np.tensordot(score, hidden, 2)
        raw = score[:, :, None] * w["key"] * (1 - hidden ** 2)
        g["attend"] = np.tensordot(states, raw, ([0, 1], [0, 1]))
        above = weight[:, :, None] * pooled + raw @ w["attend"].T
        inputs = np.zeros_like(x)
        for way, offset in (("f", 0), ("b", HIDDEN)):
            g[f"in_{way}"], g[f"state_{way}"], g[f"shift_{way}"] = (np.zeros_like(w[f"{name}_{way}"]) for name in ("in", "state", "shift"))
            later = np.zeros((x.shape[1], HIDDEN), np.float32)
            for time, state, keep, reset, part, new in reversed(seen["kept"][way]):
                total = above[time, :, offset:offset + HIDDEN] + later
                d_new = total * (1 - keep) * (1 - new ** 2)
                d_keep = total * (state - new) * keep * (1 - keep)
                d_reset = d_new * part * reset * (1 - reset)
                d_in = np.concatenate([d_keep, d_reset, d_new], axis=1)
                d_state = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                g[f"state_{way}"] += state.T @ d_state
                g[f"in_{way}"] += x[time].T @ d_in
                g[f"shift_{way}"] += d_in.sum(axis=0)
                inputs[time] += d_in @ w[f"in_{way}"].T
                later = total * keep + d_state @ w[f"state_{way}"].T
        return g, inputs

    def score(self, inputs: Inputs, rows: int, batch: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """The highest logit of each text, and the window that has it."""
        known = self.known(inputs.words)
        tables = {way: [self.w[name] @ self.w[f"in_{way}"] for name in ("word", "head", "tail")] for way in "fb"} \
            if not hasattr(self, "tables") else self.tables
        inner = means(self.w["inner"], inputs.inner, inputs.first)
        inner = {way: inner @ self.w[f"in_{way}"] for way in "fb"}
        logits = np.empty(len(inputs.windows), np.float32)
        for begin in range(0, len(logits), batch):
            at = inputs.windows[begin:begin + batch].T
            there = at >= 0
            gates = {}
            low, high = (at[there].min(), at.max() + 1) if there.any() else (0, 0)
            for way in "fb":
                each = np.zeros((high - low + 1, 3 * HIDDEN), np.float32)  # the last row stands for no word
                each[:-1] = tables[way][0][known[low:high]] + tables[way][1][inputs.head[low:high]] + tables[way][2][inputs.tail[low:high]] \
                    + inner[way][inputs.kind[low:high]]
                gates[way] = each[np.where(there, at - low, high - low)] + self.w[f"shift_{way}"]
            logits[begin:begin + batch] = self.forward(gates, there)[0]
        empty = inputs.windows[:, 0] < 0
        if empty.any():  # alone, so that rounding does not depend on the windows beside it
            gates = {way: np.broadcast_to(self.w[f"shift_{way}"], (WINDOW, 1, 3 * HIDDEN)) for way in "fb"}
            logits[empty] = self.forward(gates, np.zeros((WINDOW, 1), bool))[0]
        order = np.lexsort((-logits, inputs.text))
        best = order[np.searchsorted(inputs.text[order], np.arange(rows))]
        return logits[best], best


def typical_words(words: np.ndarray, documents: np.ndarray, in_toxic: np.ndarray, toxic: float, clean: float) -> tuple[np.ndarray, np.ndarray]:
    """The most common words, sorted, with the logarithm of how much more often toxic documents have them.

    ``documents`` and ``in_toxic`` count the documents and toxic documents with each word.
    """
    common = np.lexsort((words, -documents))[:VOCABULARY]
    common = common[documents[common] >= 4]
    common = common[np.argsort(words[common])]
    if not len(common):
        return np.zeros(1, np.uint64), np.zeros(1)
    has, lacks = in_toxic[common], documents[common] - in_toxic[common]
    return words[common], np.log((has + 0.5) / (toxic + 1)) - np.log((lacks + 0.5) / (clean + 1))


def words_by_text(inputs: Inputs, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct word of each text once, and the number of its text."""
    owner = np.empty(len(inputs.words), np.int64)
    inside = inputs.windows >= 0
    owner[inputs.windows[inside]] = np.broadcast_to(inputs.text[:, None], inside.shape)[inside]
    pairs = np.unique(inputs.kind * count + owner)
    hashes = np.empty(len(inputs.first) - 1, np.uint64)
    hashes[inputs.kind] = inputs.words
    return hashes[pairs // max(count, 1)], pairs % max(count, 1)


def suspicion(inputs: Inputs, words: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """For each window the summed odds of its words that are typical of toxic texts."""
    at = np.minimum(np.searchsorted(words, inputs.words), len(words) - 1)
    weight = np.append(np.where(words[at] == inputs.words, np.maximum(odds[at], 0), 0), 0)
    return weight[inputs.windows].sum(axis=1)


def train(texts: list[str], toxic: np.ndarray, typical: tuple[np.ndarray, np.ndarray] | None = None, rounds: int = 4, steps: int = 80,
          batch: int = 128, rate: float = 0.01, seed: int = 3) -> Network:
    """Fit a network in some rounds, in which each text is represented by its worst window so far.

    The first round takes the most suspicious window, by the ``typical`` words and their
    odds; by default these are counted in ``texts``.
    """
    random = np.random.default_rng(seed)
    inputs = read_inputs(pa.array(texts, pa.string()))
    if typical is None:
        found, owner = words_by_text(inputs, len(texts))
        distinct, where = np.unique(found, return_inverse=True)
        typical = typical_words(distinct, np.bincount(where, minlength=len(distinct)), np.bincount(where, toxic[owner], len(distinct)),
                                toxic.sum(), (1 - toxic).sum())
    words, odds = typical
    network = Network(words, np.clip(odds, -4, 4) / 4, random)
    known = network.known(inputs.words)
    moments = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in network.w.items()}
    order = np.lexsort((-suspicion(inputs, words, odds), inputs.text))
    best = order[np.searchsorted(inputs.text[order], np.arange(len(texts)))]
    step = 0
    for number in range(rounds):
        if number:
            _, best = network.score(inputs, len(texts), batch=256)
        for _ in range(steps if len(texts) else 0):
            rows = random.integers(len(texts), size=batch)
            at = inputs.windows[best[rows]].T
            there = at >= 0
            index = {"word": known, "head": inputs.head, "tail": inputs.tail}
            x = sum(network.w[name][np.append(values, 0)[at]] for name, values in index.items()) * there[:, :, None]
            used = at[there]
            kind = inputs.kind[used]
            size = inputs.first[kind + 1] - inputs.first[kind]
            first = np.append(0, np.cumsum(size))
            inner = inputs.inner[np.arange(first[-1]) + np.repeat(inputs.first[kind] - first[:-1], size)]
            x[there] += means(network.w["inner"], inner, first)
            gates = {way: x @ network.w[f"in_{way}"] + network.w[f"shift_{way}"] for way in "fb"}
            logits, seen = network.forward(gates, there, keep_states=True)
            gradients, below = network.backward(((sigmoid(logits) - toxic[rows]) / len(rows)).astype(np.float32), x, seen)
            for name, values in index.items():
                gradients[name] = np.zeros_like(network.w[name])
                np.add.at(gradients[name], values[used], below[there])
            gradients["inner"] = np.zeros_like(network.w["inner"])
            np.add.at(gradients["inner"], inner, np.repeat(below[there] / size[:, None].astype(np.float32), size, axis=0))
            step += 1
            for name, gradient in gradients.items():
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient ** 2 - second)
                network.w[name] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return network


def excerpts(texts: pa.Array, words: np.ndarray, odds: np.ndarray) -> list[bytes]:
    """The most suspicious windows of each text in order, a limited number of words and bytes."""
    inputs, block = read_inputs(texts), Block.of(texts)
    found = find_words(Block(LOWER[block.data], block.offsets), ALPHANUMERIC)
    order = np.lexsort((-suspicion(inputs, words, odds), inputs.text))
    ends = np.searchsorted(inputs.text[order], np.arange(len(texts) + 1))
    made = []
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        used = inputs.windows[np.sort(order[begin:min(end, begin + TRAINING_WINDOWS)])]
        used = np.unique(used[used >= 0])
        size = found.ends[used] - found.starts[used] + 1
        used = used[np.cumsum(size) <= TRAINING_BYTES]
        made.append(b" ".join(block.data[found.starts[x]:found.ends[x]].tobytes() for x in used))
    return made


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Train on at most ``rows`` labelled documents of each class, picked by a hash of their ids.

    ``labels`` (``doc_id``, ``toxic``) should leave out what accuracy is measured on.  Typical
    words are counted on the executors over whole texts.  One task trains on the most
    suspicious windows of each text, so what it holds does not grow with the texts, and
    only the network comes to the driver.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic is not null").dropDuplicates(["doc_id"])
    picked = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for kind in (0, 1)]
    found = staged(spark, docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1]).select("doc_id", "toxic")), "doc_id")
                   .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "toxicity")

    def spread(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                words, owner = words_by_text(read_inputs(part.column("text")), part.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), part.column("toxic").take(pa.array(owner))], names=["word", "toxic"])

    kind = found.schema["toxic"].dataType.simpleString()
    counts = found.select("text", "toxic").mapInArrow(spread, f"word long, toxic {kind}").groupBy("word") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).orderBy(F.desc("n"), "word").limit(VOCABULARY).toArrow()
    many = {r.toxic: r["count"] for r in found.groupBy("toxic").count().collect()}
    typical = typical_words(counts["word"].to_numpy().view(np.uint64), counts["n"].to_numpy(),
                            counts["toxic"].to_numpy().astype(np.int64), many.get(1, 0), many.get(0, 0))
    if not many:
        return train([], np.zeros(0), typical)
    cut = map_text(found, lambda part: [pa.array(excerpts(part.column("text"), *typical), pa.binary())],
                   [T.StructField("excerpt", T.BinaryType())], carry=["doc_id", "toxic"])

    def fit(batches):
        rows = pa.Table.from_batches(batches).sort_by("doc_id")
        network = train([x.decode("utf-8", "ignore") for x in rows.column("excerpt").to_pylist()], rows.column("toxic").to_numpy().astype(np.float64), typical)
        yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(network)]})

    return pickle.loads(cut.repartition(1).mapInArrow(fit, "network binary").first().network)


def score_toxicity(spark: SparkSession, docs: DataFrame, network: Network, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 for each whole text; null and empty texts get that of an empty window."""
    network.tables = {way: [network.w[name] @ network.w[f"in_{way}"] for name in ("word", "head", "tail")] for way in "fb"}
    shared = spark.sparkContext.broadcast(network)

    def compute(part: pa.RecordBatch) -> list:
        logits, _ = shared.value.score(read_inputs(part.column(text)), part.num_rows)
        return [pa.array(sigmoid(logits.astype(np.float64)))]

    return map_text(docs, compute, SCORE, text, carry)


def held_out() -> F.Column:
    """A fixed quarter of the documents, by id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def is_toxic() -> F.Column:
    """Whether a ``score`` makes a document toxic."""
    return F.col("score") >= 0.3


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of each document, by a network fitted to the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    return score_toxicity(spark, docs, network, carry=["doc_id"]) \
        .select("doc_id", held_out().alias("held_out"), "score", is_toxic().cast("int").alias("predicted"))
