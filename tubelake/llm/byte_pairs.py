"""Encode and decode texts with a byte-pair vocabulary compiled into an automaton.

The automaton reads tokens and accepts exactly the sequences that merging in order
would give.  At first its arcs are single bytes, and each may follow each.  Then every
merge of ``a`` and ``b`` into ``c`` adds one gadget, in the order of the vocabulary:

* ``c`` gets an arc wherever ``a`` has one, and leads to a copy of the state after ``b``;
* the state after ``a`` loses its arc for ``b``, since the two would have been merged;
* if ``a`` and ``b`` are the same, it loses its arc for ``c`` too: three in a row merge
  from the left.

Copies are kept as a link to their source and the number of the merge that made them,
so the automaton takes as much room as the vocabulary.  Arcs that texts use are entered
into a plain table.  Only one path spells a given word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubelake.llm.text import map_text
from tubelake.llm.tokens import load_tokenizer

#: How byte-level vocabularies of this kind split a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Beyond these, the characters that count as letters differ between versions of Unicode.
NEWER = re.compile("[^\x00-Ԁ]")
#: A word ends at such a place whatever surrounds it.
WORD_END = re.compile("[a-z](?= [a-z])")
CHUNK = 1 << 20
END = -1
KNOWN_ARCS, KNOWN_WORDS = 1_000_000, 500_000


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary: printable ones for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + number): x for number, x in enumerate(rest)}


class MergeAutomaton:
    """States and arcs are token ids: the state after a token is named by it."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        symbols = byte_symbols()
        self.labels = {token: bytes(symbols[x] for x in text) for text, token in vocabulary.items()}
        self.made: dict[int, int] = {token: -1 for token, label in self.labels.items() if len(label) == 1}
        self.like: dict[int, tuple[int, int]] = {}  # arcs as those of the first, state as that of the second
        self.lost: dict[tuple[int, int], int] = {}
        for number, (left, right) in enumerate(merges):
            self._add(number, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.table: dict[int, bool] = {}
        self.longest = max(map(len, self.labels.values()))
        self.spelling: dict = {}  # arcs by their bytes, one dictionary for each prefix
        for token in self.made:
            node = self.spelling
            for byte in self.labels[token]:
                node = node.setdefault(byte, {})
            node[END] = token

    def _add(self, number: int, left: int, right: int, merged: int) -> None:
        if left not in self.made or right not in self.made or not self._follows(left, right, number):
            return  # earlier merges never leave these two side by side
        if merged in self.made:
            raise ValueError("two merges make the same token")
        self.made[merged], self.like[merged] = number, (left, right)
        self.lost[left, right] = number
        if left == right:
            self.lost[left, merged] = number

    def _follows(self, state: int, arc: int, time: int) -> bool:
        """Whether the state had the arc before merge number ``time``."""
        while True:
            if self.lost.get((state, arc), time) < time:
                return False
            newer = max(self.made[state], self.made[arc])
            if newer < 0:
                return True
            if self.made[arc] == newer:
                arc_from = self.like[arc][0]
                if arc == state:
                    state = self.like[state][1]
                arc = arc_from
            else:
                state = self.like[state][1]
            time = newer

    def _open(self, state: int, arc: int) -> bool:
        key = state << 32 | arc
        found = self.table.get(key)
        if found is None:
            if len(self.table) >= KNOWN_ARCS:
                self.table.clear()
            found = self.table[key] = self._follows(state, arc, len(self.labels))
        return found

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one word: longer arcs are tried first, and no place is left twice."""
        path: list[int] = []
        choices: list[list[int]] = []
        at, dead = 0, set()
        while at < len(word):
            node, arcs = self.spelling, []
            for byte in word[at:at + self.longest]:
                node = node.get(byte)
                if node is None:
                    break
                if END in node:
                    arcs.append(node[END])
            choices.append(arcs)
            while True:
                arcs = choices[-1]
                if not arcs:  # nothing leads on from here
                    choices.pop()
                    dead.add(at)
                    at -= len(self.labels[path.pop()])
                    continue
                arc = arcs.pop()
                end = at + len(self.labels[arc])
                if end not in dead and (not path or self._open(path[-1], arc)):
                    path.append(arc)
                    at = end
                    break
        return path


class Codec:
    """Whole texts to token ids and back, the same as the tokenizer library gives."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        split, special = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if parts["model"]["type"] != "BPE" or parts["normalizer"] or any(split.get(k) != v for k, v in plain.items()) \
                or any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in special):
            raise ValueError("only byte-level BPE vocabularies without normalisation are supported")
        special_ids = {x["id"] for x in special}
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in parts["model"]["merges"]]
        self.automaton = MergeAutomaton({k: v for k, v in parts["model"]["vocab"].items() if v not in special_ids}, merges)
        self.special = {x["content"]: np.uint32(x["id"]).tobytes() for x in special}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if special else None
        self.labels = self.automaton.labels | {x["id"]: x["content"].encode() for x in special}
        self.library = load_tokenizer(definition).pre_tokenizer
        self.settled: dict[str, bool] = {}
        self.words: dict[str, bytes] = {}

    def _agrees(self, character: str) -> bool:
        """Whether ``WORDS`` takes a character for the same kind as the library does."""
        if character not in self.settled:
            probe = f"a{character}1{character}!{character}{character}b"
            self.settled[character] = WORDS.findall(probe) == self._split(probe)
        return self.settled[character]

    def _split(self, text: str) -> list[str]:
        return [text[begin:end] for _, (begin, end) in self.library.pre_tokenize_str(text)]

    def _parts(self, text: str) -> Iterator[list[str]]:
        """Words of a text, a limited number at a time."""
        begin = 0
        while begin < len(text):
            cut = WORD_END.search(text, begin + CHUNK) if len(text) - begin > CHUNK else None
            part = text[begin:cut.end() if cut else len(text)]
            begin += len(part)
            yield WORDS.findall(part) if all(map(self._agrees, set(NEWER.findall(part)))) else self._split(part)

    def _ids(self, word: str) -> bytes:
        return np.array(self.automaton.encode(word.encode()), np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids, four bytes each; special strings become their own token."""
        found = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                found.append(self.special[part])
                continue
            for words in self._parts(part):
                new = set(words).difference(self.words)
                if len(self.words) + len(new) > KNOWN_WORDS:
                    self.words.clear()
                    new = set(words)
                self.words.update((word, self._ids(word)) for word in new)
                found.append(b"".join(map(self.words.__getitem__, words)))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """What the arcs of a path spell; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    """Compiled once in each worker process."""
    return Codec(definition)


def _definition(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer_file: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``ids``, the token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  ``carry`` names the columns to keep, all by
    default; old columns named like new ones are replaced.  The vocabulary file (a few
    MB) is read where the session starts and sent to the tasks.
    """
    definition = _definition(spark, tokenizer_file)

    def compute(part: pa.RecordBatch) -> list:
        own = codec(definition.value)
        ids = [own.encode(x) if x else b"" for x in part.column(text).to_pylist()]
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]

    return map_text(docs, compute, [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())], text, carry)


def decode_ids(spark: SparkSession, encoded: DataFrame, tokenizer_file: str, ids: str = "ids", carry: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its token ids stand for; empty for null."""
    definition = _definition(spark, tokenizer_file)

    def compute(part: pa.RecordBatch) -> list:
        own = codec(definition.value)
        return [pa.array([own.decode(x or b"") for x in part.column(ids).to_pylist()], pa.string())]

    return map_text(encoded, compute, [T.StructField("decoded", T.StringType())], ids, carry)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of each document, with digests of its token ids and of the text decoded from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(spark, docs, path, carry=["doc_id"])
    return decode_ids(spark, encoded, path) \
        .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
