"""Remove passages of words that occur earlier, found by streaming text through suffix automata.

A suffix automaton reads a text word by word and knows after each word how long
the passage is that ends there and occurs in its reference, and where that first
happened.  Automata of whole reference corpora would have to reach every document;
here each covers the repeated passages of one shard, and meets just the passages
that can match it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tubelake.llm.repeats import Holder, Units, find_repeats
from tubelake.llm.text import NOT_SPACE, Block, find_words, window_hashes, word_hashes


class SuffixAutomaton:
    """All passages of the texts added so far, each with the end of its first occurrence."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.end = [-1]

    def _state(self, following: dict[int, int], link: int, length: int, end: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.end.append(end)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, for the passages of ``state`` alone."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, self.end[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], begin: int) -> None:
        """Add a text whose first word has the place ``begin``."""
        last, following, link = 0, self.next, self.link
        for place, word in enumerate(words, begin):
            if word in following[last]:
                last = self._split(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1, place)
            state = last
            while state >= 0 and word not in following[state]:
                following[state][word] = new
                state = link[state]
            if state >= 0:
                link[new] = self._split(state, word)
            last = new

    def first_ends(self, words: list[int], size: int) -> list[int]:
        """For each window of ``size`` words, where its first occurrence ends, or -1."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        ends = []
        for number, word in enumerate(words, 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            while state and length[link[state]] >= size:
                state = link[state]
                matched = length[state]
            if number >= size:
                ends.append(self.end[state] if matched >= size else -1)
        return ends


def _repeats_itself(values: np.ndarray, begin: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
    """Whether a segment holds the same window twice."""
    segment = np.repeat(np.arange(len(begin)), windows)
    at = np.arange(len(segment)) + np.repeat(begin - np.cumsum(windows) + windows, windows)
    hashes = window_hashes(values, size)[at]
    order = np.lexsort((hashes, segment))
    same = (hashes[order][1:] == hashes[order][:-1]) & (segment[order][1:] == segment[order][:-1])
    return np.isin(np.arange(len(begin)), segment[order][1:][same])


def first_by_automaton(values: np.ndarray, lengths: np.ndarray, docs: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``size`` words in the segments, the first document and place that hold it."""
    automaton = SuffixAutomaton()
    begin = np.cumsum(lengths) - lengths
    windows = lengths - size + 1
    found = np.empty(windows.sum(), np.int64)
    at = np.cumsum(windows) - windows
    _, symbols = np.unique(values, return_inverse=True)
    periodic = _repeats_itself(values, begin, windows, size)
    for segment in np.lexsort((starts, docs)).tolist():
        first, count = int(begin[segment]), int(lengths[segment])
        words = symbols[first:first + count].tolist()
        ends = np.array(automaton.first_ends(words, size))
        unseen = ends < 0
        if unseen.any():  # these windows occur here first
            automaton.add(words, first)
            if periodic[segment]:
                ends = np.array(automaton.first_ends(words, size))
            else:
                ends[unseen] = first + size - 1 + np.flatnonzero(unseen)
        found[at[segment]:at[segment] + len(ends)] = ends
    place = found - size + 1
    segment = np.searchsorted(begin, place, side="right") - 1
    return docs[segment], starts[segment] + place - begin[segment]


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(block, NOT_SPACE)
    return word_hashes(block, words), words.first


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, size: int = 20, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words that a passage of ``size`` words seen earlier covers.

    Earlier means in a document with a smaller id, or before in the same one.  All
    texts are judged as they came.  The new text has the words that stay, joined by
    one blank.  New columns: ``n_words``, ``n_removed`` and ``kept_sha256`` of the new
    text.  Null texts stay null and have no words.  A document without an id is left
    as it is and takes nothing from others.
    """
    def finish(held: Holder, gone: np.ndarray) -> list:
        words = find_words(held.block, NOT_SPACE)
        data = held.block.data.tobytes()
        valid = held.rows.field(text).is_valid().to_pylist()
        texts, digests = [], []
        for row, there in enumerate(valid):
            own = slice(words.first[row], words.first[row + 1])
            if gone[own].any():
                kept = ~gone[own]
                new = b" ".join([data[a:b] for a, b in zip(words.starts[own][kept].tolist(), words.ends[own][kept].tolist(), strict=True)])
            else:
                new = b" ".join(data[held.block.offsets[row]:held.block.offsets[row + 1]].split())
            texts.append(new.decode() if there else None)
            digests.append(hashlib.sha256(new).hexdigest())
        sums = np.concatenate([[0], np.cumsum(gone)])
        return [pa.array(texts, pa.string()), pa.array(np.diff(words.first), pa.int64()),
                pa.array(np.diff(sums[words.first]), pa.int64()), pa.array(digests, pa.string())]

    fields = [T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()),
              T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]
    return find_repeats(spark, docs, Units(_words, size, size // 2, np.uint64), first_by_automaton, finish, fields,
                        same_doc=True, doc=doc, text=text)


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when passages of 20 words stay where they occur first."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(spark, docs).drop("text")
