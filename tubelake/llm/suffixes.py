"""Remove byte strings that earlier documents hold already, found by deep-shallow suffix sorting.

Suffixes are sorted by multikey quicksort, eight bytes at a time, down to a
shallow depth.  Groups that still agree there are ordered by blind tries: each
suffix is compared with the first of its group and hung in where the two differ,
by the place and the byte alone.  Those that hang in at the same edge form the next
groups.  Only the first ``size`` bytes count, so suffixes that agree on them end up
as one class, and its first document keeps the bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tubelake.llm.repeats import Holder, Units, find_repeats
from tubelake.llm.text import Block

SHALLOW = 16

FIELDS = [T.StructField("text", T.StringType()), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
          T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())]


def _eights(data: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as one number, zeros beyond the end."""
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        words[:-width] = (words[:-width] << np.uint64(8 * width)) | words[width:]
    return words


def sort_suffixes(data: np.ndarray, suffixes: np.ndarray, depth: int, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """The order of suffixes by their first ``depth`` bytes, and whether each differs from the one before."""
    eights = _eights(data)
    last = len(eights) - 1

    def key(rows: np.ndarray, at: int) -> np.ndarray:
        found = eights[np.minimum(suffixes[rows] + at, last)]
        return found if depth - at >= 8 else found >> np.uint64(8 * (8 - depth + at))

    order = np.arange(len(suffixes))
    new = np.zeros(len(order), bool)
    new[:1] = True
    active = order.copy()  # places in ``order`` whose group is not resolved yet

    def regroup(active: np.ndarray, keys: np.ndarray) -> None:
        group = np.cumsum(new)[active]
        by = np.lexsort((keys, group)) if group[-1] != group[0] else np.argsort(keys, kind="stable")
        order[active] = order[active][by]
        keys, group = keys[by], group[by]
        new[active[1:]] |= (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])

    def unresolved(active: np.ndarray) -> np.ndarray:
        alone = new[active] & np.append(new[1:], True)[active]
        return active[~alone]

    for at in range(0, min(shallow, depth), 8):
        if len(active):
            regroup(active, key(order[active], at))
            active = unresolved(active)

    while len(active):
        heads = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))[active]
        rows, head = order[active], order[heads]
        branch = np.full(len(active), depth * 256 * 2, np.int64)  # as the head itself
        open_ = np.arange(len(active))
        for at in range(shallow, depth, 8):
            mine, its = key(rows[open_], at), key(head[open_], at)
            if depth - at < 8:
                mine, its = mine << np.uint64(8 * (8 - depth + at)), its << np.uint64(8 * (8 - depth + at))
            differ = mine != its
            split, mine, its = open_[differ], mine[differ], its[differ]
            apart = mine ^ its
            byte = sum((apart < np.uint64(1 << bit)).astype(np.int64) for bit in range(56, 0, -8))
            value = ((mine >> (np.uint64(56) - byte.astype(np.uint64) * np.uint64(8))) & np.uint64(255)).astype(np.int64)
            place = at + byte
            branch[split] = np.where(mine < its, place * 256 + value, depth * 256 * 2 + (depth - place) * 256 + value)
            open_ = open_[~differ]
        same = branch == depth * 256 * 2
        regroup(active, branch)
        # suffixes equal to their head are one class for good; the others go on
        settled = np.zeros(len(order), bool)
        settled[rows[same]] = True
        active = unresolved(active)
        active = active[~settled[order[active]]]
    return order, new


def first_by_suffix(values: np.ndarray, lengths: np.ndarray, docs: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``size`` bytes in the segments, the first document and place that hold it."""
    windows = lengths - size + 1
    bounds = np.cumsum(windows) - windows
    offset = np.arange(windows.sum()) - np.repeat(bounds, windows)
    order, new = sort_suffixes(values, np.repeat(np.cumsum(lengths) - lengths, windows) + offset, size)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(order)))
    doc, start = np.repeat(docs, windows)[order], (np.repeat(starts, windows) + offset)[order]
    first = np.repeat(np.minimum.reduceat(doc, begin), count)
    place = np.repeat(np.minimum.reduceat(np.where(doc == first, start, np.iinfo(np.int64).max), begin), count)
    out = np.empty((2, len(order)), np.int64)
    out[:, order] = first, place
    return out[0], out[1]


def _bytes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block.data, block.offsets


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, size: int = 50, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the bytes that a string of ``size`` bytes in a document with a smaller id covers.

    All texts are judged as they came.  New columns: ``n_bytes`` and ``n_removed``,
    ``n_spans`` (removed runs) and ``kept_sha256`` of the bytes that stay.  If a cut
    runs through a character, the new text leaves out what remains of it.  Null texts
    stay null and count as empty.  A document without an id is left as it is and
    takes nothing from others; rows with the same id take nothing from each other.
    """
    def finish(held: Holder, gone: np.ndarray) -> list:
        texts, removed, spans, digests = [], [], [], []
        valid = held.rows.field(text).is_valid().to_pylist()
        for row, there in enumerate(valid):
            own = slice(held.first[row], held.first[row + 1])
            cut = gone[own]
            kept = held.values[own][~cut].tobytes()
            texts.append(kept.decode("utf-8", "ignore") if there else None)
            removed.append(int(cut.sum()))
            spans.append(int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
        return [pa.array(texts, pa.string()), pa.array(np.diff(held.first), pa.int64()), pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()), pa.array(digests, pa.string())]

    fields = [T.StructField(text, T.StringType()), *FIELDS[1:]]
    return find_repeats(spark, docs, Units(_bytes, size, size // 2, np.uint8), first_by_suffix, finish, fields,
                        same_doc=False, doc=doc, text=text)


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when strings of 50 bytes stay in their first document only."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(spark, docs).drop("text")
