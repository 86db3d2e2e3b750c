"""Find windows of text that also occur earlier, without comparing all texts with all others.

A window is ``size`` neighbouring units (bytes or words) of one document.  The
smallest hash among its short runs of ``gram`` units is its anchor.  Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so a text is cut
into few segments of one anchor each.

1. Documents are packed into blocks, one stored row each, in buckets by their number:
   later steps bring what they found to the texts, which stay where they are.
2. Each block sends its distinct anchors to shards by hash, which tell it the
   anchors that other blocks have too.  All other windows are unique.
3. Each block sends its distinct segments with such anchors to shards by anchor.
   There, the caller's ``first_windows`` finds the first place of every window.
4. Each block receives those places and marks what it holds of later occurrences.

However many documents share a passage, a block sends it once.  A shard gets one
copy for each block at most, and the number of shards follows the amount of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubelake.llm.stage import staged
from tubelake.llm.text import Block, blocks, run_hashes, sliding_min, window_hashes

BLOCK_BYTES = 1 << 20
SHARD_BYTES = 1 << 24
#: Shards of segments for each shard of anchors: a segment takes more memory than its anchor.
FINER = 4
SHARED = "block long, hashes binary"
SEGMENTS = "shard int, block long, number binary, content binary, length binary, doc binary, start binary, units binary"
PLACES = "block long, number binary, begin binary, end binary, doc binary, start binary"


@dataclass(frozen=True)
class Units:
    """How to cut texts: ``read`` gives the units of a block and where each text's units begin."""

    read: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    size: int
    gram: int
    kind: type


@dataclass
class Segments:
    """Runs of windows with one anchor: first window, end of the windows, text, and content hash."""

    anchor: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def take(self, rows: np.ndarray) -> Segments:
        return Segments(self.anchor[rows], self.begin[rows], self.end[rows], self.text[rows])


def cut(values: np.ndarray, first: np.ndarray, units: Units) -> Segments:
    anchors = sliding_min(window_hashes(values, units.gram), units.size - units.gram + 1)
    if len(values) < units.size:
        none = np.zeros(0, np.int64)
        return Segments(np.zeros(0, np.uint64), none, none, none)
    windows = np.maximum(np.diff(first) - units.size + 1, 0)  # in each text
    change = np.ones(len(anchors), bool)
    change[1:] = anchors[1:] != anchors[:-1]
    change[first[:-1][windows > 0]] = True
    stop = (first[:-1] + windows)[windows > 0]  # just after a text's last window
    change[stop[stop < len(change)]] = True
    begin = np.flatnonzero(change)
    end = np.append(begin[1:], len(anchors))
    text = np.searchsorted(first, begin, side="right") - 1
    inside = begin < first[text] + windows[text]
    return Segments(anchors[begin[inside]], begin[inside], end[inside], text[inside])


def _numbers(column, kind=np.int64) -> np.ndarray:
    return np.frombuffer(column.as_py(), kind)


def _by_shard(anchors: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    shard = (anchors % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for number in range(shards):
        if ends[number] < ends[number + 1]:
            yield number, order[ends[number]:ends[number + 1]]


class Holder:
    """The documents of one block, with units and segments."""

    def __init__(self, rows: pa.StructArray, doc: str, text: str, units: Units, same_doc: bool = False):
        self.rows = rows
        self.block = Block.of(rows.field(text))
        self.values, self.first = units.read(self.block)
        ids = rows.field(doc)
        known = np.asarray(ids.is_valid())
        self.docs = np.asarray(ids.fill_null(0)).astype(np.int64)
        segments = cut(self.values, self.first, units)
        self.segments = segments.take(known[segments.text])  # without an id, a text is neither earlier nor later
        self.units = units
        self.often = np.zeros(0, np.uint64)
        if same_doc:  # short periods repeat within one segment
            grams = window_hashes(self.values, units.gram)
            width = units.size - units.gram + 1
            least = np.concatenate([np.zeros(width - 1, np.uint64), sliding_min(grams, width), np.zeros(width - 1, np.uint64)])
            found, count = np.unique(grams[~sliding_min(~least, width)[:len(grams)] == grams], return_counts=True)
            self.often = found[count > 1]

    def candidates(self, shared: np.ndarray) -> tuple[Segments, np.ndarray, np.ndarray, np.ndarray]:
        """Segments whose anchor occurs again, the number of each one's content, the first of each content and its hash."""
        found, where, count = np.unique(self.segments.anchor, return_inverse=True, return_counts=True)
        again = (count > 1) | np.isin(found, shared) | np.isin(found, self.often)
        own = self.segments.take(np.flatnonzero(again[where]))
        own = own.take(np.lexsort((own.begin - self.first[own.text], self.docs[own.text])))
        content = run_hashes(self.values, own.begin, own.end + self.units.size - 1)
        distinct, first, number = np.unique(content, return_index=True, return_inverse=True)
        return own, number, first, distinct


def find_repeats(spark: SparkSession, docs: DataFrame, units: Units,
                 first_windows: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]],
                 finish: Callable[[Holder, np.ndarray], list], fields: list[T.StructField], same_doc: bool,
                 doc: str = "doc_id", text: str = "text",
                 block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with the columns that ``finish`` makes from each block and a mask of its repeated units.

    ``first_windows(values, lengths, docs, starts, size)`` gets segments and
    returns document and start of the first occurrence of each of their windows.
    A unit is repeated if a window over it occurs in a document with a smaller id
    or, with ``same_doc``, at an earlier place of the same document.
    """
    names = [c for c in docs.columns if c not in {f.name for f in fields} or c == text]
    plain = docs.select(*names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in blocks(batch, text, block_bytes):
                rows = pa.StructArray.from_arrays(part.columns, names=names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([part.num_rows], pa.int64()),
                     pa.array([sum(x.nbytes for x in part.columns)], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), rows)],
                    names=["block", "n_rows", "n_bytes", "rows"])
                number += 1

    packed = staged(spark, plain.mapInArrow(pack, T.StructType([
        T.StructField("block", T.LongType()), T.StructField("n_rows", T.LongType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("rows", T.ArrayType(plain.schema))])), "repeats", by="block").drop("n_rows")
    shards = -(-(packed.agg(F.sum("n_bytes")).first()[0] or 1) // shard_bytes)
    packed = packed.drop("n_bytes")

    def hold(batch: pa.RecordBatch, row: int) -> Holder:
        return Holder(batch.column("rows")[row].values, doc, text, units, same_doc)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = np.sort(hold(batch, row).segments.anchor)
                own = own[np.flatnonzero(np.append(True, own[1:] != own[:-1]))] if len(own) else own
                made = [(number, own[at].tobytes()) for number, at in _by_shard(own, shards)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in made], pa.int32()), pa.array([batch.column("block")[row].as_py()] * len(made), pa.int64()),
                     pa.array([x[1] for x in made], pa.binary())], names=["shard", "block", "hashes"])

    def compare(table: pa.Table) -> pa.Table:
        own = [_numbers(x, np.uint64) for x in table.column("hashes")]
        found = np.concatenate(own)
        order = np.argsort(found)
        same = found[order[1:]] == found[order[:-1]]
        shared = np.zeros(len(found), bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        made = [x[kept].tobytes() for x, kept in zip(own, np.split(shared, np.cumsum([len(x) for x in own])[:-1]), strict=True)]
        return pa.table({"block": table.column("block"), "hashes": pa.array(made, pa.binary())})

    shared = packed.mapInArrow(anchors, "shard int, block long, hashes binary") \
        .groupBy("shard").applyInArrow(compare, SHARED)
    shared = staged(spark, shared.filter(F.length("hashes") > 0), "repeats") \
        .groupBy("block").agg(F.collect_list("hashes").alias("shared"))

    def known(batch: pa.RecordBatch, row: int) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("shared")[row].as_py() or []), np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held = hold(batch, row)
                own, _, first, content = held.candidates(known(batch, row))
                own = own.take(first)
                length = own.end - own.begin + units.size - 1
                made = []
                for shard, at in _by_shard(own.anchor, FINER * shards):
                    spread = np.repeat(own.begin[at] - np.cumsum(length[at]) + length[at], length[at]) + np.arange(length[at].sum())
                    made.append((shard, batch.column("block")[row].as_py(), at.tobytes(), content[at].tobytes(), length[at].tobytes(),
                                 held.docs[own.text[at]].tobytes(), (own.begin - held.first[own.text])[at].tobytes(),
                                 pa.compress(held.values[spread].tobytes(), "zstd", asbytes=True)))
                kinds = [pa.int32(), pa.int64()] + [pa.binary()] * 6
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in made], kind) for i, kind in enumerate(kinds)],
                                                 names=["shard", "block", "number", "content", "length", "doc", "start", "units"])

    def place(table: pa.Table) -> pa.Table:
        length, document, start = (np.concatenate([_numbers(x) for x in table.column(c)]) for c in ("length", "doc", "start"))
        width = np.dtype(units.kind).itemsize
        values = np.concatenate([
            np.frombuffer(pa.decompress(x.as_py(), int(_numbers(own).sum()) * width, "zstd", asbytes=True), units.kind)
            for x, own in zip(table.column("units"), table.column("length"), strict=True)])
        counts = [len(x.as_py()) // 8 for x in table.column("number")]
        # equal segments are looked at once, at their first place
        ends = np.cumsum(length)
        content = np.concatenate([_numbers(x, np.uint64) for x in table.column("content")])
        order = np.lexsort((start, document, content))
        new = np.ones(len(order), bool)
        new[1:] = content[order][1:] != content[order][:-1]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        once = order[new]
        size = length[once]
        spread = np.repeat(ends[once] - np.cumsum(size), size) + np.arange(size.sum())
        first_doc, first_start = first_windows(values[spread], size, document[once], start[once], units.size)
        # neighbouring windows with neighbouring first places make one range
        windows = size - units.size + 1
        bounds = np.concatenate([[0], np.cumsum(windows)])
        offset = np.arange(bounds[-1]) - np.repeat(bounds[:-1], windows)
        cut_ = np.ones(bounds[-1], bool)
        cut_[1:] = (first_doc[1:] != first_doc[:-1]) | (np.diff(first_start) != 1)
        cut_[bounds[:-1]] = True
        begin = np.flatnonzero(cut_)
        segment = np.searchsorted(bounds, begin, side="right") - 1
        end = np.minimum(np.append(begin[1:], bounds[-1]), bounds[segment + 1]) - bounds[segment]
        ranges = np.searchsorted(segment, np.arange(len(once) + 1))
        made, row = [], 0
        for number, count in zip(table.column("number"), counts, strict=True):
            own = which[row:row + count]
            many = ranges[own + 1] - ranges[own]
            at = np.repeat(ranges[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            mine = np.repeat(np.arange(count), many)
            doc_, start_ = first_doc[begin[at]], first_start[begin[at]]
            earlier = (doc_ < document[row:row + count][mine]) | (
                (doc_ == document[row:row + count][mine]) & (start_ < start[row:row + count][mine] + offset[begin[at]]))
            at, mine = at[earlier], mine[earlier]
            made.append([_numbers(number)[mine].tobytes(), offset[begin[at]].tobytes(), end[at].tobytes(),
                         first_doc[begin[at]].tobytes(), first_start[begin[at]].tobytes()])
            row += count
        return pa.table([table.column("block"), *(pa.array([x[i] for x in made], pa.binary()) for i in range(5))],
                        names=["block", "number", "begin", "end", "doc", "start"])

    places = packed.join(shared, "block", "left").mapInArrow(send, SEGMENTS).groupBy("shard").applyInArrow(place, PLACES)
    places = staged(spark, places.filter(F.length("number") > 0), "repeats") \
        .groupBy("block").agg(F.collect_list(F.struct("number", "begin", "end", "doc", "start")).alias("places"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held = hold(batch, row)
                own, number, first, _ = held.candidates(known(batch, row))
                found = batch.column("places")[row].as_py() or []
                segment, begin, end, document, start = (
                    np.frombuffer(b"".join(x[c] for x in found), np.int64) for c in ("number", "begin", "end", "doc", "start"))
                # within the block, the first of equal segments is a place to compare with as well
                lead = own.take(first)
                segment = np.concatenate([segment, np.arange(len(first))])
                begin = np.concatenate([begin, np.zeros(len(first), np.int64)])
                end = np.concatenate([end, lead.end - lead.begin])
                document = np.concatenate([document, held.docs[lead.text]])
                start = np.concatenate([start, lead.begin - held.first[lead.text]])
                order = np.argsort(segment, kind="stable")
                ranges = np.searchsorted(segment[order], np.arange(len(first) + 1))
                many = ranges[number + 1] - ranges[number]
                at = order[np.repeat(ranges[number] - np.cumsum(many) + many, many) + np.arange(many.sum())]
                mine = np.repeat(np.arange(len(number)), many)
                own_doc = held.docs[own.text[mine]]
                earlier = document[at] < own_doc
                if same_doc:
                    earlier |= (document[at] == own_doc) & (start[at] < own.begin[mine] - held.first[own.text[mine]] + begin[at])
                at, mine = at[earlier], mine[earlier]
                cover = np.zeros(len(held.values) + 1, np.int64)
                np.add.at(cover, own.begin[mine] + begin[at], 1)
                np.add.at(cover, own.begin[mine] + end[at] + units.size - 1, -1)
                made = dict(zip([f.name for f in fields], finish(held, np.cumsum(cover[:-1]) > 0), strict=True))
                columns = [made.pop(c) if c in made else held.rows.field(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, *made.values()], names=[*names, *made])

    result = packed.join(shared, "block", "left").join(places, "block", "left")
    schema = T.StructType([*plain.schema, *(f for f in fields if f.name not in names)])
    return result.mapInArrow(mark, schema)
