"""Pack documents into training sequences of several permitted lengths.

Each task packs the documents it reads, ``group_rows`` pieces at a time, largest
first.  A piece goes into the open sequence that it fills best.  If none has room,
a new one opens, of the length that costs least for each byte it can still expect
to hold.  This is tried with every permitted length as the largest to open, and
the cheapest outcome is kept.  At the end, each sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTHS = (2048, 4096, 8192, 16384)
OVERHEAD = 64

FIELDS = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.IntegerType()),
          T.StructField("sequence", T.LongType()), T.StructField("sequence_offset", T.IntegerType()),
          T.StructField("capacity", T.IntegerType())]


def best_fit(sizes: list[int], lengths: tuple[int, ...], largest: int, overhead: int) -> tuple[int, list[tuple[int, int]], list[int]]:
    """Cost, (bin, offset) of each size, and the final length of each bin.

    ``sizes`` fall; none is larger than ``lengths[-1]``.  A bin costs its length plus ``overhead``.
    """
    rest = sum(sizes)
    room: list[tuple[int, int]] = []  # free space and number of each open bin, sorted
    opened: list[int] = []
    filled: list[int] = []
    places = []
    for size in sizes:
        at = bisect_left(room, (size, 0))
        if at < len(room):
            free, number = room.pop(at)
        else:
            fit = [x for x in lengths if x >= size]
            free = min([x for x in fit if x <= largest] or fit[:1], key=lambda x: (x + overhead) / min(x, rest))
            number = len(opened)
            opened.append(free)
            filled.append(0)
        places.append((number, filled[number]))
        filled[number] += size
        rest -= size
        if free > size:
            insort(room, (free - size, number))
    final = [lengths[bisect_left(lengths, x)] for x in filled]
    return sum(final) + overhead * len(final), places, final


def pack(docs: DataFrame, size: str, lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD,
         group_rows: int = 50_000) -> DataFrame:
    """One row for each piece of a document, with its place in a training sequence.

    ``docs`` keep their columns.  New ones: ``piece`` (from 0), ``start`` and
    ``length`` of the piece in units of column ``size``; ``sequence``,
    ``sequence_offset`` and ``capacity`` say where it goes.  Only documents larger
    than the longest sequence have several pieces.  Those of size null, 0 or less
    have one piece of length 0, in no sequence.
    """
    lengths = tuple(sorted(lengths))
    names = {f.name for f in FIELDS}
    carry = [c for c in docs.columns if c not in names]
    schema = T.StructType([docs.schema[c] for c in carry] + FIELDS)

    def place(rows: pa.Table, first: int) -> tuple[pa.Table, int]:
        pieces = []
        for row, total in enumerate(rows.column("_size").to_pylist()):
            total = max(total or 0, 0)
            for number, start in enumerate(range(0, total or 1, lengths[-1])):
                pieces.append((min(lengths[-1], total - start), row, number, start))
        pieces.sort(key=lambda x: -x[0])
        sizes = [x[0] for x in pieces if x[0]]
        _, places, final = min((best_fit(sizes, lengths, largest, overhead) for largest in lengths), key=lambda x: x[0])
        columns = list(zip(*((number, start, length, *((first + place[0], place[1], final[place[0]]) if place else (None, None, None)))
                             for (length, _, number, start), place in zip(pieces, places + [None] * (len(pieces) - len(places)), strict=True)),
                           strict=True))
        table = rows.take(pa.array([x[1] for x in pieces], pa.int64())).drop_columns(["_size"])
        for field, values in zip(FIELDS, columns, strict=True):
            kind = pa.int64() if field.dataType == T.LongType() else pa.int32()
            table = table.append_column(field.name, pa.array(values, kind))
        return table, first + len(final)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, waiting = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= group_rows:
                table, first = place(pa.Table.from_batches(waiting), first)
                waiting = []
                yield from table.to_batches()
        if waiting and sum(x.num_rows for x in waiting):
            yield from place(pa.Table.from_batches(waiting), first)[0].to_batches()

    return docs.select(*carry, F.col(size).cast("long").alias("_size")).mapInArrow(run, schema)


def pack_by_bytes(docs: DataFrame) -> DataFrame:
    """Pack texts measured in UTF-8 bytes, with one more for the mark that ends a document."""
    return pack(docs.select("doc_id", (F.octet_length("text") + 1).alias("n_bytes")), "n_bytes")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 to 16,384 bytes."""
    return pack_by_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
