"""Packing of freely cut documents into training sequences by harmonic size classes.

A piece of length n belongs to class k = room // n, so k pieces of one class always fit into a
sequence. Documents are cut where a class ends: a rest that would leave more than ``slack`` tokens
of its slot of room / k empty gives the largest piece that fills a slot instead, and goes on with
what remains. Every task numbers its pieces by class on its own; a small table of counts turns these
into places, and each sequence takes k pieces of its class. The last, incomplete sequences of the
classes hold less than one sequence a class; their tokens are laid end to end and cut anew, down to
powers of two, so that they need no padding at all.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadcraft.llm.byte_tokens import byte_tokenizer
from squadcraft.llm.tables import slices, stored, text_or_empty


@lru_cache(maxsize=1 << 16)
def piece_lengths(length: int, room: int, slack: float) -> tuple[int, ...]:
    """Lengths of the pieces of a rest shorter than ``room``, each within ``slack`` of its class's slot."""
    cut = []
    while length:
        in_class = room // length
        take = length if room / in_class - length <= slack else room // (in_class + 1)
        cut.append(take)
        length -= take
    return tuple(cut)


def _classed_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, room: int, slack: float, key: str, text: str) -> DataFrame:
    """All pieces with their ids, class and number within the class among the task's pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_tokenizer(tokenizer_path).encode, np.array([end_id], np.uint32)
        seen: Counter[int] = Counter()
        for batch in slices(batches, "text"):
            row, parts, classes, numbers, starts, totals = [], [], [], [], [], []
            for i, value in enumerate(batch.column("text").to_pylist()):
                ids = np.concatenate([encode(value), end])
                at = 0
                for size in (room,) * (len(ids) // room) + piece_lengths(len(ids) % room, room, slack):
                    in_class = room // size
                    row.append(i)
                    parts.append(ids[at : at + size])
                    classes.append(in_class)
                    numbers.append(seen[in_class])
                    starts.append(at)
                    totals.append(len(ids))
                    seen[in_class] += 1
                    at += size
            ends = np.cumsum([0, *map(len, parts)])
            flat = np.concatenate([*parts, np.array([], np.uint32)]).astype("<i4")
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(row, pa.int64())), "start": pa.array(starts, pa.int64()),
                "length": pa.array(np.diff(ends), pa.int64()), "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64()), "class": pa.array(classes, pa.int32()),
                "task": pa.array([TaskContext.get().partitionId()] * len(row), pa.int32()), "nth": pa.array(numbers, pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text")).mapInArrow(
        cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, class int, task int, nth long, ids array<int>")


def _laid_end_to_end(pieces: DataFrame, room: int) -> DataFrame:
    """The few pieces that fill no sequence of their class, cut anew into sequences without padding."""

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        table = table.sort_by([("class", "ascending"), ("number", "ascending")])
        left = sum(table["length"].to_pylist())
        size = sequence = offset = 0
        row, out = [], []
        for i, (start, ids) in enumerate(zip(table["start"].to_pylist(), table["ids"].to_pylist(), strict=True)):
            ids, at = np.array(ids, "<u4"), 0
            while at < len(ids):
                if offset == size:
                    # Next comes a full sequence, or the largest power of two that the remaining ids fill.
                    sequence, offset, size = sequence + 1, 0, room if left >= room else 1 << (left.bit_length() - 1)
                part = ids[at : at + size - offset]
                row.append(i)
                out.append((start + at, len(part), zlib.crc32(part), sequence, offset, part.astype(np.int32)))
                at, offset, left = at + len(part), offset + len(part), left - len(part)
        columns = dict(zip(["start", "length", "ids_crc32", "sequence_id", "offset", "ids"], map(list, zip(*out, strict=True)), strict=True))
        yield from pa.table({"id": table["id"].take(row), "doc_tokens": table["doc_tokens"].take(row), **columns}).to_batches()

    kind = pieces.schema["id"].dataType.simpleString()
    return pieces.repartition(1).mapInArrow(
        lay, f"id {kind}, doc_tokens long, start long, length long, ids_crc32 long, sequence_id long, offset long, ids array<int>")


def pack_freely(docs: DataFrame, tokenizer_path: str, end_id: int, room: int = 2048, slack: float = 4.0, key: str = "doc_id",
                text: str = "text", with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``room`` ids.

    Returns key, start, length, ids_crc32, doc_tokens, sequence_id, offset, and with ``with_ids`` the
    ids themselves. A document is its text's ids and ``end_id``; a null text is empty, so an empty
    document is one id. Each row of ``docs`` counts, repeated keys and null keys included; an empty
    table gives no rows. Offsets are gapless from 0.
    """
    pieces = stored(_classed_pieces(docs, tokenizer_path, end_id, room, slack, key, text), "classed-pieces")
    counts = pieces.groupBy("class", "task").agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("class")
    before = counts.select("class", "task", "n", (F.sum("n").over(of_class.orderBy("task")) - F.col("n")).alias("before"),
                           F.sum("n").over(of_class).alias("total"))
    before = before.withColumn("full", F.col("total") - F.col("total") % F.col("class") - F.col("before"))
    numbered = pieces.join(before, ["class", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    # Fewer than k pieces of class k are left over, so only a bounded number of tasks hold any of them.
    left_over = pieces.join(F.broadcast(before.where("n > full")), ["class", "task"]).where("nth >= full").withColumn("number", F.col("before") + F.col("nth"))
    ids = ["ids"] * with_ids
    # The upper bits hold the class, so that numbers of different classes never meet; class 0 is the relaid rest.
    sequence = F.shiftleft(F.col("class").cast("long"), 44) + F.floor(F.col("number") / F.col("class"))
    earlier = Window.partitionBy("sequence_id").orderBy("number")
    placed = numbered.where("nth < full").withColumn("sequence_id", sequence).select(
        "id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(earlier) - F.col("length")).alias("offset"), *ids)
    rest = _laid_end_to_end(left_over.select("id", "start", "length", "doc_tokens", "class", "number", "ids"), room)
    return placed.unionByName(rest.select(*placed.columns)).withColumnRenamed("id", key)
