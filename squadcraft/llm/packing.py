"""Packing of tokenised documents into training sequences of bounded length.

Documents are never cut unless they are longer than a sequence. Each piece is placed by the
sum-of-squares rule: of all open sequences it fits into, it takes the one after which the squared
counts of open sequences with equal room left are smallest in total, and the tightest of equally
good ones. That keeps the rooms varied, so that later pieces find an exact fit. A new sequence
begins only where a piece fits into none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.llm.tables import slices, stored, text_or_empty
from squadcraft.llm.tokens import word_tokenizer


def sum_of_squares(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length (1 to ``room``), longest placed first."""
    counts = np.zeros(room + 1, np.int64)  # open sequences by room left; 0 stays 0, as full ones cost nothing
    open_: list[list[int]] = [[] for _ in range(room + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        left = counts[size:]
        # Change of the sum when a sequence with room size + k takes the piece and has room k left.
        change = 2 * (counts[: room + 1 - size] - left) + 2
        change[0] = 1 - 2 * left[0]
        change[left == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if left[best]:
            number = open_[size + best].pop()
            counts[size + best] -= 1
            rest = best
            offset[i] = room - size - best
        else:
            number, made, rest = made, made + 1, room - size
            offset[i] = 0
        sequence[i] = number
        if rest:
            open_[rest].append(number)
            counts[rest] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, room: int, key: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """The pieces of every document: id, piece, start, length, ids_crc32 (and ids, as an array).

    A document is its text's ids and ``end_id``; a null text is empty. Only documents longer than
    ``room`` are cut, into pieces of ``room`` ids and a rest.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text"):
            row, piece, start, parts = [], [], [], []
            for i, value in enumerate(batch.column("text").to_pylist()):
                ids = encode(value) + end
                for n, at in enumerate(range(0, len(ids), 4 * room)):
                    row.append(i)
                    piece.append(n)
                    start.append(at // 4)
                    parts.append(ids[at : at + 4 * room])
            columns = {"id": batch.column("id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "length": pa.array([len(p) // 4 for p in parts], pa.int64()),
                       "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}
            if with_ids:
                ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, room: int = 2048, key: str = "doc_id", text: str = "text",
                   with_ids: bool = False, pieces_per_task: int = 200_000) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``room`` ids.

    Returns key, piece, start, length, ids_crc32, sequence_id, offset, and with ``with_ids`` the ids
    themselves. Sequences are gapless from offset 0. Texts are encoded once; only the short rows
    without ids are dealt out for packing, ``pieces_per_task`` to a task on average, so each task
    ends with a few half-empty sequences among very many full ones.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, end_id, room, key, text, with_ids)
                    .withColumn("row", F.monotonically_increasing_id()), "pieces")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("row", pa.int64()), ("length", pa.int64())]))
        if len(table):
            table = table.sort_by("row")
            sequence, offset = sum_of_squares(table["length"].to_numpy(), room)
            first = TaskContext.get().partitionId() << 32
            yield pa.RecordBatch.from_arrays([table["row"].combine_chunks(), pa.array(sequence + first), pa.array(offset)],
                                             ["row", "sequence_id", "offset"])

    tasks = max(1, round(pieces.count() / pieces_per_task))
    places = pieces.select("row", "length").repartition(tasks, "row").mapInArrow(place, "row long, sequence_id long, offset long")
    packed = pieces.join(places, "row")
    return packed.select(F.col("id").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
                         *["ids"] * with_ids)
