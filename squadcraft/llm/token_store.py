"""Token ids of a corpus as binary shards with constant-time access by document key.

A store is a folder with two files for each shard, written by the tasks that encode the texts:

* ``*.ids``: the ids of the shard's documents one after another, without any header, as
  little-endian unsigned integers of 16 bits (32 where the vocabulary needs it);
* ``*.idx``: a NumPy archive with each document's first id and length, and a minimal perfect hash
  from document keys to them, with a fingerprint of each key to reject foreign ones.

Documents lie in ascending key order across the shards. The ``manifest`` table (Parquet) names the
files that count: a repeated task writes files of its own, and only the finished attempt is listed.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadcraft.llm.key_index import KeyIndex, key_fingerprints
from squadcraft.llm.tables import slices, text_or_empty
from squadcraft.llm.tokens import word_tokenizer

_MANIFEST = "shard long, ids_file string, idx_file string, first_key long, last_key long, n_docs long, n_tokens long, width int"


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text",
                      width: int = 2) -> None:
    """Encode every text, end it with ``end_id`` and write the store to ``path``, a new folder.

    A null text counts as empty and leaves its end id. Keys are integers; rows without a key come
    first, and rows that repeat a key lie together. ``width`` is the bytes of an id in the file.
    """
    order = [F.col("key").asc_nulls_first(), F.col("tie")]
    rows = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("tie"), text_or_empty(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        files, folder = fs.FileSystem.from_uri(path)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:8]}"
        keys, lengths, out = [], [], None
        for batch in slices(batches, "text"):
            out = out or files.open_output_stream(f"{folder}/{name}.ids")
            for value in batch.column("text").to_pylist():
                ids = np.frombuffer(encode(value) + end, "<u4")
                lengths.append(len(ids))
                out.write(ids.astype(f"<u{width}").tobytes())
            keys.append(batch.column("key"))
        if out is None:
            return
        out.close()
        keys = pa.chunked_array(keys)
        with files.open_output_stream(f"{folder}/{name}.idx") as idx:
            idx.write(_index(keys, np.array(lengths, np.int64)))
        known = keys.drop_null()
        first, last = (known[0].as_py(), known[-1].as_py()) if len(known) else (None, None)
        values = [shard, f"{name}.ids", f"{name}.idx", first, last, len(keys), sum(lengths), width]
        types = [pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 4, pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                         [c.split()[0] for c in _MANIFEST.split(", ")])

    files, folder = fs.FileSystem.from_uri(path)
    files.create_dir(folder, recursive=True)
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.mapInArrow(write, _MANIFEST).write.parquet(f"{path}/manifest")


def _index(keys: pa.ChunkedArray, lengths: np.ndarray) -> bytes:
    """The archive of one shard; a repeated key is indexed once, with all its documents."""
    starts = np.cumsum(lengths) - lengths
    valid = keys.is_valid().to_numpy()
    values = keys.fill_null(0).to_numpy()
    distinct, first, copies = np.unique(values[valid], return_index=True, return_counts=True)
    first += int((~valid).sum())
    index = KeyIndex.build(distinct)
    slot = index.find(distinct)
    row, count, prints = np.empty(len(slot), np.int64), np.empty(len(slot), np.int64), np.empty(len(slot), np.uint32)
    row[slot], count[slot], prints[slot] = first, copies, key_fingerprints(distinct)
    buffer = io.BytesIO()
    np.savez(buffer, keys=values, valid=valid, starts=starts, lengths=lengths, slot_row=row, slot_count=count, slot_print=prints,
             sizes=np.array([len(b) for b in index.levels], np.int64), bits=np.packbits(np.concatenate([np.zeros(0, bool), *index.levels])))
    return buffer.getvalue()


class Shard:
    """Read access to one shard."""

    def __init__(self, path: str, ids_file: str, idx_file: str, width: int):
        files, folder = fs.FileSystem.from_uri(path)
        with files.open_input_file(f"{folder}/{idx_file}") as f:
            self.index = dict(np.load(io.BytesIO(f.read())))
        sizes = self.index["sizes"]
        bits = np.unpackbits(self.index["bits"], count=int(sizes.sum())).astype(bool)
        self._keys = KeyIndex(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])
        self._ids, self._width = files.open_input_file(f"{folder}/{ids_file}"), width

    def rows_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its first document in the shard and how many there are; (-1, 0) if absent."""
        slot = self._keys.find(keys)
        found = slot >= 0
        found[found] = self.index["slot_print"][slot[found]] == key_fingerprints(keys[found])
        row, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        row[found], count[found] = self.index["slot_row"][slot[found]], self.index["slot_count"][slot[found]]
        return row, count

    def ids(self, row: int) -> np.ndarray:
        """The ids of one document, read at its place in the payload."""
        self._ids.seek(int(self.index["starts"][row]) * self._width)
        return np.frombuffer(self._ids.read(int(self.index["lengths"][row]) * self._width), f"<u{self._width}")

    def close(self) -> None:
        self._ids.close()


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a store with ``start``, the number of ids before each; one small row a shard."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{path}/manifest").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _shard_tasks(shards: DataFrame) -> DataFrame:
    return shards.repartition(max(1, shards.count()))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: key, start (ids of all documents before it), n_tokens, ids_crc32.

    Each document is found through its shard's key index, as a reader of single documents does.
    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                shard = Shard(path, s["ids_file"], s["idx_file"], s["width"])
                keys, valid = shard.index["keys"], shard.index["valid"]
                rows = np.arange(len(keys))
                distinct = np.unique(keys[valid])
                first, count = shard.rows_of(distinct)
                rows[valid] = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                for at in range(0, len(rows), 10_000):
                    part = rows[at : at + 10_000]
                    sums = [zlib.crc32(shard.ids(r).astype("<u4").tobytes()) for r in part]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[at : at + 10_000], mask=~valid[at : at + 10_000]), pa.array(shard.index["starts"][part] + s["start"]),
                         pa.array(shard.index["lengths"][part]), pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])
                shard.close()

    return _shard_tasks(manifest(spark, path)).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def fetch_documents(keys: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """The ids of the documents named in ``keys``: (key, ids), one row for each stored document.

    Keys are joined to the shards whose key range holds them and looked up there; unknown keys give
    no row. The key list of a shard is looked up in blocks.
    """
    shards = manifest(keys.sparkSession, path).select("ids_file", "idx_file", "width", "first_key", "last_key")
    wanted = keys.select(F.col(key).cast("long").alias("key")).where("key is not null").distinct()
    named = wanted.join(F.broadcast(shards), F.col("key").between(F.col("first_key"), F.col("last_key")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, name = None, None
        for batch in batches:
            for r in batch.to_pylist():
                if r["idx_file"] != name:
                    shard, name = Shard(path, r["ids_file"], r["idx_file"], r["width"]), r["idx_file"]
                (first,), (count,) = shard.rows_of(np.array([r["key"]], np.int64))
                for row in range(first, first + count):
                    yield pa.RecordBatch.from_arrays([pa.array([r["key"]]), pa.array([shard.ids(row).tolist()], pa.list_(pa.int32()))],
                                                     ["key", "ids"])

    return named.repartition("idx_file").sortWithinPartitions("idx_file", "key").mapInArrow(look_up, "key long, ids array<int>")
