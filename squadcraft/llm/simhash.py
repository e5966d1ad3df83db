"""Near duplicates by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits: a bit is set when it is set in over half of the hashes of the
document's word shingles. Two documents are linked when their fingerprints differ in few bits.

Links are found without comparing all fingerprints. Each fingerprint is cut into two segments. If
two fingerprints differ in at most three bits, they differ in at most one bit in one of the
segments. So every fingerprint looks up, for each segment, the values within one bit of its own in
a table of all segments, and the complete distance of the matches is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.llm.components import connected_components
from squadcraft.llm.tables import slices, stored

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's lower-cased words (ASCII case and white space only).

    Words are joined by one space into overlapping shingles, repeats included. A text with fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, 1 << 16):
        part = words[start : start + (1 << 16) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)), strict=False) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, bits) for every row; ``bits`` is the fingerprint as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(of_batches, f"id {docs.schema[key].dataType.simpleString()}, bits long")


def near_pairs(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 to ``most_bits`` (at most 3) bits.

    ``prints`` has one row for each distinct fingerprint, so copies never multiply pairs. Of two
    values that differ in one bit only the one that has it set looks the other up, which finds
    every pair with half the look-ups.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("two segments cover distances up to 3 bits")
    segments = F.array(F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("bits", 32))
    entries = prints.select("bits", F.posexplode(segments).alias("segment", "value"))
    ball = F.expr("concat(array(value), transform(filter(sequence(0, 31), i -> getbit(value, i) = 1), i -> value ^ shiftleft(1L, i)))")
    probes = entries.select(F.col("bits").alias("a"), "segment", F.explode(ball).alias("value"))
    table = entries.select(F.col("bits").alias("b"), "segment", "value")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (probes.join(table, ["segment", "value"]).where(apart.between(1, most_bits))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: key, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest key reachable over links, the row's own included. Texts without
    words all have fingerprint zero and are linked like any others. Rows with a null key take part
    in linking but are never a component's id unless all its keys are null.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_pairs(distinct.select("bits"), most_bits))
    member = distinct.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    # Stored: one fingerprint may hold a large part of all rows, and adaptive execution splits such joins over plain files.
    classes = stored(member.join(least, "component").select("bits", "component_id"), "near-classes")
    return prints.join(classes, "bits").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, the one with the smallest key.

    All columns are unchanged. Rows without a key are never dropped, as no group can name them.
    """
    marks = near_duplicates(docs.where(F.col(key).isNotNull()), key, text, shingle, most_bits)
    dropped = stored(marks.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_dropped")).distinct(), "near-dropped")
    return docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti")
