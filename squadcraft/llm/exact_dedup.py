"""Exact duplicates by a two-pass Bloom filter.

The first pass counts, for every text, the filter cells its hash falls on, and keeps the cells hit
more than once as a bitmap. The second pass looks every row up in that bitmap: a text whose cells
were all hit more than once is possibly repeated, and only such rows are shuffled and compared.
All other rows are certainly unique and pass straight through. A false alarm of the filter costs a
shuffled row, never a wrong result.

Texts are equal when they are identical after each run of ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return) is replaced by one space. A null text counts as empty, so
all empty texts are copies of each other. Everything is built-in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadcraft.llm.tables import stored, text_or_empty

#: Bits in one row of a bitmap, fixed by Spark's bitmap functions.
BLOCK_BITS = 32768


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def _cells(digest: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The bitmap row of a digest and its two bit positions there."""
    h = F.xxhash64(digest)
    block = F.pmod(h, F.lit(blocks)).cast("long")
    other = F.xxhash64(digest, F.lit(1))
    return block, F.pmod(other, F.lit(BLOCK_BITS)), F.pmod(F.shiftright(other, 20), F.lit(BLOCK_BITS))


def repeat_filter(digests: DataFrame, digest: str, bits_per_row: int = 16, most_bits: int = 1 << 30) -> tuple[DataFrame, int]:
    """Bitmap (block, bits) of the filter cells that more than one row falls on, and its block count.

    The bitmap has about ``bits_per_row`` bits for each row but never over ``most_bits`` (128 MB at
    the default), so it can always be broadcast. Beyond that size the filter lets more unique rows
    through to the comparison; the result stays the same.
    """
    rows = digests.count()
    blocks = max(1, min(most_bits, rows * bits_per_row) // BLOCK_BITS)
    block, first, second = _cells(F.col(digest), blocks)
    hits = digests.select(block.alias("block"), F.explode(F.array_distinct(F.array(first, second))).alias("bit"))
    return (
        hits.groupBy("block", "bit").count().where("count > 1")
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")),
        blocks,
    )


def _bit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1


def with_repeat_flag(rows: DataFrame, digest: str, cells: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``maybe_repeated``: false only where no other row has the same digest."""
    block, first, second = _cells(F.col(digest), blocks)
    known = F.broadcast(cells.select(F.col("block").alias("_block"), F.col("bits").alias("_bits")))
    hit = F.col("_bits").isNotNull() & _bit(F.col("_bits"), first) & _bit(F.col("_bits"), second)
    return rows.join(known, block == F.col("_block"), "left").withColumn("maybe_repeated", F.coalesce(hit, F.lit(False))) \
        .drop("_block", "_bits")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest key stays. Rows that repeat a key and its text count
    in ``group_size`` and are marked alike. A null key is kept only where its whole group has none.
    An empty table gives an empty result.
    """
    digests = stored(docs.select(F.col(key).alias("id"), F.unhex(F.sha2(normalised(text_or_empty(text)), 256)).alias("digest")),
                     "text-digests")
    cells, blocks = repeat_filter(digests, "digest")
    flagged = with_repeat_flag(digests, "digest", stored(cells, "repeat-filter"), blocks)
    unique = flagged.where("not maybe_repeated").select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("size"))
    candidates = flagged.where("maybe_repeated").select("id", "digest")
    # Stored so that a text held by very many rows joins from plain files and adaptive execution can split it.
    groups = stored(candidates.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("size")), "copy-groups")
    copies = candidates.join(groups, "digest").select("id", "digest", "keep_id", "size")
    return unique.unionByName(copies).select(
        F.col("id").alias(key), "keep_id", F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with exactly one row for each distinct text.

    The row with the smallest key stays; a null key loses against any other. Whole rows move only
    where the filter finds their text possibly repeated.
    """
    digest = F.unhex(F.sha2(normalised(text_or_empty(text)), 256))
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"),
                       F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(text)).alias("rank"))
    digests = stored(docs.select(digest.alias("digest")), "text-digests")
    cells, blocks = repeat_filter(digests, "digest")
    flagged = with_repeat_flag(rows, "digest", stored(cells, "repeat-filter"), blocks)
    unique = flagged.where("not maybe_repeated").select("row")
    first = flagged.where("maybe_repeated").groupBy("digest").agg(F.min_by("row", "rank").alias("row"))
    return unique.unionByName(first.select("row")).select("row.*")
