"""The prefix tree of conversations: which beginnings they share, and what storing each once would save.

Conversations are taken in shards of neighbouring keys. A shard indexes every (position, turn) to the
set of conversations that have it, a bitmap. From the set of a beginning, depth first, the sets of its
continuations are intersections with the postings of the next position; their sizes count the members,
and those that end there form the beginning's list of ends. Beginnings are named by a digest of their
turns, so that the counts of all shards add up by name.

Very long conversations are cut into bands of positions, each walked on its own from the beginnings it
starts with; so a task holds one shard, however long a conversation and however many share a beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadcraft.llm.tables import stored, text_or_empty
from squadcraft.operators.ranking import row_number_within

_HALF = (1 << 64) - 1
_NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()),
                   ("chars", pa.int64()), ("ends", pa.list_(pa.int64()))])


def _positions(mask: int) -> Iterator[int]:
    """The set bits of a bitmap, ascending."""
    while mask:
        low = mask & -mask
        yield low.bit_length() - 1
        mask ^= low


class Shard:
    """Some conversations of one band of positions with their bitmap index."""

    def __init__(self, first_depth: int):
        self.first_depth = first_depth
        self.convs: list[int] = []
        self.starts: dict[int, int] = {}  # digest of a beginning -> conversations that start the band with it
        self.turns: list[list[int]] = []  # each conversation's turns, as digests that include the position
        self.chars: dict[int, int] = {}
        self.postings: dict[int, int] = {}
        self.finished = 0  # conversations that have no turn after this band
        self.rows = 0

    def add_conversation(self, conv: int, start: int, finished: bool) -> None:
        bit = 1 << len(self.convs)
        self.convs.append(conv)
        self.turns.append([])
        self.starts[start] = self.starts.get(start, 0) | bit
        self.finished |= bit * finished

    def add_turn(self, digest: int, chars: int) -> None:
        self.turns[-1].append(digest)
        self.postings[digest] = self.postings.get(digest, 0) | 1 << (len(self.convs) - 1)
        self.chars[digest] = chars
        self.rows += 1

    def nodes(self) -> Iterator[tuple]:
        """Every beginning that ends in this band, as a row of ``_NODE``."""
        # Conversations by their number of turns in the band; those with more than d have a turn at place d.
        stops = [0] * (1 + max(map(len, self.turns), default=0))
        for i, turns in enumerate(self.turns):
            stops[len(turns)] |= 1 << i

        def row(name: int, parent: bytes | None, place: int, members: int, chars: int) -> tuple:
            ends = [self.convs[i] for i in _positions(members & stops[place] & self.finished)]
            return (name.to_bytes(16), parent, self.first_depth + place, members.bit_count(), self.convs[next(_positions(members))], chars, ends or None)

        if self.first_depth == 0:
            yield row(0, None, 0, self.starts[0], 0)
        stack = [(name, 0, members) for name, members in self.starts.items()]
        while stack:
            name, place, members = stack.pop()
            ahead = members & ~stops[place]
            while ahead:
                digest = self.turns[(ahead & -ahead).bit_length() - 1][place]
                child = ahead & self.postings[digest]
                ahead ^= child
                yield row(name ^ digest, name.to_bytes(16), place + 1, child, self.chars[digest])
                stack.append((name ^ digest, place + 1, child))


def _walked(rows: DataFrame, band: int, most_convs: int, most_turns: int) -> DataFrame:
    """The nodes of every shard of ``rows``, which are sorted by band, conversation and position."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for number, conv, position, high, low, chars, finished in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest = (high & _HALF) << 64 | low & _HALF
                if position:
                    shard.add_turn(digest, chars)
                    continue
                # A conversation's band begins with a row of position 0 that holds the digest of all before.
                if shard is None or shard.first_depth != number * band or len(shard.convs) == most_convs or shard.rows >= most_turns:
                    if shard:
                        yield from _batches(shard)
                    shard = Shard(number * band)
                shard.add_conversation(conv, digest, finished)
        if shard:
            yield from _batches(shard)

    return rows.select("band", "conv", "position", "high", "low", "chars", "finished").mapInArrow(
        walk, "node binary, parent binary, depth long, n_convs long, conv_id long, chars long, ends array<long>")


def _batches(shard: Shard) -> list[pa.RecordBatch]:
    columns = zip(*shard.nodes(), strict=True)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _NODE, strict=True)], schema=_NODE).to_batches()


def _digests_of_ends(parts: DataFrame) -> DataFrame:
    """(node, ends_sha256): the ids that end at a node, read shard by shard, never gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = state = None
        for batch in batches:
            done = []
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if node != last:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = node, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ends)).encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([s for _, s in done], pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ending = parts.where("ends is not null").select("node", "ends", "conv_id")
    return ending.repartition("node").sortWithinPartitions("node", F.col("ends")[0]).select("node", "ends").mapInArrow(digest, "node binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(node, n_leaves, saved): sums over whole subtrees of ``nodes`` (node, parent, depth, leaves, saved).

    In round k every node adds what its descendants 2^k levels below have gathered, then looks twice as far; so the
    rounds grow with the logarithm of the depth.
    """
    state = stored(nodes.select("node", F.col("parent").alias("above"), "depth", "leaves", "saved"), "trie-sums")
    deepest, reach = state.agg(F.max("depth")).first()[0] or 0, 1
    while reach <= deepest:
        gains = state.where("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = state.where("above is not null").select(F.col("node").alias("above"), F.col("above").alias("next"))
        state = stored(state.join(gains, "node", "left").join(further, "above", "left").select(
            "node", F.col("next").alias("above"), "depth", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "trie-sums")
        reach *= 2
    return state.select("node", "leaves", "saved")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", band: int = 4096, most_convs: int = 2048, most_turns: int = 100_000) -> DataFrame:
    """One row per distinct beginning (of d turns, the empty one included) of the conversations.

    conv_id is the smallest conversation that begins so, depth is d, parent_conv_id the conv_id of the beginning one
    turn shorter (null for the empty one). n_convs counts the conversations, n_children the longer beginnings by one
    turn, n_leaves those in the subtree that nothing continues. saved_tokens sums, over the subtree, the characters of
    each last turn times the conversations beyond the first: what storing it once would save. ends_sha256 digests the
    ids of the conversations that consist of just these turns, ascending and joined by commas.

    Turns are ordered by ``turn``, nulls first, equal ones by a digest of role and text; null roles and texts count as empty, and
    repeated rows are turns of their own. Rows with a null key take no part. ``conversations`` may name conversations
    by ``key`` that have no turns. Without any conversation there are no rows.
    """
    said = turns.where(F.col(key).isNotNull()).select(F.col(key).alias("conv"), F.col(turn).alias("turn"), text_or_empty(role).alias("role"),
                                                      text_or_empty(text).alias("text"))
    said = said.select("conv", "turn", F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")).alias("said"),
                       F.char_length("text").cast("long").alias("chars"))
    numbered = row_number_within(said, ["conv"], [F.asc_nulls_first("turn"), F.col("said")], "position")
    placed = numbered.select(
        F.floor((F.col("position") - 1) / band).alias("band"), "conv", "position", F.xxhash64("said", "position").alias("high"),
        F.xxhash64("position", "said").alias("low"), "chars")
    heads = placed.select("conv", "band", "high", "low")
    if conversations is not None:
        zero = F.lit(0).cast("long")
        heads = heads.unionByName(conversations.where(F.col(key).isNotNull()).select(F.col(key).alias("conv"), zero.alias("band"), zero.alias("high"), zero.alias("low")).distinct())
    of_conv = Window.partitionBy("conv").orderBy("band")
    before = of_conv.rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.groupBy("conv", "band").agg(F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low")).select(
        "band", "conv", F.lit(0).cast("long").alias("position"), F.coalesce(F.bit_xor("high").over(before), F.lit(0)).alias("high"),
        F.coalesce(F.bit_xor("low").over(before), F.lit(0)).alias("low"), F.lit(0).cast("long").alias("chars"),
        F.lead("band").over(of_conv).isNull().alias("finished"))
    rows = placed.withColumn("finished", F.lit(False)).unionByName(heads)
    order = ["band", "conv", "position"]
    parts = stored(_walked(rows.repartitionByRange("band", "conv").sortWithinPartitions(*order), band, most_convs, most_turns), "trie-parts")

    nodes = stored(parts.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.min("chars").alias("chars")), "trie-nodes")
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = stored(nodes.join(below, "node", "left").join(_digests_of_ends(parts), "node", "left"), "trie-nodes")
    # Where a single conversation goes on, the subtree is a chain with one leaf and nothing to save.
    shared = nodes.where("n_convs > 1 or parent is null").select(
        "node", "parent", "depth", (F.coalesce("single", F.lit(0)) + F.col("n_children").isNull().cast("long")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(_subtree_sums(shared), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
