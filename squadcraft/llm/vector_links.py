"""Near-duplicate embeddings by range search in one pruned neighbour graph, built on overlapping shards.

Vectors are dealt to the shards of their nearest cluster centres, several each, so that neighbours
meet although a border runs between them. Each shard builds a sparse graph: every vector keeps
near neighbours in different directions and a few far ones. The adjacency lists that a vector has
in its shards are united. Then each vector walks the graph greedily from the medoid of each of its
shards and from its own place. Where the walk comes within range of another vector, it expands to all
neighbours of the vectors in range, until none is left, and goes on in the other shards that its
matches lie in. Every link is checked in double precision. An audit compares a sample with all
vectors; where too few links were found, vectors are dealt to more shards and searched anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadcraft.llm.components import connected_components
from squadcraft.llm.tables import hashed_share, stored

#: Stands for the cosine of a vector that a search has not met.
UNSEEN = -2.0


def unit_rows(vectors: list[list[float] | None] | np.ndarray) -> np.ndarray:
    """Vectors scaled to length one in double precision."""
    x = np.array(list(vectors), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cluster_centres(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means on a sample; ``count`` centres at most."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def pruned_graph(x: np.ndarray, degree: int = 16, near: int = 48, far: int = 16, slack: float = 1.2) -> np.ndarray:
    """Adjacency (n, degree) of the unit vectors ``x``, -1 where a list is shorter.

    A vector takes its nearest candidate and drops those that are closer to the taken one than to
    itself by the factor ``slack``, until the list is full. Far candidates keep the graph connected.
    """
    n, rng = len(x), np.random.default_rng(0)
    out = np.full((n, degree), -1, np.int32)
    near = min(near, n - 1)
    for at in range(0, n, 512):
        own = x[at : at + 512]
        own_rows = np.arange(at, at + len(own))
        sims = own @ x.T
        sims[np.arange(len(own)), own_rows] = -2
        close = np.argpartition(-sims, near - 1, axis=1)[:, :near] if near else np.zeros((len(own), 0), int)
        pool = np.concatenate([close, rng.integers(0, n, (len(own), far))], 1)
        sim = np.take_along_axis(sims, pool, 1)
        order = np.argsort(-sim, axis=1)
        pool, sim = np.take_along_axis(pool, order, 1), np.take_along_axis(sim, order, 1)
        between = 1 - np.einsum("ikd,ild->ikl", x[pool], x[pool])
        alive, taken = sim > -2, np.zeros(len(own), int)
        for i in range(pool.shape[1]):
            take = np.flatnonzero(alive[:, i] & (taken < degree))
            out[own_rows[take], taken[take]] = pool[take, i]
            taken[take] += 1
            # Squared distances of unit vectors are proportional to 1 - cosine.
            alive[take] &= slack**2 * between[take, i] > 1 - sim[take]
    return out


class ShardGraph:
    """The united graph inside one shard: ``x`` holds the unit vectors, ``after`` each one's neighbours by place.

    Edges are walked both ways.
    """

    def __init__(self, x: np.ndarray, after: list[np.ndarray]) -> None:
        tail, ahead = np.repeat(np.arange(len(x)), [len(a) for a in after]), np.concatenate([*after, []]).astype(np.int64)
        edges = np.unique(np.concatenate([tail * len(x) + ahead, ahead * len(x) + tail]))
        self.x, self.ahead = x, edges % len(x)
        self.begins = np.searchsorted(edges // len(x), np.arange(len(x) + 1))
        self.medoid = int(np.argmax(x @ x.mean(0)))

    def _lists(self, q: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, neighbour) for all neighbours of the places ``v``, each looked up for the query beside it in ``q``."""
        degrees = self.begins[v + 1] - self.begins[v]
        edge = np.arange(degrees.sum()) + np.repeat(self.begins[v] - np.cumsum(degrees) + degrees, degrees)
        return np.repeat(q, degrees), self.ahead[edge]

    def within(self, queries: np.ndarray, starts: np.ndarray, least: float, walk: int = 8) -> np.ndarray:
        """Whether each query (row) has been found within cosine ``least`` of each vector of the shard (column).

        A search begins at the medoid and at the query's place in ``starts``. It expands the closest vector not yet
        expanded, ``walk`` times, and then every vector in range, however many there are. A query whose vectors in
        range have more neighbours than the shard has vectors is compared with all of them at once.
        """
        # ``ahead`` holds the cosines of the vectors met but not yet expanded.
        sims = np.full((len(queries), len(self.x)), UNSEEN)
        ahead, every = sims.copy(), np.arange(len(queries))

        def measure(q: np.ndarray, v: np.ndarray) -> None:
            new = sims[q, v] == UNSEEN
            q, v = q[new], v[new]
            for at in range(0, len(q), 50_000):
                rows, places = q[at : at + 50_000], v[at : at + 50_000]
                sims[rows, places] = ahead[rows, places] = np.einsum("ij,ij->i", queries[rows], self.x[places])

        measure(every, np.full(len(queries), self.medoid))
        measure(every, starts)
        for _ in range(walk):
            closest = np.argmax(ahead, axis=1)
            go = np.flatnonzero(ahead[every, closest] > UNSEEN)
            ahead[go, closest[go]] = UNSEEN
            measure(*self._lists(go, closest[go]))
        while True:
            q, v = np.nonzero(ahead >= least)
            if not len(q):
                return sims >= least
            ahead[q, v] = UNSEEN
            reach = np.bincount(q, self.begins[v + 1] - self.begins[v], len(queries))
            wide = reach > len(self.x)
            if wide.any():
                sims[wide], ahead[wide] = queries[wide] @ self.x.T, UNSEEN
            few = ~wide[q]
            measure(*self._lists(q[few], v[few]))


def _least_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n rows the least row connected to it by the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        while len(a):
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            root = root[root]
            if np.array_equal(before, root):
                break
    while not np.array_equal(root, root[root]):
        root = root[root]
    return root


def _is_sound(vector: str) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _dealt(classes: DataFrame, shards: int, overlap: int, most_sampled: int) -> DataFrame:
    """(shards, node, size, vector): each class with its ``overlap`` nearest shards, its home at the front."""
    spark = classes.sparkSession
    sample = hashed_share(classes.select("vector"), "vector", most_sampled)
    rows = sample.orderBy(F.xxhash64("vector"), "vector").limit(most_sampled).collect()
    centres = spark.sparkContext.broadcast(cluster_centres(unit_rows([r["vector"] for r in rows]), shards) if rows else np.zeros((1, 1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sims = unit_rows(batch.column("vector").to_pylist()) @ centres.value.T
                near = np.argsort(-sims, axis=1, kind="stable")[:, :overlap]
                yield pa.RecordBatch.from_arrays([pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())), *batch.columns], ["shards", *batch.schema.names])

    kind = classes.schema["vector"].dataType.simpleString()
    return classes.select("node", "size", "vector").mapInArrow(deal, f"shards array<int>, node long, size long, vector {kind}")


FOUND = "node long, links long, root long, shards array<int>, via array<long>"


def _search(shard: pd.DataFrame, guests: pd.DataFrame | None, least: float) -> pd.DataFrame:
    """Search a shard for its own vectors, or for ``guests``: one row of ``FOUND`` for each vector with a match.

    ``links`` counts the matches at home in the shard, so that a match met in several shards counts once.
    ``root`` is a vector of the same component. ``shards`` are the matches' shards outside the vector's own, and
    ``via`` names a match in each, from where the search goes on.
    """
    if shard.empty or (guests is not None and guests.empty):
        return pd.DataFrame(columns=["node", "links", "root", "shards", "via"], dtype=object)
    shard = shard.sort_values("node")
    names, x = shard["node"].to_numpy(), unit_rows(shard["vector"])
    after = [np.searchsorted(names, a).clip(max=len(names) - 1) for a in shard["after"]]
    graph = ShardGraph(x, [i[names[i] == a] for i, a in zip(after, shard["after"], strict=True)])
    n = len(names)
    if guests is None:
        both, lists, queries, starts, first = names, np.stack(shard["shards"]), x, np.arange(n), 0
    else:
        guests = guests.sort_values("node")
        both, lists = np.concatenate([names, guests["node"]]), np.stack([*shard["shards"], *guests["shards"]])
        queries, starts, first = unit_rows(guests["vector"]), np.searchsorted(names, guests["via"]), n
    places, column = np.unique(lists, return_inverse=True)
    column = column.reshape(lists.shape)
    via, links = np.full((len(lists), len(places)), -1, np.int32), np.zeros(len(lists), np.int64)
    at_home = np.where(lists[:n, 0] == shard["shard"].iloc[0], shard["size"], 0).astype(float)

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(queries), 128):
            hits = graph.within(queries[at : at + 128], starts[at : at + 128], least)
            rows = first + np.arange(at, at + len(hits))
            hits &= both[rows][:, None] != names
            links[rows] = hits @ at_home
            q, v = np.nonzero(hits)
            q = rows[q]
            via[q[:, None], column[v]] = v[:, None]
            via[v[:, None], column[q]] = q[:, None]
            yield q, v

    root = both[_least_linked(len(both), pairs())]
    found = np.flatnonzero((via >= 0).any(1))
    via[np.arange(len(lists))[:, None], column] = -1
    onward = [np.flatnonzero(via[row] >= 0) for row in found]
    # Lists need the object type, also where there are none.
    shards = pd.Series([places[o] for o in onward], dtype=object)
    matches = pd.Series([both[via[row, o]] for row, o in zip(found, onward, strict=True)], dtype=object)
    return pd.DataFrame({"node": both[found], "links": links[found], "root": root[found], "shards": shards, "via": matches})


def _found_links(classes: DataFrame, least: float, shards: int, overlap: int, most_sampled: int, most_guests: int) -> DataFrame:
    """(node, links, root) parts of what the search of all classes in the united graph finds; links add up by node."""
    dealt = stored(_dealt(classes, shards, overlap, most_sampled), "dealt-vectors")
    members = dealt.select(F.explode("shards").alias("shard"), "shards", "node", "size", "vector")

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node")
        names = shard["node"].to_numpy()
        graph = pruned_graph(unit_rows(shard["vector"]).astype(np.float32))
        return pd.DataFrame({"node": names, "after": [names[g[g >= 0]] for g in graph]})

    lists = members.groupBy("shard").applyInPandas(build, "node long, after array<long>")
    united = stored(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("after"))).alias("after")), "vector-graph")
    members = members.join(united, "node")
    found = latest = stored(members.groupBy("shard").applyInPandas(lambda shard: _search(shard, None, least), FOUND), "vector-links")
    visited = members.select("node", "shard")
    while True:
        visits = latest.select("node", F.inline(F.arrays_zip("shards", "via"))).groupBy("node", F.col("shards").alias("shard")).agg(F.max("via").alias("via"))
        visits = stored(visits.join(visited, ["node", "shard"], "left_anti"), "shard-visits")
        if visits.isEmpty():
            return found.select("node", "links", "root")
        visited = visited.unionByName(visits.select("node", "shard"))
        parts = visits.groupBy("shard").agg(F.ceil(F.count("*") / most_guests).cast("long").alias("parts"))
        guests = visits.join(parts, "shard").join(dealt, "node").select(
            F.col("shard").alias("to"), F.pmod(F.xxhash64("node"), "parts").alias("part"), *(F.col(c).alias(c) for c in ("node", "via", "shards", "vector")))
        hosts = members.join(parts, "shard").select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                                                    "shards", "node", "size", "vector", "after")
        latest = stored(hosts.groupBy("shard", "part").cogroup(guests.groupBy("to", "part")).applyInPandas(
            lambda shard, asked: _search(shard, asked, least), FOUND), "vector-links")
        found = found.unionByName(latest)


def audit_recall(classes: DataFrame, links: DataFrame, least: float, queries: int = 4000) -> float:
    """Mean share of its true links that a vector with links had found, 1.0 where no vector asked has any.

    At most ``queries`` classes (node, size, vector), chosen by hash, are compared with all others. ``links`` has
    the links found (node, links), without those between equal vectors.
    """
    chosen = hashed_share(classes.select("node", "vector"), "vector", queries).orderBy(F.xxhash64("vector"), "vector").limit(queries).collect()
    if not chosen:
        return 1.0
    nodes, asked = np.array([r["node"] for r in chosen]), unit_rows([r["vector"] for r in chosen])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = np.zeros(len(nodes))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                hits = asked @ unit_rows(batch.column("vector").to_pylist()).T >= least
                hits &= nodes[:, None] != batch.column("node").to_numpy(zero_copy_only=False)
                true += hits @ batch.column("size").to_numpy(zero_copy_only=False)
        some = np.flatnonzero(true)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(true[some].astype(np.int64))], ["node", "true"])

    true = classes.select("node", "size", "vector").mapInArrow(count, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    share = true.join(links, "node", "left").agg(F.avg(F.coalesce("links", F.lit(0)) / F.col("true"))).first()[0]
    return 1.0 if share is None else share


def link_vectors(rows: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding", shard_size: int = 2000,
                 overlap: int = 6, most_sampled: int = 20_000, most_guests: int = 10_000, recall: float = 0.95) -> DataFrame:
    """One row per row of ``rows``: key, n_links, component_id, kept.

    ``n_links`` counts the other vectors found with cosine at least ``least``; ``component_id`` is the
    smallest key reachable over links. Vectors that are null, zero or hold null or non-finite
    components have no links. Equal vectors are searched once and counted as often as they occur.
    Rows that share a key, or have none, are vectors of their own and count as such; a component's smallest
    key is null only where all its keys are.

    The centres are fitted on at most ``most_sampled`` vectors; every vector is indexed and searched, in the
    shards of its ``overlap`` nearest centres, which hold about ``shard_size`` vectors each. While the audited
    share of links found stays below ``recall``, the overlap is doubled, up to all shards, and the shards grow with it.
    One task compares at most about ``most_guests`` visiting vectors with a shard; more are spread over several.
    """
    table = stored(rows.select(F.col(key).alias("id"), F.when(_is_sound(vector), F.col(vector)).alias("vector")), "vectors")
    classes = table.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    count = classes.count()
    shards = round(count * overlap / shard_size) if count > shard_size else 1
    while True:
        found = _found_links(classes, least, shards, overlap, most_sampled, most_guests)
        links = stored(found.groupBy("node").agg(F.sum("links").alias("links")), "link-counts")
        if overlap >= shards or audit_recall(classes, links, least) >= recall:
            break
        overlap *= 2

    groups = connected_components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = stored(classes.join(links, "node", "left").join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select(
        "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")), "vector-groups")
    least_keys = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    counts = stored(joined.join(least_keys, "component").select(F.col("vector").alias("same"), "n_links", "component_id"), "vector-counts")
    own = F.when(F.col("same").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return table.join(counts, F.col("vector") == F.col("same"), "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept"))
