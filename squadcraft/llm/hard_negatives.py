"""Hard negatives for contrastive training: rows of another label that lie nearly as close as a positive.

Anchors are grouped into clusters. For each cluster the candidates are sorted once by an upper bound
on their inner product with any member: with the centre at angle a from a candidate and at most b from
the members, no member lies closer to the candidate than a - b. Every member then walks that list and
stops as soon as the bound proves that nothing better can follow, so the results are exact.

The candidates never move: each task walks those of its own partition, block by block, and only the
few best rows of each anchor are shuffled. Anchors come in passes of limited size, which bounds what a
pass broadcasts however many anchors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadcraft.llm.tables import stored

#: Components stop here after scaling, so that inner products of thousands of them stay exact in double precision.
LARGEST = 1 << 20
_STEP = 1024


def whole_vectors(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """(id, label, vector): vectors scaled to whole numbers and padded with zeros to one length.

    Rows with a null key, label or vector, or with a null or non-finite component, are left out. Of rows
    with the same key the one with the smallest label, then vector, counts.
    """
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(vector, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * scale))).cast("int"))
    valid = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(sound, F.lit(False)))
    one = valid.groupBy(F.col(key).alias("id")).agg(F.min(F.struct(F.col(label).alias("label"), whole.alias("vector"))).alias("row"))
    table = stored(one.select("id", "row.*"), "whole-vectors")
    short, long = table.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if short == long:
        return table
    return table.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0), F.lit(long))), 1, long))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), len(flat) // max(1, len(vectors)))


def clusters(x: np.ndarray, members: int = 64, rounds: int = 4) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Spherical k-means: member rows, unit centre and largest angle to a member, for each cluster."""
    length = np.linalg.norm(x, axis=1, keepdims=True)
    unit = np.divide(x, length, out=np.zeros_like(x), where=length > 0)
    centres = unit[:: max(1, members)]
    for _ in range(rounds):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, np.divide(sums, size, where=size > 0, out=np.zeros_like(sums)), centres)
    nearest = np.argmax(unit @ centres.T, axis=1)
    groups = [(np.flatnonzero(nearest == c), centres[c]) for c in np.unique(nearest)]
    return [(rows, centre, float(np.arccos(np.clip(unit[rows] @ centre, -1, 1).min()))) for rows, centre in groups]


class Best:
    """The best ``count`` candidates found for each question, by score, then by smaller id."""

    def __init__(self, questions: int, count: int):
        self.scores = np.full((questions, count), -np.inf)
        self.ids = np.zeros((questions, count), np.int64)

    def offer(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer candidates ``ids`` with a score for each question; -inf where one doesn't qualify."""
        last, last_id = self.scores[questions, -1:], self.ids[questions, -1:]
        better = np.flatnonzero(((scores > last) | ((scores == last) & (scores > -np.inf) & (ids < last_id))).any(1))
        if len(better):
            chosen = questions[better]
            scores = np.concatenate([self.scores[chosen], scores[better]], 1)
            ids = np.concatenate([self.ids[chosen], np.broadcast_to(ids, (len(better), len(ids)))], 1)
            order = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
            self.scores[chosen], self.ids[chosen] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def walk(anchors: dict[str, np.ndarray], groups: list, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, best: Best,
         same_label: bool) -> None:
    """Let every anchor walk its cluster's sorted list of the candidates (ids, labels, x).

    ``anchors`` holds id, label, vector, and a range of scores low..high for each of its questions, which are numbered
    through all anchors. A member leaves the walk once the bound lies below its lows and its last best scores.
    """
    length = np.linalg.norm(x, axis=1)
    per = anchors["low"].shape[1]
    for rows, centre, widest in groups:
        angle = np.arccos(np.clip(np.divide(x @ centre, length, out=np.zeros(len(x)), where=length > 0), -1, 1))
        bound = length * np.cos(np.clip(angle - widest, 0, np.pi))
        order = np.argsort(-bound, kind="stable")
        own = np.linalg.norm(anchors["vector"][rows], axis=1)
        for at in range(0, len(order), _STEP):
            # The small surplus covers rounding in the angles; whole scores differ by one at least.
            reach = own * bound[order[at]] * (1 + 1e-9) + 1e-3
            questions = rows[:, None] * per + np.arange(per)
            need = np.maximum(anchors["low"][rows], best.scores[questions, -1]).min(1)
            going = reach >= need
            rows, own = rows[going], own[going]
            if not len(rows):
                break
            step = order[at : at + _STEP]
            scores = anchors["vector"][rows] @ x[step].T
            fits = (anchors["label"][rows, None] == labels[step]) == same_label
            fits &= anchors["id"][rows, None] != ids[step]
            scores = np.where(fits, scores, -np.inf)
            for q in range(per):
                low, high = anchors["low"][rows, q, None], anchors["high"][rows, q, None]
                best.offer(rows * per + q, np.where((scores >= low) & (scores <= high), scores, -np.inf), ids[step])


def _search(table: DataFrame, anchors: dict[str, np.ndarray], groups: list, count: int, same_label: bool) -> DataFrame:
    """(anchor, question, id, score): the best candidates of every partition for each question of each anchor."""
    shared = table.sparkSession.sparkContext.broadcast((anchors, groups))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, groups = shared.value
        per = anchors["low"].shape[1]
        best = Best(len(anchors["id"]) * per, count)
        codes = {label: i for i, label in enumerate(anchors["labels"])}
        for block in _blocks(batches):
            labels = np.array([codes.get(v, -1) for v in block["label"].to_pylist()])
            walk(anchors, groups, block["id"].to_numpy(), labels, matrix(block["vector"].combine_chunks()), best, same_label)
        question, place = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_pydict({
            "anchor": anchors["id"][question // per], "question": (question % per).astype(np.int32),
            "id": best.ids[question, place], "score": best.scores[question, place].astype(np.int64)})

    return table.mapInArrow(search, "anchor long, question int, id long, score long")


def _blocks(batches: Iterator[pa.RecordBatch], most_rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``most_rows`` rows."""
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= most_rows:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` candidates of each question with their rank."""
    order = Window.partitionBy("anchor", "question").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _anchor_pass(chosen: DataFrame) -> dict[str, np.ndarray]:
    """The anchors of one pass with their vectors; labels as numbers, and the label that each number stands for."""
    table = chosen.select("id", "label", "vector").toArrow().combine_chunks()
    labels = table["label"].combine_chunks().dictionary_encode()
    return {"id": table["id"].to_numpy(), "label": labels.indices.to_numpy(), "labels": labels.dictionary.to_pylist(),
            "vector": matrix(table["vector"].combine_chunks())}


def mine_hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: int = 256, key: str = "vec_id", label: str = "label",
                        vector: str = "embedding", most_anchors: int = 20_000) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for every anchor.

    Scores are inner products of the vectors scaled by ``scale`` and rounded down. An anchor's positives are the
    ``positives`` best other rows of its label; for each of them come the ``negatives`` best rows of other labels that
    score between ``least`` and ``most`` percent of the positive. Equal scores go by the smaller key. ``is_anchor``
    tells anchors by their key, a whole number. Rows with a null key, label or vector, or a null or non-finite
    component, take no part; repeated keys count once (see ``whole_vectors``); vectors of unequal length count as
    filled up with zeros. An anchor without a positive or a fitting negative gives no row, and so does an empty table.

    ``most_anchors`` bounds the anchors of one pass over the candidates (about, as keys are dealt by hash), and so
    what a pass broadcasts.
    """
    table = whole_vectors(rows, key, label, vector, scale)
    asking = table.where(is_anchor(F.col("id")))
    passes = max(1, -(-asking.count() // most_anchors))
    mined = []
    for turn in range(passes):
        anchors = _anchor_pass(asking.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn))
        count = len(anchors["id"])
        groups = clusters(anchors["vector"]) if count else []
        every = {**anchors, "low": np.full((count, 1), -np.inf), "high": np.full((count, 1), np.inf)}
        near = stored(_first(_search(table, every, groups, positives, same_label=True), positives), "positives")
        found = near.select("anchor", "rank", "score").toArrow()
        place = np.argsort(anchors["id"])
        at = place[np.searchsorted(anchors["id"], found["anchor"].to_numpy(), sorter=place)], found["rank"].to_numpy() - 1
        low, high = np.full((count, positives), np.inf), np.full((count, positives), -np.inf)
        score = found["score"].to_numpy()
        low[at], high[at] = -(-least * score // 100), most * score // 100
        hard = _first(_search(table, {**anchors, "low": low, "high": high}, groups, negatives, same_label=False), negatives)
        mined.append(stored(hard.join(
            near.select("anchor", (F.col("rank") - 1).alias("question"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
            ["anchor", "question"]).select(
                F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score")), "hard-negatives"))
    return reduce(DataFrame.unionByName, mined)
