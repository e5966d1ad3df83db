"""Toxicity scores of texts by a string-kernel support vector machine.

Words are compared by the characters they share in order, gaps allowed: the kernel counts common
subsequences of three characters and discounts each by the length it spans. So an insult with
inserted marks, doubled letters or another ending stays close to the insult. The Nyström method
turns the kernel into a few hundred features, its values for landmark words, on which a linear
support vector machine is trained.

Training takes labelled texts as bags of words: every word of a clean text is clean, and of a toxic
text the telling words are toxic or, where there is none, its worst word, found anew after each fit.
A text's score is that of its worst word, as a probability. An insult or threat made only of
everyday words is not recognised.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.llm.tables import hashed_share, slices, text_or_empty

#: Decay for each character that a common subsequence spans, and the most it may span.
DECAY, SPAN = 0.6, 6
#: Words longer than this are compared by overlapping windows of this length.
WINDOW = 24
_STEPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
_WEIGHTS = np.array([DECAY ** (k + 1) for _, k in _STEPS], np.float32)
#: Code of characters that only count as a gap.
GAP = 63
#: Marks and digits around a word say nothing about it.
_RIM = " \t\r\v\f.,;:!?\"'()[]{}<>|#$%&*+-=/\\_~^`0123456789«»¿¡…“”‘’"
#: Words spelt out with spaces between their letters.
_SPELT = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")


def words_of(text: str) -> list[str]:
    """The white-space separated words, lower-cased, and words spelt out letter by letter."""
    text = text.lower()
    return text.split() + [w.replace(" ", "") for w in _SPELT.findall(text)]


def _codes(words: list[str], length: int) -> np.ndarray:
    """Characters as numbers below 64: 0 and 62 for the word's ends, 1-26 for a-z, 63 for ASCII marks
    and digits, which the kernel skips as gaps, and 35 codes that all other characters share."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), length)
    codes = np.where((points >= 97) & (points <= 122), points - 96, np.where(points < 128, GAP, 27 + points % 35))
    return np.pad(codes.astype(np.int64), ((0, 0), (1, 1)), constant_values=((0, 0), (0, 62)))


def subsequences(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length: ids of their three-character subsequences and unit-norm weights."""
    codes = _codes(words, length)
    if codes.shape[1] < 3:
        codes = np.concatenate([codes, np.full((len(words), 3 - codes.shape[1]), GAP)], 1)
    ids, weights = [], []
    for (j, k), weight in zip(_STEPS, _WEIGHTS, strict=True):
        n = codes.shape[1] - k
        if n > 0:
            ids.append((codes[:, :n] * 64 + codes[:, j : j + n]) * 64 + codes[:, k:])
            gap = (codes[:, :n] == GAP) | (codes[:, j : j + n] == GAP) | (codes[:, k:] == GAP)
            weights.append(np.where(gap, np.float32(0), weight))
    ids, weights = np.concatenate(ids, 1), np.concatenate(weights, 1)
    order = np.argsort(ids, axis=1)
    ids, weights = np.take_along_axis(ids, order, 1), np.take_along_axis(weights, order, 1)
    # A subsequence found several times counts once, with its summed weight.
    total = np.cumsum(weights, 1, dtype=np.float64)
    last = np.concatenate([ids[:, 1:] != ids[:, :-1], np.ones((len(ids), 1), bool)], 1)
    ends = np.maximum.accumulate(np.where(last, total, 0), 1)
    summed = np.where(last, total - np.concatenate([np.zeros((len(ids), 1)), ends[:, :-1]], 1), 0)
    norm = np.sqrt((summed**2).sum(1, keepdims=True))
    return ids, (summed / np.where(norm > 0, norm, 1)).astype(np.float32)


def _by_length(words: list[str]) -> Iterator[tuple[list[int], list[str], int]]:
    """Groups of equal length: positions in ``words``, pieces, length. Long words give several pieces."""
    groups: dict[int, tuple[list[int], list[str]]] = {}
    for i, word in enumerate(words):
        for at in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2) if len(word) > WINDOW else (0,):
            piece = word[at : at + WINDOW]
            rows, pieces = groups.setdefault(len(piece), ([], []))
            rows.append(i)
            pieces.append(piece)
    for length, (rows, pieces) in groups.items():
        for at in range(0, len(rows), 4096):
            yield rows[at : at + 4096], pieces[at : at + 4096], length


@dataclass
class ToxicityModel:
    """``weights``: the machine's weight for each subsequence; a text is toxic with probability
    1 / (1 + exp(-(slope * worst word + offset)))."""

    weights: np.ndarray
    slope: float
    offset: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), -np.inf)
        for rows, pieces, length in _by_length(words):
            ids, weights = subsequences(pieces, length)
            np.maximum.at(out, rows, (self.weights[ids] * weights).sum(1))
        return out

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


class Landmarks:
    """Kernel values between words and a fixed list of landmark words."""

    def __init__(self, words: list[str]):
        found = [(rows, *subsequences(pieces, length)) for rows, pieces, length in _by_length([w[:WINDOW] for w in words])]
        self.used = np.unique(np.concatenate([ids.ravel() for _, ids, _ in found]))
        self._row = np.zeros(64**3, np.int64)  # row 0: subsequences of no landmark
        self._row[self.used] = np.arange(1, len(self.used) + 1)
        self._table = np.zeros((len(self.used) + 1, len(words)), np.float32)
        for rows, ids, weights in found:
            np.add.at(self._table, (self._row[ids], np.array(rows)[:, None]), weights)

    def kernel(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), self._table.shape[1]), np.float32)
        for rows, pieces, length in _by_length([w[:WINDOW] for w in words]):
            ids, weights = subsequences(pieces, length)
            at = self._row[ids]
            for f in range(ids.shape[1]):
                hit = np.flatnonzero((at[:, f] > 0) & (weights[:, f] > 0))
                out[np.array(rows)[hit]] += self._table[at[hit, f]] * weights[hit, f : f + 1]
        return out

    def weights(self, by_landmark: np.ndarray) -> np.ndarray:
        """The weight of each subsequence when a word's score is ``kernel @ by_landmark``."""
        out = np.zeros(64**3, np.float32)
        out[self.used] = self._table[1:] @ by_landmark
        return out


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Squared-hinge linear machine by Newton steps; the last weight is the bias."""
    x, w = np.column_stack([x, np.ones(len(x))]).astype(np.float64), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * cost[active, None]
        new = np.linalg.solve(a.T @ x[active] + ridge * np.eye(len(w)), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_toxicity(texts: list[str], toxic: list[int], landmarks: int = 200, rounds: int = 2, background: int = 20_000) -> ToxicityModel:
    """Train on labelled texts; with one kind of label only, every text gets that label's share."""
    bags = [list({w for w in (v.strip(_RIM) for v in words_of(t)) if w}) for t in texts]
    labels = np.array(toxic, int)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bad, fine = Counter(), Counter()
    for bag, label in zip(bags, labels, strict=True):
        (bad if label else fine).update(bag)
    if not bad or not fine:
        return ToxicityModel(np.zeros(64**3, np.float32), 0.0, float(np.log(share / (1 - share))))
    n_bad, n_fine = labels.sum(), len(labels) - labels.sum()
    marked = _telling_words(bad, fine, share)
    worst = sorted(bad, key=lambda w: (w not in marked, -bad[w], w))
    common = [w for w, _ in sorted(fine.items(), key=lambda x: (-x[1], x[0]))]
    rare = np.random.default_rng(0)
    clean = common[:2000] + [common[i] for i in np.sort(rare.permutation(len(common))[:background])]
    chosen = list(dict.fromkeys([*worst[: landmarks // 2], *clean[: landmarks // 4], *clean[2000 : 2000 + landmarks // 4]]))

    marks = Landmarks(chosen)
    values, vectors = np.linalg.eigh(marks.kernel(chosen).astype(np.float64))
    keep = values > 1e-4 * values.max()
    project = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)

    toxic_bags = [bag for bag, label in zip(bags, labels, strict=True) if label and bag]
    # Words that clean texts use as well cannot be what makes a text toxic.
    own = [[w for w in bag if w not in fine] for bag in toxic_bags if marked.isdisjoint(bag)]
    open_bags = [bag for bag in own if bag]
    score: dict[str, float] = {}
    for _ in range(rounds):
        # Every telling word is an example; a text without one gives its worst word, once there is a first fit.
        witness = Counter({w: bad[w] for w in marked})
        if score or not marked:
            witness.update(max(bag, key=lambda w: (score.get(w, bad[w]), w)) for bag in open_bags)
        negative = [w for w in dict.fromkeys(clean) if w not in witness]
        x = marks.kernel([*witness, *negative]) @ project
        y = np.r_[np.ones(len(witness)), -np.ones(len(negative))]
        # Both sides weigh by the texts that hold a word, so no everyday word passes for an insult.
        cost = np.r_[[float(n) for n in witness.values()], [1.0 + fine[w] for w in negative]]
        w = _fit_svm(x, y, cost)
        model = ToxicityModel(marks.weights(project @ w[:-1]), 1.0, 0.0)
        seen = list({v for bag in bags for v in bag})
        score = dict(zip(seen, model.word_scores(seen).tolist(), strict=True))
        # Clean words that look worst join the examples of the next fit.
        clean += sorted((v for v in fine if v not in bad), key=lambda v: (-score[v], v))[:2000]
    top = np.array([max((score[w] for w in bag), default=-1.0) for bag in bags])
    model.slope, model.offset = _calibrate(top, labels)
    return model


def _telling_words(bad: Counter, fine: Counter, share: float) -> set[str]:
    """Words found in toxic texts far more often than chance allows for any of so many words."""
    found = set()
    for word, n in bad.items():
        rate = n / (n + fine[word])
        gain = n * np.log(rate / share) + (fine[word] * np.log((1 - rate) / (1 - share)) if fine[word] else 0)
        if rate > share and gain > np.log(len(bad)) + 3:
            found.add(word)
    return found


def _calibrate(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability, by Newton steps on the log likelihood with a small ridge."""
    x, w = np.column_stack([score, np.ones(len(score))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (labels - p) - 0.05 * w)
    return float(max(w[0], 0.0)), float(w[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   most_texts: int = 4000) -> ToxicityModel:
    """Fit on at most ``most_texts`` labelled documents, chosen by a hash of the key."""
    named = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = hashed_share(named, "id", most_texts + most_texts // 10).orderBy(F.xxhash64("id"), "id", "label").limit(most_texts)
    rows = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text")).join(F.broadcast(chosen), "id")
    sample = rows.toPandas().sort_values(["id", "text", "label"])
    return fit_toxicity(sample["text"].tolist(), sample["label"].tolist())


class _Scorer:
    """Scores texts in one task and remembers the scores of up to ``most_words`` words."""

    def __init__(self, model: ToxicityModel, most_words: int):
        self.model, self.most = model, most_words
        self.words: dict[str, float] = {}
        self.bare = {"": -1.0}

    def probabilities(self, texts: list[str]) -> np.ndarray:
        words = [words_of(t) for t in texts]
        if len(self.words) > self.most:
            self.words, self.bare = {}, {"": -1.0}
        new = {w: w.strip(_RIM) for w in set().union(*words).difference(self.words)}
        unseen = list(set(new.values()).difference(self.bare))
        self.bare.update(zip(unseen, self.model.word_scores(unseen).tolist(), strict=True))
        self.words.update((w, self.bare[v]) for w, v in new.items())
        return self.model.probability(np.array([max(map(self.words.__getitem__, own), default=-1.0) for own in words]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", most_words: int = 200_000) -> DataFrame:
    """(key, score) for every row: the probability that the whole text is toxic.

    A null or empty text has no worst word and gets the score of an unsuspicious one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value, most_words)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scorer.probabilities(batch.column("text").to_pylist()))], ["id", "score"])

    rows = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    return rows.mapInArrow(score, f"id {docs.schema[key].dataType.simpleString()}, score double").withColumnRenamed("id", key)


def keep_below(docs: DataFrame, model: ToxicityModel, least: float, text: str = "text", most_words: int = 200_000) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``least``; nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value, most_words)
        for batch in slices(batches, text):
            yield batch.filter(pa.array(scorer.probabilities([t or "" for t in batch.column(text).to_pylist()]) < least))

    return docs.mapInArrow(keep, docs.schema)
