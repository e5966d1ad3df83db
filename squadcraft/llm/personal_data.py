"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the plainly written cases, and those always count. Beyond them, generous
generators propose spans that may overlap: every stretch of neighbouring digit groups,
and addresses with a spelt-out ``at`` and ``dot``. Boosted trees judge each proposal by its format
and surroundings, and a threshold calibrated on unseen texts selects further redactions. That finds,
for instance, two numbers side by side, which a pattern takes for one, or a phone number without
its country code.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.llm.boosting import BoostedTrees
from squadcraft.llm.tables import hashed_share, slices, text_or_empty

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that began inside a number could as well begin at its first digit, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_GROUP = re.compile(r"[0-9]+")
_RUN = re.compile(r"[0-9][0-9().\x20-]*[0-9]")
_SPELT = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[]? ?(?:at|AT|@) ?[)\]]? ?[\w-]{1,63}(?: ?[(\[]? ?(?:dot|DOT|\.) ?[)\]]? ?[\w-]{2,63}){1,4}(?!\w)")
#: Most digits of a number that is proposed; longer ones of these kinds don't exist.
_MOST_DIGITS = 19
#: Fewest digits of a selected proposal of each kind.
_LEAST_DIGITS = {"email": 0, "ip": 4, "card": 14, "phone": 8}


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and non-overlapping for each kind; failing ones are dropped.

    Runs in time proportional to the text, also for very long runs of one kind of character.
    """
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def proposals(text: str) -> Iterator[tuple[int, int, list[float]]]:
    """Possible spans outside the plain patterns: start, end, features."""
    for run in _RUN.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            lead = start
            while lead and text[lead - 1] in "(+" and start - lead < 2:
                lead -= 1
            before = text[lead - 1] if lead else " "
            if before.isalpha():
                continue
            for j in range(i, len(groups)):
                end = groups[j][1]
                sizes = [e - s for s, e in groups[i : j + 1]]
                if sum(sizes) > _MOST_DIGITS:
                    break
                after = text[end] if end < len(text) else " "
                if sum(sizes) >= 7 and not after.isalpha():
                    yield lead, end, _number_features(text, lead, end, sizes, i == 0, before, after)
    if "@" in text or " dot " in text.lower() or "dot)" in text.lower() or "dot]" in text.lower():
        for m in _SPELT.finditer(text):
            yield *m.span(), _address_features(m[0])


def _number_features(text: str, start: int, end: int, sizes: list[int], first: bool, before: str, after: str) -> list[float]:
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    parts = span.split(".")
    quad = len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)
    return [0, len(digits), len(sizes), sizes[0], sizes[-1], max(sizes), "+" in span, span.count("("), span.count("."), span.count("-"),
            span.count(" "), passes_luhn(digits), quad, first, before in " \n\t", after in " \n\t,.", 0, 0]


def _address_features(span: str) -> list[float]:
    lower = span.lower()
    return [1, *[0] * 13, any(c in lower for c in "(["), " at " in lower, "dot" in lower, len(re.split(r"[^a-z]+", lower.rstrip(")] "))[-1])]


@dataclass
class PersonalDataModel:
    """One set of trees and one threshold for each kind; a kind without examples has none."""

    trees: dict[str, BoostedTrees]
    thresholds: dict[str, float]


def _examples(text: str) -> Iterator[tuple[list[float], str]]:
    """Features and kind ("" for none) of the proposals of a text, labelled by the fixed patterns."""
    known = {(s, e): kind for kind, s, e in pattern_spans(text)}
    for start, end, features in proposals(text):
        kind = known.get((start, end), "")
        yield features, kind
        if kind == "phone" and features[2] > 2:
            # The same number as written within its country.
            code, rest = text[start:end].split(" ", 1) if " " in text[start:end] else ("", "")
            for s, e, inner in proposals(f" {rest} ") if code else ():
                yield inner, "phone" if e - s == len(rest) else ""
    for (start, end), kind in known.items():
        if kind == "email":
            name, host = text[start:end].split("@")
            for form in (f"{name} at {host.replace('.', ' dot ')}", f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host.replace('.', '[dot]')}"):
                yield _address_features(form), "email"
            yield _address_features(f"{name} at {host.split('.')[0]}. {host.split('.')[1]}"), ""
            yield _address_features(f"{name} at the dot there"), ""


def fit_personal_data(texts: list[str], precision: float = 0.98) -> PersonalDataModel:
    """Train on texts; every fourth is held back to set the thresholds.

    A kind's threshold is the lowest at which at least ``precision`` of the selected held-back
    proposals are right.
    """
    rows = [(features, kind, i % 4 == 3) for i, text in enumerate(texts) for features, kind in _examples(text)]
    model = PersonalDataModel({}, {})
    if not rows:
        return model
    x, kinds, held = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    for kind in KINDS:
        y = (kinds == kind).astype(float)
        if min(y[~held].sum(), y[held].sum()) < 5:
            continue
        trees = BoostedTrees().fit(x[~held], y[~held])
        p = trees.predict(x[held])
        order = np.argsort(-p, kind="stable")
        right = np.cumsum(y[held][order]) / np.arange(1, len(p) + 1)
        good = np.flatnonzero((right >= precision) & (p[order] >= 0.5))
        if len(good):
            model.trees[kind], model.thresholds[kind] = trees, float(p[order][good[-1]])
    return model


def train_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", most_texts: int = 4000) -> PersonalDataModel:
    """Fit on the texts of at most ``most_texts`` documents that hold a digit, chosen by a hash of the key."""
    # Many texts hold no number, so more are looked at than are taken.
    rows = hashed_share(docs, key, 3 * most_texts).select(F.xxhash64(key).alias("rank"), text_or_empty(text).alias("text"))
    chosen = rows.where(F.col("text").rlike("[0-9]{3}")).orderBy("rank", "text").limit(most_texts)
    return fit_personal_data([r["text"] for r in chosen.collect()])


class _Taken:
    """Places in a text that spans cover; finds in logarithmic time whether a new span meets any."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((s, e) for _, s, e in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end) - 1
        return at >= 0 and self.ends[at] > start

    def add(self, start: int, end: int) -> None:
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def added_spans(texts: list[str], known: list[list[Span]], model: PersonalDataModel) -> list[list[Span]]:
    """For each text the selected proposals that overlap no known span nor a likelier proposal."""
    owner, places, features = [], [], []
    taken = [_Taken(spans) for spans in known]
    for i, text in enumerate(texts):
        for start, end, f in proposals(text):
            if not taken[i].meets(start, end):
                owner.append(i)
                places.append((start, end))
                features.append(f)
    out: list[list[Span]] = [[] for _ in texts]
    if not features or not model.trees:
        return out
    x = np.array(features, float)
    chances = {kind: trees.predict(x) for kind, trees in model.trees.items()}
    picks = [(-p, owner[n], *places[n], kind) for kind, ps in chances.items() for n, p in enumerate(ps)
             if p >= model.thresholds[kind] and features[n][1] >= _LEAST_DIGITS[kind]]
    for _, i, start, end, kind in sorted(picks, key=lambda c: (c[0], c[2] - c[3], c)):
        if not taken[i].meets(start, end):
            taken[i].add(start, end)
            out[i].append((kind, start, end))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def _map_texts(docs: DataFrame, model: PersonalDataModel, text: str, columns: list[str], of_texts, schema: str) -> DataFrame:
    """Add what ``of_texts(texts, pattern spans, added spans)`` returns, a list of arrays, to the given columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            made = of_texts(texts, base, added_spans(texts, base, shared.value), batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *made], [*columns, *(c.split()[0] for c in schema.split(", "))])

    return docs.mapInArrow(scan, ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns), schema]))


def find_personal_data(docs: DataFrame, model: PersonalDataModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and ``base_sha256`` (over the listed spans) are those of the fixed patterns; ``spans``
    lists all, as kind:start:end in code points with the end exclusive. A null text is empty.
    """

    def listed(texts, base, added, batch):
        counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS]
        return [*counts, pa.array([hashlib.sha256(_listed(s).encode()).hexdigest() for s in base]),
                pa.array([_listed(b + a) for b, a in zip(base, added, strict=True)])]

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return _map_texts(rows, model, "text", ["id"], listed, schema).withColumnRenamed("id", key)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans merge."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> DataFrame:
    """``docs`` with all found spans replaced in the text; other columns and null texts are unchanged."""

    def redacted(texts, base, added, batch):
        valid = batch.column(text).is_valid().to_pylist()
        return [pa.array([redact(t, b + a) if v else None for t, b, a, v in zip(texts, base, added, valid, strict=True)], pa.string())]

    others = [c for c in docs.columns if c != text]
    return _map_texts(docs, model, text, others, redacted, f"{text} string").select(docs.columns)
