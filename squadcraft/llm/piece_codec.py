"""SentencePiece BPE encoding by a prefix table, and decoding.

Every prefix of a text has exactly one last token in its encoding. A token can follow another where
no merge across their border would come before the merges that build the two. So the table is filled from the left: among the
vocabulary's matches that end at a position, found by an automaton, the last token is the one that
can follow the last token before it. The ids are then read backwards from the end of the text.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from squadcraft.llm.tables import slices, text_or_empty

SPACE = "▁"
_LETTERS = re.compile(rf"[\n{SPACE}]?[^\W\d_]+")
#: A word with its leading spaces, spaces at a line's end, or a line feed with the word after it.
_UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n[^{SPACE}\n]*")


class PieceCodec:
    """Encodes like the given BPE model with byte fallback, an unchanged text and a leading space.

    No piece of such a vocabulary has a line feed, or a space after another character, so a text is
    encoded word by word, and each distinct word only once while it is remembered.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        self.library = SentencePieceProcessor(model_file=path)
        m = self.library
        plain = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self._ids = {m.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self._ids):
            raise ValueError("the vocabulary joins words")
        self._scores = {p: m.get_score(i) for p, i in self._ids.items()}
        self._bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._matches = ahocorasick.Automaton()
        for piece in self._ids:
            if self._merged(piece) == [piece]:  # others never come out of the merges
                self._matches.add_word(piece, piece)
        self._matches.make_automaton()
        self._follows: dict[tuple[str, str], bool] = {}
        self._edges: dict[int, dict[str, list[tuple[str, float]]]] = {0: {}, -1: {}}
        self._words: dict[str, tuple[int, ...]] = {}
        self._parts: dict[str, tuple[int, ...]] = {}
        self._loose = set(string.punctuation).difference(b for p in self._ids for a, b in zip(p, p[1:], strict=False) if a.isalpha())
        self._most = most_words

    def _merged(self, text: str, parts_left: int = 1) -> list[str]:
        """The merges of a short string carried out one by one, until so many parts are left or none fits."""
        parts = list(text)
        while len(parts) > parts_left:
            score, at = max((self._scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at a token's left (0) or right (-1) end while it is merged, first one
        first, each with the score of the merge that takes it up; minus infinity for the token itself."""
        found = self._edges[side].get(token)
        if found is None:
            found = [(token, -np.inf)]
            if len(token) > 1:
                inner = self._edge(self._merged(token, 2)[side], side)
                found = [*inner[:-1], (inner[-1][0], self._scores[token]), *found]
            self._edges[side][token] = found
        return found

    def _can_follow(self, before: str, token: str) -> bool:
        """Whether no merge across the border of the two comes before those that build them."""
        pair = (before, token)
        found = self._follows.get(pair)
        if found is None:
            left, right, i, j, found = self._edge(before, -1), self._edge(token, 0), 0, 0, True
            while True:
                (a, a_taken), (b, b_taken) = left[i], right[j]
                across = self._scores.get(a + b)
                # Of equal merges the leftmost comes first.
                if across is not None and across > a_taken and across >= b_taken:
                    found = False
                    break
                if i == len(left) - 1 and j == len(right) - 1:
                    break
                if a_taken >= b_taken:
                    i += 1
                else:
                    j += 1
            self._follows[pair] = found
        return found

    def tokens(self, word: str) -> list[str]:
        """The tokens of one word with its leading spaces, by the prefix table."""
        last: list[str | None] = [None] * len(word)  # None: a character outside the vocabulary
        for end, token in self._matches.iter(word):
            if last[end] is None:
                before = last[end - len(token)] if end >= len(token) else None
                if before is None or self._follows.get((before, token)) or self._can_follow(before, token):
                    last[end] = token
        out, end = [], len(word)
        while end:
            out.append(last[end - 1] or word[end - 1])
            end -= len(out[-1])
        return out[::-1]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        # Where the vocabulary never joins a letter and the mark after it, both sides are encoded alone.
        letters = _LETTERS.match(word)
        if letters and letters.end() < len(word) and word[letters.end()] in self._loose:
            return self._part_ids(letters[0]) + self._part_ids(word[letters.end() :])
        return self._part_ids(word)

    def _part_ids(self, part: str) -> tuple[int, ...]:
        found = self._parts.get(part)
        if found is None:
            ids: list[int] = []
            for token in self.tokens(part):
                known = self._ids.get(token)
                ids += [self._bytes[b] for b in token.encode()] if known is None else [known]
            found = self._parts[part] = tuple(ids)
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without begin or end ids."""
        if not text:
            return []
        if len(self._words) > self._most:
            self._words = {}
        if len(self._parts) > 2 * self._most:
            self._parts = {}
        if len(self._follows) > 4 * self._most:
            self._follows = {}
        known = self._words
        # Words are remembered without the one space before them; those after a line feed begin with it.
        lines = text.replace("\n", " \n")
        if "  " in lines or SPACE in lines or lines[0] == " " or lines[-1] == " ":
            words = [u[1:] if u[0] == SPACE else u for u in _UNITS.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = lines.split(" ")
        for word in set(words).difference(known):
            known[word] = self._word_ids(word if word[:1] == "\n" else SPACE + word)
        return list(chain.from_iterable(map(known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each Python worker and model file."""
    return PieceCodec(path)


def _encoded(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[tuple[pa.Array, list[list[int]], PieceCodec]]:
    codec = piece_codec(model_path)
    for batch in slices(batches, "text"):
        yield batch.column("id"), [[*codec.encode(t), codec.library.eos_id()] for t in batch.column("text").to_pylist()], codec


def encode_texts(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for every row: the whole text's ids and an end id; a null text has only the end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, _ in _encoded(batches, model_path):
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    rows = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    return rows.mapInArrow(encode, f"id {docs.schema[key].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", key)


def decode_ids(rows: DataFrame, model_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, text) for every row of token ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([codec.decode(i or []) for i in batch.column("ids").to_pylist()], pa.string())],
                                             ["id", "text"])

    named = rows.select(F.col(key).alias("id"), F.col(ids).alias("ids"))
    return named.mapInArrow(decode, f"id {rows.schema[key].dataType.simpleString()}, text string").withColumnRenamed("id", key)


def encoded_digests(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) for every row, to compare corpora without moving their ids.

    The digests are those of the decimal ids joined by one space, and of the decoded text in UTF-8.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, codec in _encoded(batches, model_path):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(map(len, ids), pa.int64()), pa.array([hashlib.sha256(" ".join(map(str, i)).encode()).hexdigest() for i in ids]),
                 pa.array([hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids])], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    schema = f"id {docs.schema[key].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(digest, schema).withColumnRenamed("id", key)
