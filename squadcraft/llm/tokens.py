"""Token ids of whole texts by a ``tokenizers`` vocabulary, with repeated words encoded once.

The vocabulary splits texts at white space and between letters, digits and marks before it merges
characters. So equal words always get equal ids, and a text's ids are those of its words, joined.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Printable ASCII marks but for the apostrophe, which may join letters to a contraction.
_MARKS = r"!-&(-/:-@\[-`{-~"
_PARTS = re.compile(f"[{_LETTERS}]+|[{_MARKS}]+|[0-9]")
_PLAIN = re.compile(f"[{_LETTERS}{_MARKS}0-9]*")


class WordTokenizer:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str, most_words: int = 400_000):
        """``most_words``: the memory of words seen is emptied beyond this number."""
        self._whole = Tokenizer.from_file(path)
        self._merges = self._whole.model
        # The vocabulary's merges run over bytes, each written as a character of its own.
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
        self._as_bytes = str.maketrans({c: byte_level.pre_tokenize_str(c)[0][0] for c in letters})
        self._special = re.compile("|".join(re.escape(t.content) for t in self._whole.get_added_tokens_decoder().values()) or "(?!)")
        self._most = most_words
        self._words: dict[str, bytes] = {"": b""}
        self._parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        """Ids of a lower-cased run of letters or marks, or of a digit."""
        found = self._parts.get(part)
        if found is None:
            ids = [t.id for t in self._merges.tokenize(part if part.isascii() else part.translate(self._as_bytes))]
            found = self._parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._part(word.lower())
        if _PLAIN.fullmatch(word) and not self._special.search(word):
            return b"".join([self._part(p) for p in _PARTS.findall(word.lower())])
        ids = self._whole.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self._words) > self._most:
            self._words = {"": b""}
        if len(self._parts) > 1.5 * self._most:
            self._parts = {}
        words, known = text.replace("\n", " ").split(" "), self._words
        for word in set(words).difference(known):
            known[word] = self._encode_word(word)
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker and vocabulary file."""
    return WordTokenizer(path)
