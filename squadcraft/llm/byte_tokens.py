"""Token ids of whole texts by a byte-level ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters stand
    for their own code, the characters from 256 on for the other bytes in turn."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does, several times faster."""

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        byte = _characters()
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit integers."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32)
        except ValueError:  # runs of white space too long for the fast splitter
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for each Python worker and vocabulary file."""
    return ByteTokenizer(path)
