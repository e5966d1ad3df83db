"""Freely cut documents in training sequences: every id once, gapless places, hardly any padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from squadcraft.llm.byte_tokens import byte_tokenizer
from squadcraft.llm.harmonic_packing import pack_freely, piece_lengths

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: null, empty, a special token, scripts, runs without white space or of nothing else.
ODD = [None, "", " ", "a <|endoftext|> b", "日本語 é ß  x", "x" * 50_000, " " * 50_000, "don't we'll I'M\r\n\n ok ", "\x00\x7f\x80\xad", "🎉 ٣٤ Ⅷ", "ab, " * 20_000]


def ids_of(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]


def test_fast_ids_equal_the_library():
    for text, want in zip(ODD, ids_of(ODD), strict=True):
        assert byte_tokenizer(VOCABULARY).encode(text or "").tolist() == want[:-1].tolist()


@pytest.mark.parametrize("slack", [0, 4, 50])
def test_pieces_fill_their_slots(slack):
    for length in range(1, 2048):
        cut = piece_lengths(length, 2048, slack)
        assert sum(cut) == length
        assert all(0 <= 2048 / (2048 // n) - n <= max(slack, 1) for n in cut)


def check(rows, want, room):
    """Every id lies in exactly one piece and one place; returns the share of padding."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
        part = want[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (zlib.crc32(part), len(part), len(want[r["doc_id"]])) == (r["ids_crc32"], r["length"], r["doc_tokens"])
        assert part.tolist() == r["ids"]
    assert len(by_doc) == len(want)
    for d, pieces in by_doc.items():
        pieces.sort(key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
        assert sum(r["length"] for r in pieces) == len(want[d])
    padding = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        size = sum(r["length"] for r in pieces)
        assert size <= room and [r["offset"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
        padding += 0 if size.bit_count() == 1 else room - size
    return padding / sum(map(len, want))


def test_every_id_has_one_place(spark):
    rng = np.random.default_rng(5)
    texts = [*ODD, *(" ".join(["word"] * int(n)) for n in rng.integers(0, 900, 400))]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(7)
    for room, most in ((2048, 0.01), (256, 0.03)):
        rows = pack_freely(docs, VOCABULARY, end_id=1, room=room, with_ids=True).collect()
        assert check(rows, ids_of(texts), room) < most


def test_few_documents_and_none(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None)], "doc_id string, text string")
    rows = pack_freely(docs, VOCABULARY, end_id=1).collect()
    assert sum(r["length"] for r in rows) == 5 and {r["doc_id"] for r in rows} == {None}
    assert pack_freely(docs.limit(0), VOCABULARY, end_id=1).count() == 0
