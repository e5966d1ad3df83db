"""Tokens, packing, page text, URL verdicts, personal data and toxicity on small made-up rows."""

import os
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from squadcraft.llm import key_index, packing, page_text, personal_data, piece_codec, token_store, toxicity, url_filter
from squadcraft.session import new_run_dir

TEXTS = ["Hello, world! It's 12.5e-7 don't", None, "", "  two  spaces \n\n and lines ", "x" * 5000, "word " * 6000, "Ünï ß É é ﬁ Σίσυφος 日本 🎉",
         "<|endoftext|> </s> ▁ \x00 \x1c", "Hello, world!"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, id string")


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return {i * 3: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def crc(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_token_store_round_trip(spark, docs, ids):
    path = new_run_dir(spark, "tokens")
    token_store.write_token_store(docs, path, vocabulary("word_bpe_49k.json"), end_id=2)
    start = 0
    for row in token_store.read_token_store(spark, path).orderBy("key").collect():
        own = [*ids[row["key"]], 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(own), crc(own))
        start += len(own)
    asked = spark.createDataFrame([(0,), (18,), (1,), (None,)], "doc_id long")
    assert {r["key"]: r["ids"] for r in token_store.fetch_documents(asked, path).collect()} == {0: [*ids[0], 2], 18: [*ids[18], 2]}


def test_token_store_with_repeated_and_missing_keys(spark):
    path = new_run_dir(spark, "tokens")
    rows = spark.createDataFrame([(5, "a"), (5, "b"), (None, "c"), (5, "a")], "doc_id long, text string")
    token_store.write_token_store(rows, path, vocabulary("word_bpe_49k.json"), end_id=2)
    assert sorted(str(r["key"]) for r in token_store.read_token_store(spark, path).collect()) == ["5", "5", "5", "None"]


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 20_000))
    assert sorted(key_index.KeyIndex.build(keys).find(keys)) == list(range(len(keys)))
    assert len(key_index.KeyIndex.build(keys[:0]).find(keys[:3])) == 3


def test_packing_places_every_piece_once(spark, docs, ids):
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=0, room=512, with_ids=True).collect()
    for key, own in ids.items():
        pieces = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["piece"])
        assert sum((r["ids"] for r in pieces), []) == [*own, 0]
        assert all(r["length"] == 512 for r in pieces[:-1]) and all(crc(r["ids"]) == r["ids_crc32"] for r in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 512
    assert packing.pack_documents(docs.limit(0), vocabulary("word_bpe_49k.json"), end_id=0).count() == 0


def test_packing_wastes_little():
    lengths = np.random.default_rng(0).integers(1, 2049, 5000)
    sequence, _ = packing.sum_of_squares(lengths, 2048)
    assert sequence.max() + 1 <= 1.03 * lengths.sum() / 2048


def test_pieces_as_the_library_makes_them(docs):
    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    coded = piece_codec.encode_texts(docs, vocabulary("piece_bpe_32k.model"))
    found = {r["doc_id"]: r["ids"] for r in coded.collect()}
    assert found == {i * 3: [*library.encode(t or ""), library.eos_id()] for i, t in enumerate(TEXTS)}
    decoded = {r["doc_id"]: r["text"] for r in piece_codec.decode_ids(coded, vocabulary("piece_bpe_32k.model")).collect()}
    assert decoded == {k: library.decode(v) for k, v in found.items()}


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header class="top"><p>Site</p></header>
<div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav><div id="main" class="with-sidebar"><div class="sidebar"><p>Links</p></div>
<article><header><h1>Title &amp; more</h1></header><section><p>First  part with <a href="x">a link</a>.<p>Second<br>line</section>
<section><ul><li>one<li>two</ul></section><div class="comments"><p>A long comment by a reader, longer than the text</p></div><form><p>Name</form>
</article></div><footer>&copy; Site</footer></body></html>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "plain &lt;text", "x"), (5, "<p>" * 3000 + "deep", "x")],
                                  "page_id long, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_pages(pages).collect()}
    article = "Title & more\n\nFirst part with a link.\n\nSecond line\n\none\n\ntwo"
    assert found == {1: (article, len(article)), 2: ("", 0), 3: ("", 0), 4: ("plain <text", 11), 5: ("deep", 4)}


def test_page_text_of_sections_in_the_body():
    part = "<p>" + "plain words " * 25 + "</p>"
    for counts in ((3, 2), (12, 3, 3, 3)):
        page = "<body>" + "".join(f"<section><h2>Part {i}</h2>{part * n}</section>" for i, n in enumerate(counts)) + "</body>"
        assert page_text.extract_text(page).count("plain words") == 25 * sum(counts)


def test_page_text_keeps_parts_named_like_asides():
    text = "plain words " * 25
    page = (f'<article><p>{text}</p><h2 id="related-work">Related work</h2><p class="notice">{text}</p><section id="discussion"><p>{text}</p></section>'
            '<div class="related"><a href="x">Another page</a></div></article>')
    found = page_text.extract_text(page)
    assert found.count("plain words") == 75 and "Related work" in found and "Another page" not in found


def test_url_rules_and_templates(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "/x/1", "block")], "domain string, prefix string, verdict string")
    urls = ["http://A.net/en/1?q", "http://sub.a.net/de/1", "http://xa.net/en/1", "http://internet/en", None, "no url", "http://a.net#/en/", "http://b.org/y/2", "http://net"]
    learned = [f"http://b.org/x/1{i}" for i in range(40)] + ["http://b.org/x/23"]
    rows = spark.createDataFrame(list(enumerate(urls + learned)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(rows, rules).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("a.net", "/en/1", "a.net/en/", "allow"), ("sub.a.net", "/de/1", "net/", "block"), ("xa.net", "/en/1", "net/", "block"),
        ("internet", "/en", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "", None, "allow"),
        ("b.org", "/y/2", None, "allow"), ("net", "", None, "allow")]
    assert found[len(urls) + 40] == ("b.org", "/x/23", None, "block")


def test_patterns_match_plain_expressions():
    """The numbers and addresses are made up for the test."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for text in ["a@@b.c x@y.z@w.v.u", "1.2.3.4.5.6.7.8 0001.2.3.4", "+1 (202) 555-0143 and +44 20 7946 0958", "@a.b a@.b a@b a@b.c..d", ""]:
        found = personal_data.pattern_spans(text)
        for kind, expression in plain.items():
            assert [s[1:] for s in found if s[0] == kind] == [m.span() for m in re.finditer(expression, text)]
    assert personal_data.pattern_spans("4111 1111-1111 1111 or 4111111111111112") == [("card", 0, 19)]


def test_added_spans_and_redaction(spark):
    """Made-up contacts: side by side, two numbers fail the pattern; the trained model finds them."""
    rng = np.random.default_rng(0)
    phone = [f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}" for _ in range(300)]
    texts = [f"call {p} or write to user{i}@mail.example.com about {rng.integers(10**9, 10**10)} units" for i, p in enumerate(phone)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, f"{phone[0]} {phone[1]}", f"{phone[2]} 4711081512345678", None])], "doc_id long, text string")
    model = personal_data.train_personal_data(rows)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(rows, model).collect()}
    assert (found[5]["n_phone"], found[5]["n_email"]) == (1, 1) and found[302]["spans"] == ""
    assert found[301]["n_phone"] == 0 and found[301]["spans"].startswith("phone:0:17")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(rows, model).collect()}
    assert clean[302] is None and clean[5].startswith("call <phone> or write to <email> about ")


def test_toxicity_on_held_out_texts(spark):
    """Made-up sentences; the insult comes with endings and inserted marks that training never saw."""
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("aeiounrst"), rng.integers(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choice(words, 30)) for _ in range(600)]
    labels = [int(i % 5 == 0) for i in range(600)]
    texts = [f"{t} blockhead{'s' * (i % 3 == 0)} {t[:40]}" if y else t for i, (t, y) in enumerate(zip(texts, labels, strict=True))]
    model = toxicity.fit_toxicity(texts[:400], labels[:400])
    rows = spark.createDataFrame(list(enumerate([*texts[400:], "you bl.ockhe.ad!", None, "", "b l o c k h e a d"])), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(rows, model).collect()}
    assert np.mean([(score[i] >= 0.3) == labels[400 + i] for i in range(200)]) > 0.97
    assert score[200] >= 0.3 and score[203] >= 0.3 and max(score[201], score[202]) < 0.3
    kept = toxicity.keep_below(rows, model, 0.3)
    assert kept.schema == rows.schema and {r["doc_id"] for r in kept.collect()} == {i for i, s in score.items() if s < 0.3}
    assert toxicity.fit_toxicity([], []).probability(np.array([1.0]))[0] == pytest.approx(0.5)
