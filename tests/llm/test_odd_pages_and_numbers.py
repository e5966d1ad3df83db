"""Pages and numbers as they should not be written: nothing is lost, nothing fails, nothing takes long. All made up."""

import time

import pytest

from squadcraft.llm import page_text, personal_data

TEXT = "plain words " * 25


def body(inner, rest=""):
    return page_text.extract_text(f"<body><article><h1>Title</h1><p>{TEXT}</p>{inner}</article>{rest}</body>")


def test_a_stray_quote_hides_nothing():
    assert "isn't lost" in page_text.extract_text("<img alt=Don't src=x><p>Two isn't lost</p>")
    assert page_text.extract_text("<p title=\"a > b\" class='c'>seen</p><p>it's</p>") == "seen\n\nit's"


@pytest.mark.parametrize("comments", [
    '<div id="comments"><article class="comment-body"><p>{}</p></article></div>', '<div class="sidebar"><article class="teaser"><p>{}</p></article></div>',
    '<section class="comments-area"><p>{}</p></section>', '<aside><article>{}</article></aside>'])
def test_comments_and_teasers_stay_out(comments):
    foreign = comments.format("reader words " * 40)
    assert "reader" not in body("", foreign) and body("", foreign).count("plain words") == 25
    assert "reader" not in body(foreign)
    assert "reader" not in page_text.extract_text(f"<body><div><p>{TEXT}</p><p>{TEXT}</p></div>{foreign}</body>")


@pytest.mark.parametrize("name", ['class="ad-hoc"', 'class="social"', 'id="widgets"', 'class="menu"', 'class="share"'])
def test_a_name_alone_removes_nothing_within_the_article(name):
    assert body(f"<section {name}><p>more {TEXT}</p></section>").count("plain words") == 50
    assert "elsewhere" not in body(f'<div {name}><a href="x">elsewhere one</a><a href="y">elsewhere two</a></div>')


def test_an_article_in_a_misnamed_frame_is_found():
    assert page_text.extract_text(f'<body><div class="has-sidebar"><article><p>{TEXT}</p></article></div></body>').count("plain words") == 25


@pytest.mark.parametrize("page", [
    "<b>x" * 100_000, "<div>x" * 100_000, "<a href='" * 100_000, "<p <p " * 100_000, "<li><b>" * 100_000, "</i>" * 200_000, "<div><span>y</div>" * 50_000,
    "<div class='x'><article>a</article>" * 30_000])
def test_broken_pages_take_seconds(page):
    start = time.time()
    page_text.extract_text(page)
    assert time.time() - start < 10


def test_addresses_with_many_zeros():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}.1.2.3") == [("ip", 0, 5006)]
    assert [s[0] for s in personal_data.pattern_spans(f"{zeros}256.1.2.3 0.0.0.0")] == ["ip"]


def test_a_megabyte_of_numbers_takes_seconds():
    texts = [f"call +1 (202) 555-{i:04} or 202 555 {i:04}, write to u{i}@mail.example.com, pay 4 1 1 1 {i}" for i in range(3000)]
    model = personal_data.fit_personal_data(texts)
    assert model.trees
    long, start = " ".join(texts * 5), time.time()
    known = personal_data.pattern_spans(long)
    added = personal_data.added_spans([long], [known], model)[0]
    assert len(long) > 1_000_000 and len(known) >= 30_000 and time.time() - start < 40
    spans = sorted(s[1:] for s in added)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_numbers_written_digit_by_digit_are_proposed():
    text = "call 2 0 2 5 5 5 0 1 4 3 now"
    assert (5, 24) in [(s, e) for s, e, _ in personal_data.proposals(text)]
