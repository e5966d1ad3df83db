"""The main text of web pages by composite text density.

For every element of the page the characters per tag are computed and adjusted for links: text
within links lowers an element's density, plain text raises it. The densities of an element's
children add up to its density sum, and the element with the largest sum is the core of the
article. The density of the body sets a threshold: the core's highest ancestor that reaches it is
extracted. So is every other subtree with as much plain text per tag as the body, with the heading
before it; density itself grows with size and would leave out shorter sections.

Elements that say themselves that they are not the article (menus, forms, adverts, comments and so
on, by name, role or class) are left out before densities are computed. Names that articles use for
their own parts as well, such as discussion or notice, count only where most of the text is links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from squadcraft.llm.tables import slices

#: A quote opens a value only straight after the equals sign; anywhere else it is a character like others.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.S)
_NAMING = re.compile(r"\b(class|id|role|style|aria-hidden)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|(?<=\s)(hidden)(?=[\s/]|$)", re.I)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp noembed".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ASIDE = frozenset("head nav footer aside form button select menu dialog svg canvas object audio video map".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr
    popup modal overlay newsletter subscribe sidebar sidebars widget widgets menu menus nav navbar navigation breadcrumb
    breadcrumbs footer comments commentlist respond disqus sharing social login signup pagination pager toolbar""".split())
DOUBTFUL_NAMES = frozenset("notice notices alert comment discussion replies related recommended share search promotion".split())
#: Names, or first parts of them, that hold reader comments or a sidebar wherever they stand.
FIRM_NAMES = frozenset("comments commentlist respond disqus sidebar sidebars".split())
#: Within the article only these full names remove text; other names of the first list are doubtful there.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsored promo newsletter pagination breadcrumb breadcrumbs".split())
#: Full names that leave no doubt.
ASIDE_PHRASES = frozenset("""comment-list comment-form comment-thread related-posts related-articles related-links share-buttons share-bar search-form
    search-box search-bar""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Element:
    __slots__ = ("tag", "parent", "children", "aside", "doubtful", "in_article", "firm", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        self.tag, self.parent, self.children = tag, parent, []
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        names = _NAMING.findall(attributes)
        self.aside = _is_aside(tag, names, self.in_article)
        self.doubtful = not self.aside and _is_doubtful(tag, names, self.in_article)
        self.firm = parent is not None and parent.firm or self.aside and (tag in ASIDE or any(map(_is_firm, _tokens(names))))


def _tokens(names: list[tuple[str, ...]]) -> list[str]:
    """The classes and the id of an element."""
    return [token for name, *values, _ in names if name.lower() in ("class", "id") for token in "".join(values).lower().split()]


def _is_firm(token: str) -> bool:
    first = _WORD.match(token)
    return first is not None and first[0] in FIRM_NAMES


def _is_aside(tag: str, names: list[tuple[str, ...]], in_article: bool) -> bool:
    if tag in ASIDE:
        return True
    if tag == "header":
        return not in_article
    if tag in ("html", "body", "article", "main", "h1") or in_article and tag in HEADINGS:
        return False
    for name, *values, hidden in names:
        value = "".join(values).lower()
        if hidden or name.lower() == "aria-hidden" and value == "true" or name.lower() == "style" and "display:none" in value.replace(" ", ""):
            return True
        if name.lower() == "role" and value in ASIDE_ROLES:
            return True
    tokens = _tokens(names)
    if not ASIDE_PHRASES.isdisjoint(tokens) or any(map(_is_firm, tokens)):
        return True
    if in_article:
        return not ADVERT_NAMES.isdisjoint(tokens)
    return any("header" in t or not ASIDE_NAMES.isdisjoint(_WORD.findall(t)) for t in tokens)


def _is_doubtful(tag: str, names: list[tuple[str, ...]], in_article: bool) -> bool:
    doubtful = DOUBTFUL_NAMES | ASIDE_NAMES if in_article else DOUBTFUL_NAMES
    return tag not in HEADINGS and any(not doubtful.isdisjoint(_WORD.findall(t)) for t in _tokens(names))


def parse(page: str) -> Element:
    """The page as a tree of elements and strings; unclosed and stray tags are mended as browsers do."""
    root = Element("html", None)
    stack, at = [root], 0
    count: Counter[str] = Counter()  # open elements by tag, so that no tag is looked for in vain
    last = page.rfind(">") + 1
    while m := _MARKUP.search(page, at, last):
        if m.start() > at:
            stack[-1].children.append(page[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            while count[tag]:
                closed = stack.pop().tag
                count[closed] -= 1
                if closed == tag:
                    break
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in ("html", "body"):
            continue
        ends = ENDS.get(tag, {"p"} if tag in BLOCKS else ())
        for depth in range(len(stack) - 1, 0, -1) if any(count[t] for t in ends) else ():
            if stack[depth].tag in ends:
                count.subtract(x.tag for x in stack[depth:])
                del stack[depth:]
                break
            if stack[depth].tag in BLOCKS and stack[depth].tag not in ("p", "li", "td", "th", "dt", "dd"):
                break
        element = Element(tag, stack[-1], m[3])
        stack[-1].children.append(element)
        if tag not in VOID and not m[3].endswith("/"):
            stack.append(element)
            count[tag] += 1
    stack[-1].children.append(page[at:])
    return root


def _in_order(root: Element) -> list[Element]:
    """All elements outside asides, parents first."""
    found, at = [root], 0
    while at < len(found):
        found += [c for c in found[at].children if isinstance(c, Element) and not c.aside]
        at += 1
    return found


def _text_length(element: Element) -> int:
    length, stack = 0, [element]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            length += len(x)
        else:
            stack += x.children
    return length


def _rescue_article(root: Element) -> None:
    """Elements named like an aside that hold the article itself are none.

    The article is the longest one outside comments and sidebars, which often mark up their entries as articles too.
    """
    stack, articles = [root], []
    while stack:
        x = stack.pop()
        if x.tag in ("article", "main"):
            articles += [] if x.firm else [x]
            continue
        stack += [c for c in reversed(x.children) if isinstance(c, Element)]
    x = max(articles, key=_text_length, default=None)
    while x is not None:
        x.aside, x = False, x.parent


def _measure(elements: list[Element]) -> None:
    for x in reversed(elements):
        inner = [c for c in x.children if isinstance(c, Element) and not c.aside]
        x.chars = sum(len(c.strip()) for c in x.children if isinstance(c, str)) + sum(c.chars for c in inner)
        x.tags = len(inner) + sum(c.tags for c in inner)
        x.link_chars = x.chars if x.tag == "a" else sum(c.link_chars for c in inner)
        x.link_tags = sum(c.link_tags + (c.tag == "a") for c in inner)
    body = elements[0]
    share = body.link_chars / max(1, body.chars)
    for x in elements:
        plain, links = max(1, x.chars - x.link_chars), max(1, x.link_chars)
        base = log(x.chars / plain * x.link_chars + share * x.chars + e)
        x.density = x.chars / max(1, x.tags) * log(max(1.0, x.chars / links * max(1, x.tags) / max(1, x.link_tags))) / base if x.chars else 0.0
    for x in elements:
        x.total = sum(c.density for c in x.children if isinstance(c, Element) and not c.aside)


def main_elements(root: Element) -> list[Element]:
    """The subtrees that make up the article, in page order."""
    _rescue_article(root)
    elements = _in_order(root)
    _measure(elements)
    if linked := [x for x in elements if x.doubtful and x.tag not in ("article", "main") and 2 * x.link_chars > x.chars]:
        for x in linked:
            x.aside = True
        elements = _in_order(root)
        _measure(elements)
    core = max(elements, key=lambda x: x.total)
    best, x = core, core
    while x.parent is not None:
        if x.density >= root.density:
            best = x
        x = x.parent
    if best is root:
        return [root]
    least = _plain_share(root)
    found, stack = [], [(root, False)]
    while stack:
        x, kept = stack.pop()
        if kept:
            found.append(x)
            continue
        inner = [c for c in x.children if isinstance(c, Element) and not c.aside]
        keep = [c is best or c.chars > 0 and _plain_share(c) >= least for c in inner]
        leads = [c.tag in HEADINGS and after for c, after in zip(inner, [*keep[1:], False], strict=True)]
        stack += [(c, k or lead) for c, k, lead in zip(inner, keep, leads, strict=True)][::-1]
    return found


def _plain_share(x: Element) -> float:
    """Characters outside links for each tag, the element's own included."""
    return (x.chars - x.link_chars) / (x.tags + 1)


def blocks(element: Element) -> list[str]:
    """The texts between block boundaries, white space collapsed, empty ones left out."""
    parts: list[str] = []
    stack: list[Element | str] = [element]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            parts.append(html.unescape(x) if "&" in x else x)
        elif not x.aside or x is element:
            edge = "\0" if x.tag in BLOCKS else " " if x.tag == "br" else ""
            parts.append(edge)
            stack += [edge, *reversed(x.children)]
    return [b for b in (" ".join(p.split()) for p in "".join(parts).split("\0")) if b]


def extract_text(page: str | None) -> str:
    """The main text: blocks in page order joined by an empty line; empty for a null or empty page."""
    return "\n\n".join(b for x in main_elements(parse(page.replace("\0", " "))) for b in blocks(x)) if page else ""


def extract_pages(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with the html column replaced by ``text`` and ``n_chars``, its length in code points."""
    others = [c for c in pages.columns if c not in (page, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, page):
            texts = [extract_text(p) for p in batch.column(page).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*others, "text", "n_chars"])

    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others), "text string", "n_chars long"])
    return pages.select(*others, page).mapInArrow(extract, schema)
