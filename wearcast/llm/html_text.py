"""Main text of web pages by tag-path ratios.

A text node's path is the chain of block elements, with their classes, that
leads to it. Over a page, each path gathers how much text its nodes hold, how
much punctuation, and how much of it is link text. Running text scores high,
menus and captions low. Scores are smoothed over neighbouring nodes, so that a
heading between paragraphs counts with them, and fused per path; paths above a
share of the page's spread are content, and with them everything else in the
article or main element that holds them. On a page without such an element,
that is the smallest element around all content and the title before it; where
only the body is, it is what stands between the first and the last content.

Elements that seldom hold an article (forms, menus, footers) and containers
with a class or id that as a whole names advertising, notices or comments are
left out before the ratios are taken, unless they enclose an article or main
element or most of the page's running text: a wrapper can be named after a
part that it has. Comments and the like are still left out if the article
stands outside them. Names of headings, paragraphs, list items and tables say
nothing, nor does an id that a section of an article has from its own heading.
Scripts, buttons and selections are always left out.

Defined cases: a null page, one without markup or one without text gives what
running text there is, or an empty text; unclosed and stray tags are closed by
the next block; quotes count for nothing from the first that is never closed;
long and broken pages are read whole, in time that grows with their length; an
empty table gives an empty result. Repeated pages are extracted one by one. A
column with the name of the new one is replaced.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.texts import in_small_batches, read_corpus

TAG = re.compile(r"<(/?)([a-z][^\s/<>]*)", re.I)
TAG_END_OR_QUOTE = re.compile(r""">|=\s*(["'])""")
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
UNSHOWN = frozenset("script style noscript template textarea iframe svg math title".split())

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre section select summary
table tbody td tfoot th thead tr ul button""".split())
# Elements that a block of the same kind, or a new paragraph, closes.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
VOID = frozenset({"hr"})
LEFT_OUT = frozenset({"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"})
CONTROLS = frozenset({"button", "select"})
ARTICLES = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
LINES = HEADINGS | {"p", "pre", "li"}
# Elements whose class, id or role can tell that they stand beside the article.
CONTAINERS = frozenset({"div", "section", "header", "ul", "ol", "dl", "details", "center"})
# Parts that can be longer than the article, and hold article elements of their own.
BESIDE = frozenset("""cookie cookies consent gdpr comment comments replies reply disqus discussion respond""".split())
# Words for page parts around an article.
AROUND = BESIDE | frozenset("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promos
promotion promotions banner banners notice notices alert alerts popup popups modal modals overlay newsletter subscribe
subscription signup login nav navbar navigation menu menus breadcrumb breadcrumbs sidebar sidebars side rail footer footers
masthead topbar toolbar related recommended recommendations share sharing social widget widgets tag tags pagination pager
search complementary contentinfo skip copyright legal disclaimer""".split())
# Words that such names have besides.
FILLERS = frozenset("""site page global top bottom left right main primary secondary inner outer upper lower header box bar
wrap wrapper container block section area region list item items unit slot panel form link links button buttons text content
post posts article articles story stories news topics icons media thread policy info""".split())
PUNCTUATION = re.compile(r"[.,;:!?。，、！？…]")
THRESHOLD = 0.25


@dataclass(eq=False, slots=True)
class Element:
    """A block element; ``path`` numbers the chain of tags and names that leads to it.

    ``first`` and ``last`` are the places of the element and of the last one
    inside it. ``apart`` marks a part of the page with a small article of its
    own, such as a teaser, which does not belong to the article around it.
    """

    tag: str
    words: frozenset[str]
    parent: Element | None
    path: int
    first: int
    left_out: bool = False
    own_id: str | None = None
    last: int = 0
    has_article: bool = False
    apart: bool = False
    running: float = 0.0

    def holds(self, other: Element) -> bool:
        return self.first <= other.first <= self.last


Block = tuple[Element, str, float]


def markup(html: str) -> Iterator[tuple[str | None, str, bool, str]]:
    """Pieces of a page in order: a text, or a tag with whether it closes and its attributes."""
    at, final, quoted = 0, html.rfind(">"), True
    while at < len(html):
        start = html.find("<", at)
        if start < 0 or start > final:
            yield html[at:], "", False, ""
            return
        if start > at:
            yield html[at:start], "", False, ""
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        if html.startswith(("<!", "<?"), start):
            at = html.find(">", start) + 1
            continue
        tag = TAG.match(html, start)
        if tag is None or tag.end() > final:
            yield "<", "", False, ""
            at = start + 1
            continue
        end = tag.end()
        while quoted:
            found = TAG_END_OR_QUOTE.search(html, end)
            if found and not found[1]:
                end = found.start()
                break
            end = html.find(found[1], found.end()) + 1 if found else 0
            quoted = end > 0
        if not quoted:
            end = html.find(">", tag.end())
        name, at = tag[2].lower(), end + 1
        if name in UNSHOWN and not tag[1]:
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            at = html.find(">", close.end()) + 1 if close else 0
            at = at or len(html)
            continue
        yield None, name, bool(tag[1]), html[tag.end():end]


@lru_cache(4096)
def page_part(name: str) -> frozenset[str]:
    """The words in a class, id or role that name a part around the article, if nothing else is in it."""
    words = frozenset(w for w in re.split(r"[\W\d_]+", name.lower()) if w)
    if words <= AROUND | FILLERS:
        return words & AROUND or words & {"site", "page", "global"} and words & {"header"} or frozenset()
    return frozenset()


def slug(text: str) -> str:
    return re.sub(r"\W+", "-", text.lower()).strip("-")


def text_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """All block elements in page order, and the blocks of text: element, text, and the share of it inside links."""
    top = Element("", frozenset(), None, 0, 0)
    elements, blocks, path, parts = [top], [], [top], []
    numbers: dict[tuple[int, str], int] = {}
    open_tags: Counter[str] = Counter()
    links = linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((path[-1], text, linked / max(1, sum(map(len, parts)))))
            around = path[-1].parent
            if path[-1].tag in HEADINGS and around.own_id and around.own_id == slug(text):
                around.left_out = False
        parts.clear()
        linked = 0

    def leave() -> str:
        closed = path.pop()
        closed.last = len(elements) - 1
        open_tags[closed.tag] -= 1
        return closed.tag

    for text, tag, closes, attributes in markup(html):
        if text is not None:
            if not (open_tags["button"] or open_tags["select"]):
                parts.append(text)
                linked += len(text) if links else 0
            continue
        if tag == "a":
            links = 0 if closes else 1
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        if closes:
            if open_tags[tag]:
                flush()
                while leave() != tag:
                    pass
            continue
        flush()
        links = 0
        while tag in CLOSED_BY.get(path[-1].tag, ()):
            leave()
        if tag in VOID:
            continue
        named = [(kind.lower(), value.strip("\"'")) for kind, value in NAMES.findall(attributes)]
        in_article = open_tags["article"] + open_tags["main"]
        words, own_id = frozenset(), None
        if tag in CONTAINERS:
            by_class = frozenset().union(*[page_part(w) for kind, value in named if kind != "id" for w in value.split()])
            by_id = frozenset().union(*[page_part(value) for kind, value in named if kind == "id"])
            words = by_class | by_id
            if open_tags["article"] and by_id and not by_class and not by_id & {"comment", "comments"}:
                own_id = next(slug(value) for kind, value in named if kind == "id")
        # A header inside an article or main part holds its title; elsewhere it is the site's.
        out = tag in LEFT_OUT or bool(words) or tag == "header" and not in_article
        step = path[-1].path, " ".join([tag, *[value for _, value in named]])
        path.append(Element(tag, words, path[-1], numbers.setdefault(step, len(numbers) + 1), len(elements), out, own_id))
        elements.append(path[-1])
        open_tags[tag] += 1
    flush()
    while path:
        leave()
    return elements, without_surroundings(elements, blocks)


def anywhere_above(elements: list[Element], holds) -> list[bool]:
    """For each element, whether ``holds`` is true of it or of one around it."""
    found = []
    for element in elements:
        found.append(bool(holds(element)) or element.parent is not None and found[element.parent.first])
    return found


def without_surroundings(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks outside left-out elements, once those around an article or most of the running text are let in."""
    for element, text, linked in blocks:
        element.running += len(text) * (1 - linked)
    for element in reversed(elements[1:]):
        element.parent.running += element.running
        element.parent.has_article |= element.has_article or element.tag in ARTICLES
    whole = elements[0].running
    in_article = anywhere_above(elements, lambda e: e.tag in ARTICLES)

    def article_is_outside(part: Element, or_text: bool) -> bool:
        left_out = anywhere_above(elements, lambda e: e.left_out)
        return any(
            not part.holds(element) and not left_out[element.first]
            and (in_article[element.first] or or_text and bool(PUNCTUATION.search(text)))
            for element, text, _ in blocks)

    # Outer elements come first. Parts of one kind, such as comments, are decided together.
    decided: dict[tuple[str, frozenset[str], bool], bool] = {}
    for element in elements:
        if not element.left_out or not element.has_article and 2 * element.running <= whole:
            continue
        can_outgrow = bool(element.words & BESIDE)
        # Comments can be articles too, and a short article can have a long footer: then the article stands outside.
        # Any other element around an article is a wrapper, and so is a form with most of the text.
        if can_outgrow or not element.has_article and element.tag != "form":
            kind = element.tag, element.words, element.has_article
            if kind not in decided:
                decided[kind] = article_is_outside(element, can_outgrow and not element.has_article)
            element.left_out = decided[kind]
        else:
            element.left_out = False
        element.apart = 2 * element.running <= whole
    left_out = anywhere_above(elements, lambda e: e.left_out)
    return [block for block in blocks if not left_out[block[0].first]]


def articles_around(elements: list[Element]) -> list[Element | None]:
    """For each element, the outermost article or main element that it belongs to."""
    found: list[Element | None] = []
    for element in elements:
        around = found[element.parent.first] if element.parent else None
        found.append(None if element.apart else around or (element if element.tag in ARTICLES else None))
    return found


def smallest_around(chosen: list[Element]) -> Element | None:
    """The innermost element below the body that holds all of these, or the lines that they are."""
    held = [e.parent if e.tag in LINES else e for e in chosen]
    found, last = min(held, key=lambda e: e.first), max(held, key=lambda e: e.first)
    while not found.holds(last):
        found = found.parent
    return None if found.tag in ("", "html", "body") else found


def in_article(elements: list[Element], blocks: list[Block], content: list[bool]) -> list[bool]:
    """Which blocks belong to the article that holds the content."""
    around = articles_around(elements)
    own = [around[element.first] for element, _, _ in blocks]
    articles = {article for article, chosen in zip(own, content) if chosen and article}
    if articles:
        return [article in articles for article in own]
    places = [i for i, chosen in enumerate(content) if chosen]
    if not places:
        return content
    first, last = places[0], places[-1]
    # A linked title belongs to the text that it stands beside; elsewhere it is the site's name.
    title = next((i for i in range(first, -1, -1) if blocks[i][0].tag == "h1"
                  and (blocks[i][2] < 0.9 or blocks[i][0].parent is blocks[first][0].parent)), first)
    chosen = [blocks[i][0] for i in places]
    whole = smallest_around([blocks[title][0], *chosen]) or smallest_around(chosen)
    return [i == title or (whole.holds(element) if whole else first <= i <= last) for i, (element, _, _) in enumerate(blocks)]


def main_text(html: str | None) -> str:
    """The article's blocks, one per line."""
    elements, blocks = text_blocks(html or "")
    if not blocks:
        return ""
    # Per path: characters outside links and punctuation marks per block.
    gathered = defaultdict(lambda: [0.0, 0, 0])
    for element, text, linked in blocks:
        sums = gathered[element.path]
        sums[0] += len(text) * (1 - linked)
        sums[1] += len(PUNCTUATION.findall(text))
        sums[2] += 1
    ratio = {path: (chars / n) * (1 + marks / n) for path, (chars, marks, n) in gathered.items()}
    own = [ratio[element.path] for element, _, _ in blocks]
    smooth = [sum(own[max(0, i - 1):i + 2]) / len(own[max(0, i - 1):i + 2]) for i in range(len(own))]
    fused = defaultdict(float)
    for (element, _, _), value in zip(blocks, smooth):
        fused[element.path] += value / gathered[element.path][2]
    mean = sum(own) / len(own)
    spread = (sum((v - mean)**2 for v in own) / len(own))**0.5
    content = {path for path in ratio if (fused[path] * ratio[path])**0.5 >= THRESHOLD * min(mean, spread or mean)}
    parents = {element.parent.path for element, _, _ in blocks if element.path in content and element.parent} - {0}
    beside = anywhere_above(elements, lambda e: e.path in parents)
    inside = in_article(elements, blocks, [element.path in content for element, _, _ in blocks])
    # Outside of the article, blocks of links are menus.
    return "\n".join(
        text for belongs, (element, text, linked) in zip(inside, blocks)
        if belongs or linked < 0.9 and (element.path in content or beside[element.first]))


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in a new column."""
    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(v) for v in values], dtype=object)

    return in_small_batches(pages).withColumn(name, extract(html))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
