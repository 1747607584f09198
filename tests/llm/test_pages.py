"""Page text and URL rules on made-up pages."""

import random
import time

from wearcast.llm import html_text, url_rules

PARAGRAPHS = [
    "The river rose during the night, and by morning the lower garden was under water.",
    "Nobody had expected it; the last flood, as the letters show, came ninety years before.",
    "We carried the books upstairs, one shelf after another, until the house was empty.",
]


def page(body):
    return ("<!DOCTYPE html><html><head><title>T</title><style>p{color:red}</style></head><body>"
            f"<nav><ul><li><a href='/'>Home</a><li><a href='/x'>News</a></ul></nav>{body}"
            "<footer><p>&copy; 2024 Example. All rights reserved, everywhere.</p></footer></body></html>")


def test_article_without_its_surroundings():
    inner = "<h1>High water</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    around = [
        "<div class='cookie-notice'><p>We use cookies, as everyone does, to make this site work.</p></div>",
        "<aside><p>Read also: ten gardens, ten rivers, and how to tell them apart.</p></aside>",
        "<form><label>Your address, please.</label><input name=a></form>",
        "<script>if (a < b) { document.write('<p>no, not this.</p>'); }</script>",
        "<section id='comments'><div><p>Great story, thank you, I was there in 1934!</p></div></section>",
        "<div class='ad banner'>Buy now, pay later, regret never.</div><!-- <p>hidden, too.</p> -->",
        "<header><p>The Daily Example, since 1901, every day.</p></header>",
    ]
    want = "\n".join(["High water", *PARAGRAPHS])
    rng = random.Random(0)
    for _ in range(20):
        rng.shuffle(around)
        cut = rng.randint(0, len(around))
        for open_, close in (("<article>", "</article>"), ("<main>", "</main>"), ("<div class='story'>", "</div>")):
            html = page("".join(around[:cut]) + open_ + inner + close + "".join(around[cut:]))
            assert html_text.main_text(html) == want


def test_an_article_keeps_its_own_header():
    body = "<article><header class='entry-header'><h1>High water</h1></header>" + "".join(
        f"<p>{p}</p>" for p in PARAGRAPHS) + "</article>"
    assert html_text.main_text(page("<div class='site-header'><p>The Daily Example, since 1901.</p></div>" + body)) == (
        "\n".join(["High water", *PARAGRAPHS]))


def test_wrappers_named_after_their_parts():
    story = "<h1>High water</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    side = "<div class='sidebar'><p>Read also: ten gardens, ten rivers.</p></div>"
    want = "\n".join(["High water", *PARAGRAPHS])
    for open_, close in (("<div id='page' class='no-sidebar'>", "</div>"), ("<div class='has-sidebar'>", "</div>"),
                         ("<section class='elementor-widget'>", "</section>"), ("<form id='aspnetForm'>", "</form>"),
                         ("<form><div class='comments-open'>", "</div></form>")):
        for inner in (f"<article>{story}</article>", f"<main>{story}</main>", f"<div class='story'>{story}</div>"):
            assert html_text.main_text(page(open_ + inner + side + close)) == want


def test_long_comments_stay_out():
    story = "<h1>High water</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    comments = "<div id='comments'>" + "<article><p>Great story, thank you, I was there!</p></article>" * 50 + "</div>"
    for html in (f"<article>{story}</article>{comments}",
                 f"<div class='has-sidebar'><article>{story}</article>{comments}</div>",
                 f"<div class='story'>{story}</div>{comments.replace('article', 'div')}"):
        assert html_text.main_text(page(html)) == "\n".join(["High water", *PARAGRAPHS])


def test_a_page_of_comments_keeps_them_all():
    posts = "".join(f"<li id='comment-{i}' class='comment'><article><p>{p}</p></article></li>" for i, p in enumerate(PARAGRAPHS))
    assert html_text.main_text(page(f"<ol class='comments'>{posts}</ol>")) == "\n".join(PARAGRAPHS)


def test_short_parts_in_containers_of_their_own():
    title, lead = "The river rose during the night", "By our reporter"
    long = [" ".join(PARAGRAPHS * 2) for _ in range(5)]
    text = "<div class='entry-content'>" + "".join(f"<p>{p}</p>" for p in long) + "</div>"
    end = "<div class='end'><p>To be continued</p></div>"
    teaser = "<aside><article><h3>Ten gardens</h3></article></aside>"
    for html in (f"<article><header><h1>{title}</h1><p>{lead}</p></header>{text}{end}</article>",
                 f"<main><div><h1>{title}</h1><p>{lead}</p></div><article>{text}</article>{end}{teaser}</main>",
                 f"<div class='post'><div class='top'><h1>{title}</h1><p>{lead}</p></div>{text}{end}</div>"):
        assert html_text.main_text(page(html)) == "\n".join([title, lead, *long, "To be continued"])
    parted = f"{text}<div class='between'><h2>A year later</h2></div>{text.replace('entry', 'more')}"
    assert html_text.main_text(page(f"<div class='top'><h1>{title}</h1></div>{parted}")) == (
        "\n".join([title, *long, "A year later", *long]))


def test_linked_parts_of_an_article():
    parts = ["<h1><a href='/1'>High water</a></h1>", *[f"<p>{p}</p>" for p in PARAGRAPHS], "<h2><a href='/2'>Sources</a></h2>",
             "<ul><li><a href='/3'>The letters</a></li><li><a href='/4'>The map</a></li></ul>",
             "<p><a href='/5'>All that is known about the flood, in one place.</a></p>", f"<p>{PARAGRAPHS[0]}</p>"]
    want = ["High water", *PARAGRAPHS, "Sources", "The letters", "The map",
            "All that is known about the flood, in one place.", PARAGRAPHS[0]]
    for open_, close in (("<article>", "</article>"), ("<main>", "</main>"), ("<div class='story'>", "</div>"), ("", "")):
        html = page("<ul><li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul>" + open_ + "".join(parts) + close)
        assert html_text.main_text(html) == "\n".join(want)


def test_names_of_an_article_s_own_parts_say_nothing():
    parts = ["<h2 id='related-work'>Related work</h2>", "<h2 id='search'>Search</h2>",
             "<h2 id='comments-on-the-method'>Comments on the method</h2>", f"<p id='legal-1'>{PARAGRAPHS[0]}</p>",
             f"<section id='discussion'><h2>Discussion</h2><p>{PARAGRAPHS[1]}</p></section>",
             f"<div class='side-by-side'><p>{PARAGRAPHS[2]}</p></div>",
             "<table class='alert-levels'><tr><td>Red, above four metres.</td></tr></table>",
             "<ul><li class='notice'>Mind the step.</li></ul>"]
    want = ["Related work", "Search", "Comments on the method", PARAGRAPHS[0], "Discussion", PARAGRAPHS[1], PARAGRAPHS[2],
            "Red, above four metres.", "Mind the step."]
    comments = "<section id='comments'><h2>Comments</h2><p>Great story, thank you, I was there!</p></section>"
    around = "<div class='related-posts'><p>Ten gardens, ten rivers.</p></div>"
    for end in ("", comments, around):
        assert html_text.main_text(page(f"<article>{''.join(parts)}{end}</article>")) == "\n".join(want)


def test_broken_pages_take_time_in_proportion():
    """A megabyte of each would take hours if every tag looked through the rest of the page."""
    began = time.monotonic()
    for broken in ('<a "' * 250_000, "<div>x" * 170_000, '<a b=">"' * 120_000 + '<a b="', "<div>" * 100_000 + "</p>x" * 100_000,
                   "<div class='comments'><article>x, y.</article>" * 20_000, "<!--" * 250_000, "<script>" * 120_000):
        html_text.main_text(broken)
    assert time.monotonic() - began < 60
    assert html_text.main_text('<p title="never closed>One, two.</p><p>Three, four.</p>') == "One, two.\nThree, four."


def test_white_space_references_and_unclosed_tags():
    html = page("<article><p>Fish &amp; chips,\n  <b>fried</b>&nbsp;twice<br>a day &#8212; no more.<p>And 1 < 2, "
                "which is <i>quite</i> certain.<ul><li>one thing, then<li>another thing.</ul></article>")
    assert html_text.main_text(html).split("\n") == [
        "Fish & chips, fried twice a day — no more.", "And 1 < 2, which is quite certain.",
        "one thing, then", "another thing."]


def test_odd_pages(spark):
    plain = "Just text, with no markup at all."
    long = page("<article>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS * 3000) + "</article>")
    rows = [(1, None), (2, ""), (3, plain), (4, "<p>"), (5, "<<<>>"), (6, long), (6, long), (None, "<script>x")]
    pages = spark.createDataFrame([(i, h, "kept") for i, h in rows], "page_id long, html string, path string")
    got = [(r.page_id, r.text) for r in html_text.extract_text(pages).collect()]
    assert got[:4] == [(1, ""), (2, ""), (3, plain), (4, "")]
    assert got[5] == got[6] == (6, "\n".join(PARAGRAPHS * 3000))
    assert got[7] == (None, "")
    assert html_text.extract_text(pages.limit(0)).count() == 0


def plain_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules
            if (h == "" or host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_match_plain_python(spark):
    rng = random.Random(12)
    labels, paths = ["a", "b", "example", "net", "org", "É"], ["", "/", "/en/", "/en/x", "/de"]
    host = lambda: ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))
    places = {(host(), rng.choice(paths)) for _ in range(60)} | {("", "/en/"), ("", "/de")}
    rules = [(rng.choice(["allow", "block"]), h, p) for h, p in sorted(places)]
    urls = [None, "", "no scheme", "http://", "x://A.NET?q=http://b", "http://a/b?c#d", "http://É.Net/en/"]
    urls += [f"http://{host()}{rng.choice(paths)}{rng.choice(['', '?a=/en/', '#x', 'more'])}" for _ in range(400)]
    urls += [urls[-1]] * 300
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    told = spark.createDataFrame(rules, "verdict string, host string, path string")
    rows = url_rules.judge_urls(table, told, slices=5).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == plain_verdict(urls[row.page_id], rules)
    assert url_rules.judge_urls(table.limit(0), told).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(table, told.limit(0)).collect()} == {"allow"}
