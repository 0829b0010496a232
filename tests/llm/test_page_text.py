import time

import pytest

from rentwise.llm.page_text import extract_main_text, main_text, parse

ARTICLE = "<article><h1>Title &amp; more</h1><p>One<br>two <b>th</b>ree\n\n four.</p><p>Last&nbsp;one</article>"


@pytest.mark.parametrize("html, text", [
    ("", ""),
    (f"<html><head><title>x</title></head><body><nav>menu</nav>{ARTICLE}<footer>f</footer></body>", "Title & more One two three four. Last one"),
    ("<body><header>Site</header><aside>x</aside><p>Plain <i>p</i>age</p><div class='cookie-notice'>ok</div><form>f</form>", "Plain page"),
    ("<main><div class='post'>Text<ul><li>a<li>b</ul></div><div id=comments><p>No!</p></div></main><div>Other</div>", "Text a b"),
    ("<article>a<script>if (a</b) document.write('</p>')</script>b<!-- c --> &lt;d&gt; <style>p{}</style>e</article>", "ab <d> e"),
    ("<article><p>unclosed <b>bold<p>next</b> one</article> after", "unclosed bold next one"),
    ("<p>1 < 2 and 3 > 2</p><p title=\"a > b\">x</p>", "1 < 2 and 3 > 2 x"),
    ("<article><b><div>block</div></b> tail</article>", "block tail"),
    ("<div class='has-sidebar'><article>Text</article></div>", "Text"),
    ("<div class='sidebar'><div id=menu><article>Text</article></div></div><div class=menu>x</div>", "Text"),
    ("<form><div class=modal><main>Text</main></div></form><article>Teaser</article>", "Text Teaser"),
    ("<article>Text</article><div class=related><article>A longer teaser</article></div>", "Text"),
    ("<article class=social>Text</article>", "Text"),
    ("<article>Text<article class=comment>No!</article></article><article class=promo>x</article>", "Text"),
    ("<p>Page</p><aside><article>Teaser</article></aside>", "Page"),
    ("<article><section id='social-history'>a</section><h2 id='related-work'>b</h2><h2 id=search>c</h2><div class='comment-list'>d</div></article>", "a b c"),
    ("<article><section aria-label='Related work'>a</section><div class='post share-buttons'>b</div></article>", "a"),
    ("<article><p class=it's>it's</p><p title = 'a > b' data-x=>b</p><a href=/x?a=1&b='2'>c</a></article>", "it's b c"),
    ("<article><p>a</p><p title=\"never ended>b</p></article>", "a b"),
    ("<p>a <b", "a <b"),
    *((f"<article>Text<div class={name}>x</div></article>", "Text") for name in (
        "user-comments", "comment-section", "commentlist", "top-menu", "left-sidebar", "ad-slot", "cookie-banner-wrapper", "userComments")),
    *((f"<article>Text<div class={name}>x</div></article>", "Text x") for name in (
        "has-sidebar", "related-work", "market-share", "with-comments", "shadow", "roadmap", "wrapper")),
])
def test_main_text(html, text):
    assert main_text(parse(html)) == text


def test_deep_and_long_pages():
    assert main_text(parse("<div>" * 20_000 + "deep")) == "deep"
    assert main_text(parse("<p>" + "word " * 300_000)).count("word") == 300_000


@pytest.mark.parametrize("part", ["<a ", "<div><b>x</b>", "<a b=\"", "</", "<div></p></i>", "<p><button><div>", "<li><ul><b>", "<!", "<![", "<x='"])
def test_parsing_time_grows_with_the_length(part):
    """Odd markup, repeated; a cost that grew with the square of the length would take minutes here."""
    before = time.process_time()
    parse(part * 40_000)
    parse(part * 40_000 + ">")
    assert time.process_time() - before < 20


def page(i, body, extra=""):
    return f"<body><div class=x><div>Welcome to the site</div><span>{i}</span></div><div><p>{body}</p></div>{extra}</body>"


def test_templates_of_a_host_are_removed(spark):
    """Pages made up for the test: the greeting recurs on one host only; copies of one page are no template."""
    rows = [(i, f"http://a.example/{i}", page(i, f"Story {i}")) for i in range(8)]
    rows += [(i, f"http://b.example/{i}", page(i, f"Story {i}")) for i in range(10, 13)]
    rows += [(i, "https://C.example:80/x", "<body><div>Copied page</div></body>") for i in range(20, 30)]
    rows += [(40, None, None), (41, None, ""), (42, "no host", "<p>text</p>")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS host", "2 AS node")
    found = {r.page_id: r for r in extract_main_text(frame).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "3 Story 3" and found[3].n_removed == 1
    assert found[11].text == "Welcome to the site 11 Story 11"
    assert found[25].text == "Copied page"
    assert (found[40].text, found[40].n_chars, found[40].url) == ("", 0, None)
    assert found[41].text == "" and found[42].text == "text"


def test_paragraphs_of_a_template_are_removed_and_quotations_stay(spark):
    """Pages made up for the test: the notice stands in every article, the quotation in 6 of 20."""
    rows = [(i, f"http://a.example/{i}", f"<article><h1>Title {i}</h1><p>Story {i} is <b>new</b></p>" + "<p>To be or not to be</p>" * (i < 6)
             + "<p>All rights <b>reserved</b></p><ul><li>Print</ul></article>") for i in range(20)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} Story {i} is new" + " To be or not to be" * (i < 6) for i in range(20)}


def test_containers_in_few_articles_of_a_large_host_stay(spark):
    """Pages made up for the test: five of 200 articles share a passage in a div, outside or inside the article element."""
    def body(i, shared):
        return (f"<article><p>Story {i}</p>{shared}</article>" if i % 2 else f"<div><p>Story {i}</p></div>{shared}") + "<div>All rights reserved</div>"

    rows = [(i, f"http://a.example/{i}", body(i, "<div><p>Quoted passage</p></div>" * (i < 10))) for i in range(200)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}" + " Quoted passage" * (i < 10) for i in range(200)}


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
