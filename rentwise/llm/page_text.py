"""Main text of web pages: site templates are found by counting element subtrees per host, then removed.

A subtree (an element with all it holds) that recurs on many pages of one host belongs to the site, not to the page.
What varies from page to page but is still no article, such as a menu of related links, is known by its element or by
the names in its class, id or role.  What holds the article always stays.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import written

MIN_PAGES = 5  # pages of a host, with different main texts, on which a template's subtree must recur
QUOTED_SHARE = 0.5  # up to this share of a host's pages, what recurs in articles or as a paragraph, heading or list is a quotation
TEMPLATE_SHARE = 0.05  # share of a host's pages that has to be exceeded by a container outside articles

# A quote only opens a value right after an equals sign; elsewhere it is an ordinary character.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>|<[!?/][^>]*>""", re.S)
CUT_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")  # a tag with a quote that nothing ends
NAMES = re.compile(r"""(?:^|\s)(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
# Elements inside a line of text; every other element starts and ends a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp script small span strike strong style sub sup time tt u var wbr""".split())
NO_ARTICLE = frozenset("""head script style template noscript nav footer aside form button select textarea iframe object
svg canvas audio video dialog menu""".split())
# A name counts as a whole: "cookie-notice" and "comment-list" are no article, "has-sidebar" and "related-work" may hold one.
NO_ARTICLE_NAMES = re.compile(r"""(?:(?:site|page|main|post)[\s_-]+)?
(?:(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?
|alert|comments?|respond|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|masthead|footer|share|sharing|social|related
|recommend\w*|subscribe|newsletter|login|signup|popup|modal|search|toolbar|pagination|pager)(?:[\s_-]+|$))+
(?:area|bar|box|buttons?|form|icons|links|list|posts|widget)?""", re.X | re.I)
# So does one whose main word is clear, whatever stands before it: "user-comments", "ad-slot", but not "has-sidebar".
HOLDERS = "area bar block bottom box container content form inner item items list outer panel section slot top unit widget wrap wrapper".split()
CLEAR_WORD = re.compile(rf"""(?:ads?|advert\w*|adsense|sponsor\w*|cookies?|gdpr|banners?|comments?|disqus|sidebar|menu|nav|navbar|navigation
|breadcrumbs?|masthead|footer|newsletter|toolbar|pagination|pager|popup|modal)(?:{'|'.join(HOLDERS)})?""", re.X)
NAME_WORD = re.compile(r"[A-Z]?[^\s_A-Z-]+|[A-Z]+")
MENTIONS = frozenset("has with without no hide show".split())
# Outside articles, containers that recur are part of the template; anything else may also be quoted.
CONTAINERS = frozenset("div section nav header footer aside form figure center details ul ol dl table".split())
MAIN = ("article", "main")
# Inside an article, ids of other elements are targets of links and named after what the text is about.
NAMED_BY_ID = frozenset("div ul ol dl table figure center details".split())
# An open element that the start of another one ends, and the element beyond which this does not reach.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
CLOSES_P = frozenset("""address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
header hr main menu nav ol p pre section table ul""".split())


HOLDS_P = frozenset("td th table button object".split())  # a paragraph around one of these stays open


class _Element:
    __slots__ = ("tag", "dropped", "main", "content", "node", "over", "key", "in_p")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.content, self.node, self.key = tag, [], None, None
        self.main = parent is not None and parent.main or tag in MAIN or 'role="main"' in attributes
        inside = parent is not None and parent.main
        self.in_p = tag == "p" or parent is not None and parent.in_p and tag not in HOLDS_P
        self.dropped = (tag in NO_ARTICLE or tag == "header" and not inside or bool(attributes and HIDDEN.search(attributes))
                        or tag not in ("html", "body", "main") and bool(attributes) and _named_no_article(tag, attributes, inside))
        # The dropped elements around this one, from the inside out, as nested pairs.
        self.over = None if parent is None else (parent, parent.over) if parent.dropped else parent.over


def _named_no_article(tag: str, attributes: str, inside: bool) -> bool:
    for kind, value in NAMES.findall(attributes):
        value, kind = value.strip("\"'"), kind.lower()
        if kind == "id" and inside and tag not in NAMED_BY_ID:
            continue
        if NO_ARTICLE_NAMES.fullmatch(value.strip()) if kind == "aria-label" else any(map(_is_no_article, value.split())):
            return True
    return False


@lru_cache(maxsize=100_000)
def _is_no_article(name: str) -> bool:
    if NO_ARTICLE_NAMES.fullmatch(name):
        return True
    words = NAME_WORD.findall(name.lower() if name.isupper() else name)
    while len(words) > 1 and words[-1].lower() in HOLDERS:
        words.pop()
    return bool(words) and words[0].lower() not in MENTIONS and bool(CLEAR_WORD.fullmatch(words[-1].lower()))


def _keep_article(articles: list[_Element]) -> None:
    """Keep all elements around the page's article: around <main>, or the longest <article> where all are in dropped ones.

    An article in an aside, a footer or the like is a teaser and does not count.
    """
    def length(article):
        return sum(len(part.strip()) for e in _walk(article) for part in e.content if isinstance(part, str))

    def around(article):
        over = article, article.over
        while over:
            yield over[0]
            over = over[1]

    shown = [article for article in articles if not article.dropped and article.over is None]
    if len(shown) == len(articles):
        return
    kept = [article for article in articles if article.tag == "main"]
    if not any(map(length, shown + kept)):
        kept += sorted((article for article in articles if all(e.tag == "form" or e.tag not in NO_ARTICLE and e.tag != "header"
                                                               for e in around(article))), key=length)[-1:]
    for article in kept:
        for element in around(article):
            element.dropped = False


def parse(html: str) -> _Element:
    """The page as a tree; ``content`` holds texts and elements in page order.  Unclosed elements end with their parent."""
    root = _Element("", "", None)
    stack, articles, open_tags = [root], [], Counter()

    def close(tags, until=frozenset()):
        """End the innermost open element of ``tags``, unless one of ``until`` (None: any block) lies further in."""
        if not any(open_tags[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = stack[depth].tag
            if tag in tags:
                open_tags.subtract(element.tag for element in stack[depth:])
                del stack[depth:]
                return
            if tag not in INLINE if until is None else tag in until:
                return

    at = start = 0  # where to look for the next tag, and where the text before it starts
    last = html.rfind(">")
    while 0 <= (opening := html.find("<", at)) < last or html.startswith("<!--", opening if opening >= 0 else len(html)):
        found = TOKEN.match(html, opening) or CUT_TAG.match(html, opening)
        if not found:
            at = opening + 1
            continue
        if opening > start:
            stack[-1].content.append(unescape(html[start:opening]))
        at = start = found.end()
        if found.re is TOKEN and found[2] is None:
            continue
        ending, tag, attributes = found.groups()
        tag = tag.lower()
        if ending:
            # An inline end tag never ends a block around it.
            close((tag,), None if tag in INLINE else ())
            continue
        if tag in CLOSES_P and stack[-1].in_p:
            close(("p",))
        if tag in ENDS:
            close(*ENDS[tag])
        element = _Element(tag, attributes, stack[-1])
        if tag in MAIN and not stack[-1].main:
            articles.append(element)
        stack[-1].content.append(element)
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = start = end.end() if end else len(html)
        elif tag not in VOID:
            stack.append(element)
            open_tags[tag] += 1
    if start < len(html):
        stack[-1].content.append(unescape(html[start:]))
    _keep_article(articles)
    return root


def _walk(root: _Element, dropped: bool = True):
    """Elements in page order, without recursion; with or without the dropped ones and what they hold."""
    stack = [root]
    while stack:
        element = stack.pop()
        if element.dropped and not dropped:
            continue
        yield element
        stack += [part for part in reversed(element.content) if isinstance(part, _Element)]


def name_subtrees(root: _Element) -> None:
    """Give every element the hash of its tag and all that it holds, white space aside.

    Those that can be cut out alone also get a ``key``: the hash as a number, odd if the element may be a quotation.  A
    word marked within a line of text is no such element.
    """
    for element in reversed(list(_walk(root))):
        parts = [part.node if isinstance(part, _Element) else " ".join(part.split()) for part in element.content]
        element.node = xxhash.xxh64_hexdigest("\n".join([element.tag, *filter(None, parts)]))
        apart = element.tag in CONTAINERS and not any(isinstance(part, str) and part.strip() for part in element.content)
        for part in element.content:
            if isinstance(part, _Element) and (apart or part.tag not in INLINE) and any(
                    not isinstance(inner, str) or inner.strip() for inner in part.content):
                fixed = part.tag in CONTAINERS and not part.main
                part.key = _number(part.node) & ~1 | (not fixed)


def _number(node: str) -> int:
    value = int(node, 16)
    return value - (1 << 64) if value >> 63 else value


def subtree_keys(root: _Element) -> list[int]:
    """Keys of all elements that may belong to the site's template, and 0 for the page itself."""
    return sorted({0, *(e.key for e in _walk(root) if e.key is not None)})


def main_text(root: _Element, removed: frozenset[int] = frozenset()) -> str:
    """The article's blocks, each with single spaces, joined by one space; the whole page where nothing is marked as such."""
    only_main = any(e.tag in MAIN for e in _walk(root, dropped=False))
    pieces, stack = [], [root]
    while stack:
        part = stack.pop()
        if isinstance(part, tuple):
            pieces += part
        elif part.dropped or part.key is not None and part.key in removed:
            pieces.append("" if part.tag in INLINE else " ")
        else:
            edge = () if part.tag in INLINE else (" ",)
            stack.append(edge)
            stack += [(p,) if isinstance(p, str) else p for p in reversed(part.content)
                      if not isinstance(p, str) or part.main or not only_main]
            stack.append(edge)
    return " ".join("".join(pieces).split())


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``, ``n_removed`` (template subtrees of its host on it).

    A null or empty page has an empty text.  Pages without a host in their URL form one host.  Copies of one page count
    once, so an article that a host shows at several addresses is not taken for its template.  What recurs is removed if
    more than QUOTED_SHARE of the host's pages have it, or TEMPLATE_SHARE for a container outside articles.  Rows that share
    an id, or have none, lose what is template in any of them.
    """
    @F.arrow_udf("struct<main long, nodes array<long>>")
    def subtrees(values: pa.Array) -> pa.Array:
        rows = []
        for value in values:
            root = parse(value.as_py() or "")
            name_subtrees(root)
            rows.append({"main": xxhash.xxh64_intdigest(main_text(root)) >> 1, "nodes": subtree_keys(root)})
        return pa.array(rows, pa.struct([("main", pa.int64()), ("nodes", pa.list_(pa.int64()))]))

    @F.arrow_udf("string")
    def text_without(values: pa.Array, removed: pa.Array) -> pa.Array:
        texts = []
        for value, nodes in zip(values, removed):
            root = parse(value.as_py() or "")
            if nodes.as_py():
                name_subtrees(root)
            texts.append(main_text(root, frozenset(nodes.as_py() or ())))
        return pa.array(texts, pa.string())

    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("address"), F.col(html).alias("source"))
    host = F.lower(F.coalesce(F.regexp_extract("address", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    nodes = written(rows.select("page", F.xxhash64(host).alias("host"), subtrees("source").alias("found"))
                    .select("page", "host", "found.main", F.explode("found.nodes").alias("node")), "page-subtrees")
    recurring = written(nodes.groupBy("host", "node").agg(F.countDistinct("main").alias("pages"))
                        .where(F.col("pages") >= min_pages), "page-recurring")
    sizes = recurring.where("node = 0").select("host", F.col("pages").alias("all_pages"))
    quotable = F.col("node").bitwiseAND(F.lit(1)) == 1
    templates = written(recurring.where("node <> 0").join(sizes, "host")
                        .where(F.col("pages") > F.when(quotable, QUOTED_SHARE).otherwise(TEMPLATE_SHARE) * F.col("all_pages"))
                        .select("host", "node"), "page-templates")
    of_page = written(nodes.join(templates, ["host", "node"]).groupBy("page").agg(F.collect_set("node").alias("removed")),
                      "page-removals")
    text = text_without("source", "removed")
    # The removals grow with the pages, so the join is a shuffle at every size.
    return (rows.join(of_page.hint("merge"), "page", "left").select("page", "address", text.alias("text"), F.size("removed").alias("n"))
            .select(F.col("page").alias("page_id"), F.col("address").alias("url"), "text",
                    F.char_length("text").cast("long").alias("n_chars"), F.greatest("n", F.lit(0)).alias("n_removed")))
