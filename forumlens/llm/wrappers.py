"""Main text of web pages by wrapper inference.

The pages of one host are filled into the same template. Aligning them element by element gives
the template back as a regular expression without alternatives: elements missing on some pages
become optional, runs of like elements become repeated groups, and texts that differ become
slots. The wrapper shows where on the host's pages the article stands and which texts are part
of the template; each page is then read by its host's wrapper.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import new_work_dir, table_path, write_and_reload

#: Elements whose content is not markup, nor text of the page.
_RAW = "script|style|title|textarea|iframe"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<marks>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Containers beside the article, by element and by name in class, id or role. Longer names such
#: as "no-sidebar" or "has-comments" tell about the page, not about the container.
_BESIDE = set("head nav header footer aside form menu dialog noscript template object select button svg".split())
#: Controls and drawings hold no blocks of text: an open one ends where such a block begins.
_BLOCKLESS = {"select", "button", "svg"}
_BLOCKS = set("address article aside blockquote body dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split())
_ANSWER = set("comment comment-body comment-item comment-content comment-text reply".split())
_TALK = _ANSWER | set("comments commentlist comment-list comments-area disqus disqus-thread replies respond".split())
_BESIDE_NAMES = _TALK | set(
    "ad ads advert adverts advertisement banner sponsored promo cookie cookies consent notice notices alert popup modal nav navigation "
    "navbar menu breadcrumb breadcrumbs header footer sidebar aside share sharing "
    "social related recommended newsletter subscribe login search form complementary contentinfo "
    "site-header site-footer site-navigation main-navigation main-nav main-menu nav-menu nav-bar side-bar widget-area related-posts "
    "teaser teasers tags tag-list taglist post-tags entry-tags more-stories "
    "share-buttons social-links cookie-banner cookie-notice cookie-consent ad-banner ad-container ad-slot ad-wrapper".split()
)
_ARTICLE = {"article", "main"}
#: Elements that are never beside the article, whatever their marks say.
_WHOLE = _ARTICLE | {"html", "body"}
#: Part of the text that a marked container must hold to be taken for the article's place.
_MOST = 0.7
#: Levels of elements in a page's tree. Deeper ones are read as blocks of the element at this level;
#: only those beside the article still get a level of their own, down to twice this depth.
DEEPEST = 100


@dataclass
class Element:
    """An element of a page: its kind, its elements and texts in order, and its level in the tree."""

    kind: str
    content: list[Element | str] = field(default_factory=list)
    level: int = 0

    @property
    def tag(self) -> str:
        return self.kind.partition(".")[0]

    @property
    def beside(self) -> bool:
        tag, *names = self.kind.split(".")
        if tag == "article":
            return not _ANSWER.isdisjoint(names)
        return tag in _BESIDE or tag not in _WHOLE and not _BESIDE_NAMES.isdisjoint(names)

    @property
    def heads_article(self) -> bool:
        """Whether this header, if it stands in an article, holds the article's title."""
        tag, *names = self.kind.split(".")
        return tag == "header" and (_BESIDE_NAMES - {"header"}).isdisjoint(names)

    @property
    def may_hold_article(self) -> bool:
        """Whether an element beside the article is so by a mark, or a form, that may as well be around it."""
        tag, *names = self.kind.split(".")
        return tag not in _BESIDE - {"form"} and _TALK.isdisjoint(names)


def parse(page: str) -> Element:
    """The tree of block elements of a page; inline mark-up is dropped, open elements end with the page."""
    root = Element("page")
    stack = [root]
    for token in _TOKEN.finditer(page):
        if token["text"]:
            stack[-1].content.append(token["text"])
        elif token["tag"]:
            tag = token["tag"].lower()
            if token["close"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth:
                    shared = stack[depth].level == stack[depth - 1].level
                    del stack[depth:]
                    if shared:
                        stack[-1].content.append(Element("end"))
            elif tag in _VOID:
                if tag != "img" and tag != "wbr":
                    stack[-1].content.append(" ")
            else:
                marks = " ".join("".join(m) for m in _MARK.findall(token["marks"])).lower().split()
                element = Element(".".join([tag, *sorted({re.sub(r"[^a-z]+", "-", m).strip("-") for m in marks} - {""})]))
                if tag in _INLINE and not element.beside:
                    continue
                if tag in _BLOCKS:
                    drawn = next((i for i in range(len(stack) - 1, max(0, len(stack) - 9), -1) if stack[i].tag in _BLOCKLESS), 0)
                    if drawn:
                        del stack[drawn:]
                if tag not in _INLINE:
                    while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag == tag == "li"):
                        stack.pop()
                element.level = stack[-1].level
                if element.level < DEEPEST or element.beside and element.level < 2 * DEEPEST:
                    element.level += 1
                    stack[-1].content.append(element)
                else:
                    stack[-1].content.append(Element("end"))
                    element.content = stack[-1].content
                if not token["marks"].endswith("/"):
                    stack.append(element)
    return root


def tidy(text: str) -> str:
    return " ".join(html.unescape(text).split())


def texts(element: Element) -> Iterator[Element | str]:
    """The element's own blocks of text (tidied) and child elements, in order."""
    run: list[str] = []
    for item in [*element.content, None]:
        if isinstance(item, str):
            run.append(item)
            continue
        if run and (text := tidy("".join(run))):
            yield text
        run = []
        if item is not None:
            yield item


@dataclass
class Part:
    """A part of a wrapper: an element kind, or ``#`` for text.

    ``fixed`` are the texts that all pages share there, several in a repeated group, None for a
    slot. ``size`` is the number of characters seen in it.
    """

    kind: str
    fixed: list[str] | None = None
    parts: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    size: int = 0

    def expression(self) -> str:
        """The wrapper as a regular expression over tokens."""
        inner = "".join(p.expression() for p in self.parts)
        out = (self.fixed[0] if self.fixed and len(self.fixed) == 1 else "#") if self.kind == "#" else f"<{self.kind}>{inner}</{self.kind.partition('.')[0]}>"
        many = "*" if self.optional and self.repeated else "+" if self.repeated else "?" if self.optional else ""
        return f"({out}){many}" if many else out


def wrapper_of(element: Element) -> Part:
    """The wrapper of one page, with runs of like elements folded into repeated groups."""
    part = Part(element.kind)
    for item in texts(element):
        new = Part("#", [item], size=len(item)) if isinstance(item, str) else wrapper_of(item)
        part.size += new.size
        last = part.parts[-1] if part.parts else None
        if last and last.kind == new.kind:
            part.parts[-1] = merged(last, new, one_page=True)
            part.parts[-1].repeated = True
        else:
            part.parts.append(new)
    return part


def merged(one: Part, two: Part, one_page: bool = False) -> Part:
    """The wrapper that fits whatever either of two wrappers of one kind fits; uses up both.

    Texts that differ become a slot, but on one page they are the texts of a repeated group.
    """
    fixed = one.fixed if one.fixed == two.fixed else None
    if one_page and one.fixed is not None and two.fixed is not None:
        fixed = one.fixed
        fixed.extend(two.fixed)
    out = Part(one.kind, fixed, [], one.optional or two.optional, one.repeated or two.repeated, one.size + two.size)
    kinds = [p.kind for p in two.parts]
    at = 0
    for part in one.parts:
        # The next part of this kind; what stands before it is missing in the other wrapper.
        match = next((i for i in range(at, len(kinds)) if kinds[i] == part.kind), None)
        if match is None:
            part.optional = True
            out.parts.append(part)
            continue
        for extra in two.parts[at:match]:
            extra.optional = True
            out.parts.append(extra)
        out.parts.append(merged(part, two.parts[match], one_page))
        at = match + 1
    for extra in two.parts[at:]:
        extra.optional = True
        out.parts.append(extra)
    return _folded(out)


def _folded(part: Part) -> Part:
    """Join neighbouring parts of one kind, which alignment can bring together."""
    kept: list[Part] = []
    for p in part.parts:
        if kept and kept[-1].kind == p.kind:
            optional = kept[-1].optional and p.optional
            kept[-1] = merged(kept[-1], p)
            kept[-1].repeated, kept[-1].optional = True, optional
        else:
            kept.append(p)
    part.parts = kept
    return part


def pack(part: Part) -> list:
    return [part.kind, part.fixed, int(part.optional), int(part.repeated), part.size, [pack(p) for p in part.parts]]


def unpack(row: list) -> Part:
    return Part(row[0], row[1], [unpack(p) for p in row[5]], bool(row[2]), bool(row[3]), row[4])


@dataclass(frozen=True)
class Rule:
    """Where the article stands: in article elements, or else at a path of kinds, without fixed texts.

    ``kept`` are kinds that are read although their marks put them beside the article. ``others``
    are paths of article elements with something else in them, such as teasers or answers.
    """

    marked: bool = True
    path: tuple[str, ...] = ()
    fixed: frozenset[str] = frozenset()
    kept: frozenset[str] = frozenset()
    others: frozenset[tuple[str, ...]] = frozenset()

    def skips(self, element: Element) -> bool:
        return element.beside and element.kind not in self.kept


def _inside(part: Part, rule: Rule) -> Iterator[Part]:
    """The parts below, without what the rule skips."""
    for p in part.parts:
        if not rule.skips(Element(p.kind)):
            yield p
            yield from _inside(p, rule)


def _articles(wrapper: Part, rule: Rule) -> list[Part]:
    return [p for p in _inside(wrapper, rule) if p.kind.partition(".")[0] in _ARTICLE]


def _article_places(part: Part, rule: Rule, above: tuple[str, ...] = (), many: bool = False) -> Iterator[tuple[tuple[str, ...], Part, bool]]:
    """Path and part of each article element, and whether a page can have several of them there."""
    for p in part.parts:
        if p.kind != "#" and not rule.skips(Element(p.kind)):
            path, several = (*above, p.kind), many or p.repeated
            if p.kind.partition(".")[0] == "article":
                yield path, p, several
                # Inside it, only what repeats there is one of several.
                several = False
            yield from _article_places(p, rule, path, several)


def _other_articles(wrapper: Part, rule: Rule) -> frozenset[tuple[str, ...]]:
    """Paths of repeated article elements beside or inside a single one that holds more text."""
    places = list(_article_places(wrapper, rule))
    single = [(path, p) for path, p, several in places if not several]
    listed = [(path, p) for path, p, several in places if several]
    if sum(p.size for path, p in single) <= sum(p.size for path, p in listed):
        return frozenset()
    return frozenset(path for path, _ in listed) - {path for path, _ in single}


def _holders(part: Part, least: float) -> Iterator[str]:
    """Kinds of marked containers that hold so much text that the article must be in them."""
    for p in part.parts:
        element = Element(p.kind)
        if p.kind != "#" and p.size >= least and (not element.beside or element.may_hold_article):
            if element.beside:
                yield p.kind
            yield from _holders(p, least)


def _template_texts(part: Part, rule: Rule) -> tuple[set[str], bool]:
    """The texts that every page has in a part, and whether pages differ in it."""
    if part.kind == "#":
        return set(part.fixed or ()), part.fixed is None
    found, differ = set(), False
    for p in part.parts:
        if not rule.skips(Element(p.kind)):
            texts_there, differs = _template_texts(p, rule)
            # What only some pages have is theirs.
            once = p.optional and bool(p.size)
            found |= set() if once else texts_there
            differ |= once or differs
    return found, differ


def rule_of(wrapper: Part, pages: int) -> Rule:
    """Derive the reading rule of a host from its wrapper and the number of pages behind it."""
    around = _articles(wrapper, Rule()) or [wrapper]
    rule = Rule(kept=frozenset(kind for p in around for kind in _holders(p, max(1, _MOST * p.size))))
    if _articles(wrapper, rule):
        return replace(rule, others=_other_articles(wrapper, rule))
    if pages < 2:
        return Rule(False, kept=rule.kept)
    # Down to the smallest container outside of which all pages are alike.
    path, part = [], wrapper
    while True:
        own = [p for p in part.parts if not rule.skips(Element(p.kind)) and (p.optional and p.size or _template_texts(p, rule)[1])]
        if len(own) != 1 or own[0].kind == "#" or own[0].repeated or own[0].optional or sum(p.kind == own[0].kind for p in part.parts) > 1:
            break
        part = own[0]
        path.append(part.kind)
    fixed = _template_texts(part, rule)[0]
    return Rule(False, tuple(path), frozenset(fixed), rule.kept)


def main_text(page: str, rule: Rule) -> str:
    """The article's blocks, one per line."""
    root = parse(page)
    found: list[str] = []

    def read(element: Element, wanted: bool, titled: bool, above: tuple[str, ...]) -> None:
        for item in texts(element):
            if isinstance(item, str):
                if wanted and item not in rule.fixed:
                    found.append(item)
            elif not rule.skips(item) or titled and item.heads_article:
                path = (*above, item.kind) if rule.others else above
                if path not in rule.others:
                    opens = item.tag in _ARTICLE
                    read(item, wanted or rule.marked and opens, titled or item.tag == "article", path)

    start = root
    for kind in rule.path:
        inner = next((x for x in start.content if isinstance(x, Element) and x.kind == kind), None)
        if inner is None:
            break
        start = inner
    read(start, not rule.marked, start.tag == "article", ())
    if not found and rule != (everything := Rule(False, kept=rule.kept)):
        return main_text(page, everything)
    return "\n".join(found)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _combined(rows: Iterator[tuple[str, Part, int]]) -> dict[str, tuple[Part, int]]:
    known: dict[str, tuple[Part, int]] = {}
    for host, wrapper, pages in rows:
        if host in known:
            wrapper, pages = merged(known[host][0], wrapper), known[host][1] + pages
        known[host] = wrapper, pages
    return known


def _table(known: dict[str, tuple[Part, int]]) -> pd.DataFrame:
    return pd.DataFrame([(h, json.dumps(pack(w)), n) for h, (w, n) in known.items()], columns=["host", "wrapper", "pages"])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (packed) and ``pages``: one wrapper per host, from all distinct pages.

    Each task aligns the pages it reads; the wrappers of tasks are aligned in two rounds, so no
    task sees a whole host.
    """

    def align_pages(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            yield _table(_combined((h, wrapper_of(parse(p)), 1) for h, p in zip(table["host"], table["html"])))

    def align_wrappers(table: pd.DataFrame) -> pd.DataFrame:
        return _table(_combined((h, unpack(json.loads(w)), n) for h, w, n in zip(table["host"], table["wrapper"], table["pages"])))

    schema = "host string, wrapper string, pages long"
    work = new_work_dir(pages.sparkSession, "wrappers")
    read = pages.where(F.col("html").isNotNull()).select(_host(F.col("url")).alias("host"), "html")
    parts = write_and_reload(read.mapInPandas(align_pages, schema), work)
    salted = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(align_wrappers, schema)
    return salted.groupBy("host").applyInPandas(align_wrappers, schema)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of each page; one row per input row.

    A page without an article, an empty page and a null page have the empty text. Pages
    without a host in their url share one wrapper. Other columns are ignored.
    """

    @F.pandas_udf("string")
    def read(htmls: pd.Series, wrappers: pd.Series, counts: pd.Series) -> pd.Series:
        rules = {w: rule_of(unpack(json.loads(w)), n) if w else Rule() for w, n in set(zip(wrappers, counts))}
        return pd.Series([main_text(h or "", rules[w]) for h, w in zip(htmls, wrappers)], dtype=object)

    wrappers = write_and_reload(host_wrappers(pages), new_work_dir(pages.sparkSession, "host_wrappers"))
    hosted = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    return hosted.join(wrappers, "host", "left").select("page_id", "url", read("html", "wrapper", F.coalesce("pages", F.lit(0))).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = with_main_text(spark.read.parquet(table_path(folder, "pages")))
    return found.withColumn("n_chars", F.length("text").cast("long"))
