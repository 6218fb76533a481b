"""Main text of web pages by the distribution of text over lines.

A page is cut into lines at its block tags, without markup. Text lengths are
summed over windows of a few lines: where a sum surges, main text begins, and
where it dives to nothing, main text ends. Menus, adverts, forms and the like
count as empty lines, and so does all that stands outside of a marked article,
in which any text is a surge.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from draftwise.llm.arrays import bounded_slices
from draftwise.sources.tables import read_table

WINDOW_LINES = 3
SURGE_CHARS = 80
SLICE_BYTES = 8 << 20

# Elements whose content is no text, and elements that never hold main text.
_RAW = "script|style|textarea|title|noscript|iframe|noframes|noembed|xmp|template"
_ASIDE = frozenset("head nav footer aside form button select dialog menu svg object audio video canvas datalist".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
# Sections end a line of the page even where no text stands between them.
_SECTIONS = frozenset("article aside body center div footer form header main nav section table td".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_PARAGRAPH = frozenset(("p",))
# Elements that the next one of their kind closes, and the elements that end the search for it.
_CLOSED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Elements that need no closing tag as long as they have no attributes.
_PLAIN = _INLINE - {"a"} | _PARAGRAPH
# Words in the class, id or role of elements that hold no main text.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar nav navbar navigation "
    "menu breadcrumb breadcrumbs footer header masthead complementary contentinfo search comment comments commentlist disqus "
    "respond reply replies cookie cookies consent gdpr notice notices alert newsletter subscribe subscription signup login "
    "share sharing social related recommended widget popup modal overlay pagination pager toolbar hidden".split()
)
_NOT_ASIDE_WORDS = frozenset("has with no without".split())
_NEVER_ASIDE = frozenset(("html", "body", "main"))

# A quote matters only after an equals sign. What is open at the end of the page
# runs up to it, so that no page takes more than one pass.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
_TAG = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(?P<raw>{_RAW})(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
    rf"|(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    rf"|[!?/][^>]*+(?:>|\Z))",
    re.I | re.S,
)
_NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|[\s"'/])(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names(attributes: str) -> list[str]:
    return [name for m in _NAMES.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").split()]


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or name == "header" and not in_article:
        return True
    if not attributes or attributes.isspace() or name in _NEVER_ASIDE:
        return False
    if _HIDDEN.search(attributes):
        return True
    if name == "article":  # "comments-open" and the like say something about the article
        return any(n.lower() in _ASIDE_WORDS for n in _names(attributes))
    words = ({w.lower() for w in _WORDS.findall(n)} for n in _names(attributes))
    return any(w & _ASIDE_WORDS and not w & _NOT_ASIDE_WORDS for w in words)


class _Page:
    """Lines of one page, and the elements open at the place that is read."""

    def __init__(self):
        self.lines: list[str] = []
        self.in_article: list[bool] = []
        self.parts: list[str] = []
        self.only_links = True
        self.open: list[tuple[str, bool, bool]] = []  # name, whether aside, whether in an article
        self.count: dict[str, int] = {}

    def text(self, text: str) -> None:
        if text and not (self.open and self.open[-1][1]):
            self.parts.append(text)
            if self.only_links and not self.count.get("a") and not text.isspace():
                self.only_links = False

    def end_line(self, blanks: int = 0) -> None:
        article = bool(self.open) and self.open[-1][2]
        if self.parts:
            line = " ".join(html.unescape("".join(self.parts)).split())
            self.parts.clear()
            if line:
                menu = self.only_links and not article and not any(map(self.count.get, _HEADINGS))
                self.lines.append("" if menu else line)
                self.in_article.append(article)
            self.only_links = True
        if blanks and not article:
            self.lines += [""] * blanks
            self.in_article += [False] * blanks

    def enter(self, name: str, attributes: str) -> None:
        if name in _CLOSED_BY_NEXT:
            closed, limits = _CLOSED_BY_NEXT[name]
            self.leave(closed, limits)
        elif name not in _INLINE and self.count.get("p"):
            self.leave(_PARAGRAPH, _SECTIONS)
        if not attributes and name in _PLAIN and not self.count.get(name):
            return
        _, aside, article = self.open[-1] if self.open else ("", False, False)
        if not aside and _is_aside(name, attributes, article):
            aside = True
            if not article:
                self.end_line(WINDOW_LINES)
        elif not aside and not article and (name == "article" or "articleBody" in attributes):
            self.end_line(WINDOW_LINES)
            article = True
        self.open.append((name, aside, article))
        self.count[name] = self.count.get(name, 0) + 1

    def leave(self, names: set[str], limits=frozenset()) -> None:
        """Close the innermost open element of these names, and all within it, unless a limit comes first."""
        if not any(self.count.get(name) for name in names):
            return
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in names:
                for gone, _, _ in self.open[i:]:
                    self.count[gone] -= 1
                del self.open[i:]
                return
            if name in limits:
                return

    def tag(self, close: str, name: str, attributes: str) -> None:
        if name in ("br", "td", "th"):
            self.text(" ")
        elif name not in _INLINE and name not in ("img", "wbr", "input"):
            self.end_line(name in _SECTIONS)
        if close:
            self.leave({name}, _SECTIONS if name in _INLINE or name == "p" else ())
        elif name not in _VOID:
            self.enter(name, attributes)


def page_lines(page: str) -> tuple[list[str], list[bool]]:
    """Lines of a page without markup, and whether each stands in a marked article."""
    found, at = _Page(), 0
    for tag in _TAG.finditer(page):
        found.text(page[at : tag.start()])
        at = tag.end()
        if tag["name"]:
            found.tag(tag["close"], tag["name"].lower(), tag["attributes"].rstrip("/"))
    found.text(page[at:])
    found.end_line()
    return found.lines, found.in_article


def main_text(page: str | None) -> str:
    """The blocks of a page between the surges and dives of its text, joined by two line ends."""
    lines, in_article = page_lines(page or "")
    if any(in_article):
        lengths = [len(line) if inside else 0 for line, inside in zip(lines, in_article)]
    else:
        lengths = [len(line) for line in lines]
    sums = list(accumulate(lengths, initial=0))
    ahead = [sums[min(i + WINDOW_LINES, len(lengths))] - sums[i] for i in range(len(lengths))]
    surge = 1 if any(in_article) else min(SURGE_CHARS, max(ahead, default=0))
    kept, inside = [], False
    for line, length, window in zip(lines, lengths, ahead):
        inside = window > 0 if inside else length > 0 and window >= surge
        if inside and length:
            kept.append(line)
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars``, of every row of ``pages``.

    Null and empty pages, and pages without text, have an empty text. Pages of
    any length are read whole, in one pass. Repeated rows are read each, and
    other columns are left out.
    """

    def read(batches):
        for batch in batches:
            for part in bounded_slices(batch, "html", SLICE_BYTES):
                texts = [main_text(page) for page in part.column("html").to_pylist()]
                yield pa.record_batch(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract(read_table(spark, data_dir, "pages"))
