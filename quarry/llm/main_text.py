"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where links make up much of it. The
element whose children have the largest densities in sum holds the article. The lowest density on
the path from there to the body is the threshold for further parts of the article beside it.

Densities are those of the whole page. Tags and names that tell menus, notices and the like only
clean up what was chosen, so pages without any such names work as well.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.S,
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup; it runs up to their own end tag.
RAW = set("script style textarea title noscript iframe xmp".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
#: Blocks that hold running text by their nature.
PASSAGES = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Elements whose content is not shown as text of the page.
UNSEEN = set("canvas embed head iframe input noscript object script select style svg template textarea title".split())
#: Elements that are never part of an article, but for the header of an article itself.
FURNITURE = UNSEEN | set("aside button dialog footer header menu nav".split())
#: Class names, ids and roles that mark the same things on plain elements. Wrappers around the article
#: can have such names too.
NAMED_FURNITURE = re.compile(
    r"^(?!no[-_]|has[-_]|with[-_])(?:.*[-_])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|"
    r"contentinfo|cookies?|discussion|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"
    r"popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)"
    r"(?:[-_].*)?$"
)
#: Those of what readers write, which is often longer than the article.
NAMED_DISCUSSION = re.compile(r"(?:.*[-_])?(?:comments?|discussion|disqus|replies|respond)(?:[-_].*)?$")
#: A form or named element with more than this share of the unlinked text is a wrapper, not furniture.
WRAPPER_SHARE, DISCUSSION_SHARE = 0.5, 0.9
#: The same where the page marks an article elsewhere, which may be shorter than an advertisement.
BESIDE_ARTICLE = {WRAPPER_SHARE: 0.9, DISCUSSION_SHARE: 1.0}
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+)))?""")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _furniture_share(tag: str, attributes: str) -> float:
    """Up to which share of the page's unlinked text an element is furniture: 0 never, 1 always."""
    if tag in FURNITURE:
        return 1.0
    share = WRAPPER_SHARE if tag == "form" else 0.0
    if not attributes.strip() or tag in ("html", "body", "main", "article"):
        return share
    for name, a, b, c in ATTRIBUTE.findall(attributes):
        value = (a or b or c).lower()
        if name in ("class", "id", "role"):
            for word in filter(NAMED_FURNITURE.match, value.split()):
                share = max(share, DISCUSSION_SHARE if NAMED_DISCUSSION.match(word) else WRAPPER_SHARE)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and HIDDEN.search(value):
            return 1.0
    return share


class _Page:
    """The elements of a page in page order, with the text that stands directly in each."""

    def __init__(self, source: str):
        self.tags, self.parents, self.skipped, self.shares = ["#page"], [0], [False], [0.0]
        self.unseen = [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.open, self.counts, self.block = [0], Counter(), 0
        at = 0
        while match := MARKUP.search(source, at):
            self._text(source[at : match.start()])
            at = match.end()
            tag = (match["tag"] or "").lower()
            if match["end"]:
                self._close(tag)
            elif tag:
                self._start(tag, match["attrs"])
                if tag in RAW:
                    end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)|\Z", re.I).search(source, at)
                    at = end.end()
                    self._close(tag)
        self._text(source[at:])
        if any(0 < share < 1 for share in self.shares):
            self._skip_small_furniture()

    def _skip_small_furniture(self) -> None:
        """Skip forms and named elements, but not those around the longest marked article or most text."""
        n = len(self.tags)
        linked, unlinked = [False] * n, [0] * n
        for i in range(1, n):
            linked[i] = self.tags[i] == "a" or linked[self.parents[i]]
        for element, _, text in self.texts:
            unlinked[element] += len(text.strip()) * (not linked[element] and not self.skipped[element])
        for i in range(n - 1, 0, -1):
            unlinked[self.parents[i]] += unlinked[i]
        marked = [i for i in range(n) if self.tags[i] in ("article", "main") and unlinked[i]]
        around, i = set(), max(marked, key=unlinked.__getitem__, default=0)
        while i:
            around.add(i)
            i = self.parents[i]
        for i in range(1, n):
            most = BESIDE_ARTICLE[self.shares[i]] if marked and 0 < self.shares[i] < 1 else self.shares[i]
            small = most > 0 and i not in around and unlinked[i] <= most * unlinked[0]
            self.skipped[i] = self.skipped[i] or self.skipped[self.parents[i]] or small

    def _text(self, text: str) -> None:
        if text and not self.unseen[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, html.unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.block += 1
            for same in ("p",) if tag not in ("li", "td", "th", "tr", "dt", "dd", "option") else ("p", tag):
                inner = self.open[-1]
                if same == "p" and self.counts["p"] or same == self.tags[inner]:
                    self._close(same)
        elif tag == "br":
            self._text("\n")
        if tag in VOID:
            return
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        own_header = tag == "header" and (self.counts["article"] or self.counts["main"])
        self.shares.append(_furniture_share("div" if own_header else tag, attributes))
        self.unseen.append(self.unseen[parent] or tag in UNSEEN)
        self.skipped.append(self.skipped[parent] or self.shares[-1] == 1)
        self.open.append(len(self.tags) - 1)
        self.counts[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        while self.counts[tag]:
            inner = self.tags[self.open.pop()]
            self.counts[inner] -= 1
            if inner == tag:
                break


def _log(value: float, base: float) -> float:
    return math.log(value) / math.log(base) if value > 0 else 0.0


def _article_elements(page: _Page) -> list[bool]:
    """Which elements belong to the article."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = ([0] * n for _ in range(4))
    own = [0] * n
    for element, _, text in page.texts:
        own[element] += len(text.strip())
    in_link = [False] * n
    for i in range(n):
        in_link[i] = page.tags[i] == "a" or i > 0 and in_link[page.parents[i]]
    for i in range(n - 1, -1, -1):
        chars[i] += own[i]
        link_chars[i] += own[i] * in_link[i]
        if i:
            up = page.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            if not page.unseen[i]:
                tags[up] += tags[i] + 1
                link_tags[up] += link_tags[i] + (page.tags[i] == "a")
    share = link_chars[0] / max(chars[0], 1)

    def density(c: int, t: int, lc: int, lt: int) -> float:
        # The logarithm's base is at least e; below that, short notices would outweigh the article.
        if not c:
            return 0.0
        base = max(math.log(c / max(c - lc, 1) * lc + share * c + math.e), math.e)
        adjusted = c / max(lc, 1) * max(t, 1) / max(lt, 1)
        return c / max(t, 1) * max(_log(adjusted, base), 0.0)

    dense = [density(chars[i], tags[i], link_chars[i], link_tags[i]) for i in range(n)]
    sums = [density(own[i], 1, own[i] * in_link[i], 0) for i in range(n)]
    for i in range(1, n):
        sums[page.parents[i]] += dense[i]
    best = max((i for i in range(n) if not page.skipped[i]), key=lambda i: (sums[i], -i))
    threshold, i = dense[best], best
    while i:
        threshold = min(threshold, dense[i])
        if page.tags[i] == "body":
            break
        i = page.parents[i]
    i = best
    while i:  # what the page itself marks as an article is taken whole
        if page.tags[i] in ("article", "main"):
            best = i
        i = page.parents[i]
    outer = page.tags[best] not in ("article", "main")
    around, i = set(), best
    while i:
        i = page.parents[i]
        around.add(i)
    passages = [int(own[i] > 0 and page.tags[i] in BLOCKS) for i in range(n)]
    for i in range(n - 1, 0, -1):
        passages[page.parents[i]] += passages[i]
    chosen = [False] * n
    for i in range(n):
        # Further parts are passages around the subtree, or hold several. A single one elsewhere is a notice.
        part = page.tags[i] in PASSAGES and page.parents[i] in around or passages[i] > 1
        beside = page.tags[i] in BLOCKS and i not in around and part and dense[i] >= threshold > 0
        chosen[i] = i == best or i > 0 and chosen[page.parents[i]] or beside and outer
    return chosen


def main_text(source: str | None) -> str:
    """The article of one page, its blocks joined by an empty line; empty for null or no text.

    Character references are decoded and white space inside a block becomes one space.
    """
    if not source:
        return ""
    page = _Page(source)
    if not page.texts:
        return ""
    chosen = _article_elements(page)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if chosen[element] and not page.skipped[element]:
            blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(b for b in joined if b)


def extract_main_text(pages: DataFrame, key: str = "page_id", source: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: the key, the columns of ``keep``, ``text`` and ``n_chars`` in code points.

    Whole pages are read, however long. A null page gives an empty text. Repeated rows stay and
    an empty table gives an empty result; no other column is read.
    """

    @F.pandas_udf("string")
    def extract(sources: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in sources:
            yield batch.map(main_text, na_action=None)

    kept = dict.fromkeys((key, *keep))
    texts = pages.select(*kept, extract(F.col(source)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
