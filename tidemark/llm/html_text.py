"""Main text of web pages by two passes of block rules."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_slices

#: Comments, tags and declarations; a "<" that starts none of these is text.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>|<[!?][^<>]*+>", re.S)
#: Elements whose content is never text.
RAW = frozenset("iframe noscript object script select style svg template textarea title".split())
#: Elements that begin and end blocks.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol optgroup p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
#: Elements that hold anything but the article.
ASIDE = frozenset("aside dialog footer form menu nav search".split())
#: Words in class, id and role attributes that mark the same.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disclaimer disqus footer form login menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promoted recommended related replies respond search share sharing sidebar signup skip
    social sponsor sponsored subscribe toolbar widget widgets""".split())
#: Parts of names that mark reader comments, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
#: Headers of the page, as opposed to those of its article.
HEADER_NAMES = frozenset("header masthead topbar".split())
#: Elements that end an open one of the same kind, up to the element that holds both.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a about all an and are as at be been but by can do for from had has have he her his i if in is it
    its more no not of on one or our she so some than that the their them then there they this to up was we were what when
    which who will with would you your
    aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im
    ist kann mit nach nicht noch nur oder sein sich sie sind über um und uns unter vom von vor war wenn werden wie wir wird zu
    zum zur
    au aux avec ce ces cette comme dans de du elle en est et été il ils je la le les leur lui mais même ne nous ont ou par
    pas plus pour que qui sa se ses son sont sur un une vous
    al como con del donde el ella ellos era esta este fue ha hay las lo los más me mi muy nos o para pero por porque
    ser si sin sobre su sus también tiene una y ya""".split())
WORD = re.compile(r"[^\W\d_]+")
#: Letters of Chinese, Japanese and Korean, which say as much as two or three others.
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    text: str
    link_chars: int
    links: int
    #: Where it stands: 0 beside the article, 1 in the open page, 2 in an article or main element.
    place: int
    #: Names of elements around it that may stand beside the article.
    doubts: tuple[str, ...] = ()


@dataclass(frozen=True)
class Rules:
    """Thresholds of the first pass."""
    short: int = 70
    stop_words: float = 0.15
    links: float = 0.33


def aside_mark(tag: str, attributes: str, inside: bool) -> str | None:
    """Empty for an element that surely stands beside the article, a name for one that may, None for any other.

    A whole class name or id such as "sidebar" is sure.  One that only contains the word, such as "has-sidebar", and a
    form can just as well stand around the article.
    """
    if tag in ASIDE and tag != "form" or tag == "header" and not inside:
        return ""
    mark = "form" if tag == "form" else None
    if not attributes or tag in ("body", "html", "main", "article"):
        return mark
    names = ASIDE_NAMES if inside else ASIDE_NAMES | HEADER_NAMES
    for name, *values in ATTRIBUTE.findall(attributes):
        value, name = "".join(values).lower(), name.lower()
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            return ""
        for word in value.split() if name in ("class", "id", "role") else ():
            parts = set(re.split(r"[^a-z]+", word))
            if word in names or parts & COMMENT_NAMES:
                return ""
            if parts & names:
                mark = word
    return mark


class Elements:
    """The open elements that matter for a block's place, closed as HTML allows it: also by what follows."""

    def __init__(self) -> None:
        self.open: list[tuple[str, str | None]] = []
        self.tags: Counter[str] = Counter()
        self.marks: Counter[str] = Counter()

    @property
    def article(self) -> bool:
        return self.tags["article"] + self.tags["main"] > 0

    def pop(self) -> str:
        tag, mark = self.open.pop()
        self.tags[tag] -= 1
        if mark is not None:
            self.marks[mark] -= 1
            if not self.marks[mark]:
                del self.marks[mark]
        return tag

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            while self.open and self.open[-1][0] not in BLOCKS:
                self.pop()
            if self.open and self.open[-1][0] == "p":
                self.pop()
        same, around = ENDS.get(tag, ((), ()))
        if any(self.tags[t] for t in same):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in around:
                    break
                if self.open[i][0] in same:
                    while len(self.open) > i:
                        self.pop()
                    break
        if tag == "main":  # never beside itself
            while self.marks:
                self.pop()
        mark = aside_mark(tag, attributes, self.article)
        if tag in BLOCKS or mark is not None:
            self.open.append((tag, mark))
            self.tags[tag] += 1
            if mark is not None:
                self.marks[mark] += 1

    def end(self, tag: str) -> None:
        if self.tags[tag]:
            while self.pop() != tag:
                pass


def blocks(html: str) -> list[Block]:
    """Cut a page into blocks of text with one space between words."""
    found: list[Block] = []
    parts: list[str] = []
    link_parts: list[str] = []
    elements, in_link, links = Elements(), False, 0
    ends: dict[str, re.Pattern] = {}

    def close() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            linked = " ".join(unescape("".join(link_parts)).split())
            doubts = tuple(elements.marks)
            found.append(Block(text, len(linked), links, 0 if "" in doubts else 2 if elements.article else 1, doubts))
        parts.clear()
        link_parts.clear()
        links = int(in_link)

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            link_parts.append(text)

    at = 0
    while m := MARKUP.search(html, at):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        ending, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
        if not tag:
            continue
        if tag in RAW:
            if not ending and not (tag == "svg" and attributes.endswith("/")):
                end = ends.setdefault(tag, re.compile(rf"</{tag}\b[^<>]*>?", re.I)).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in BLOCKS:
            close()
        elif tag == "br":
            add(" ")
        if tag == "a":
            in_link = not ending
            links += in_link
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            continue
        if ending:
            if tag not in BLOCKS and elements.tags[tag]:
                close()
            elements.end(tag)
        else:
            if tag not in BLOCKS and aside_mark(tag, attributes, elements.article) is not None:
                close()
            elements.start(tag, attributes)
    add(html[at:])
    close()
    return _settle(found)


def _settle(found: list[Block]) -> list[Block]:
    """Put aside what doubtful elements hold, but for those whose name stands around most of the page's running text."""
    held: Counter[str] = Counter()
    total = 0
    for block in found:
        if block.place and length(block.text) >= Rules.short and block.link_chars <= Rules.links * len(block.text):
            total += len(block.text)
            held.update({name: len(block.text) for name in block.doubts})
    for block in found:
        if any(2 * held[name] <= total for name in block.doubts):
            block.place = 0
    return found


def length(text: str) -> int:
    """Characters, wide letters counted twice."""
    return len(text) if text.isascii() else len(text) + len(WIDE.findall(text))


def first_pass(found: list[Block], rules: Rules) -> list[bool | None]:
    """True for article text, False for the rest, None where length and stop words don't tell.

    Decided at once: what stands beside the article, blocks made of links, and
    long blocks with the stop words of running text.  If most of the text in a page's
    long blocks lacks them, its language has no list, and all its long blocks are article text.
    """
    landmark = any(b.place == 2 for b in found)
    labels: list[bool | None] = []
    lacking: list[int] = []
    listed = unlisted = 0
    for i, block in enumerate(found):
        label = None
        linked = block.link_chars > rules.links * len(block.text)
        # In an article a whole sentence can be a link; a list has little text to each of its links.
        if linked and block.place == 2 and length(block.text) >= rules.short * block.links:
            linked = False
        if block.place == 0 or landmark and block.place == 1 or linked:
            label = False
        elif (size := length(block.text)) >= rules.short and (words := WORD.findall(block.text.lower())):
            if sum(w in STOP_WORDS for w in words) >= rules.stop_words * len(words):
                label = True
                listed += size
            else:
                lacking.append(i)
                unlisted += size
        labels.append(label)
    if unlisted > listed:
        for i in lacking:
            labels[i] = True
    return labels


def second_pass(labels: list[bool | None], places: list[int]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one.

    A neighbour in the same place (the article or the open page) is nearer than any
    other.  Of two at the same distance, article text wins.  Without a decided neighbour in its
    place, a block follows the rest of the page.  In an article, only links are rejected, which says
    nothing about the blocks around them: all undecided ones are article text.
    """
    out = [bool(x) or x is None and place == 2 for x, place in zip(labels, places)]
    for same in (False, True):  # neighbours in the same place have the last word
        before: list[int | None] = []
        for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
            last: dict[int, int] = {}
            seen: list[int | None] = [None] * len(labels)
            for i in order:
                key = places[i] if same else 0
                if labels[i] is not None:
                    last[key] = i
                seen[i] = last.get(key)
            if order.step == 1:
                before = seen
        for i, label in enumerate(labels):
            near = [(abs(i - j), not labels[j]) for j in (before[i], seen[i]) if j is not None]
            if label is None and places[i] != 2 and near:
                out[i] = not min(near)[1]
    return out


def main_text(html: str | None, rules: Rules = Rules()) -> str:
    """The article's blocks in page order, an empty line between them; empty if there are none."""
    found = blocks(html or "")
    labels = second_pass(first_pass(found, rules), [b.place for b in found])
    return "\n\n".join(b.text for b, kept in zip(found, labels) if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", rules: Rules = Rules()) -> DataFrame:
    """``id``, ``text`` and ``n_chars`` of every page, from its whole html; null and empty pages have an empty text."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(h, rules) for h in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                          ["id", "url", "text", "n_chars"])
    columns = [F.col(id_col).cast("long").alias("id"), F.col("url").cast("string"), F.col(html_col).cast("string")]
    return map_slices(pages.select(*columns), work, "id long, url string, text string, n_chars long", rows=128)
