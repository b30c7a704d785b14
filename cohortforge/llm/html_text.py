"""The main text of web pages, found by two passes of rules over their blocks.

A block is the text between two block-level tags. The first pass decides what is clear: blocks in menus, footers, sidebars,
forms, notices, adverts or comments and blocks made of links are boilerplate; blocks of some length with many common words
are text, and so are longer ones with few links, whatever their language. The second pass gives every other block the label of the
nearest decided one in the same part of the page. Links alone decide nothing: where no block is clearly text, be it in an
``article`` or ``main`` element or on the whole page, all but the links are.

What stands around an ``article`` or ``main`` says nothing about it, as wrappers of whole pages have names like those of
their sidebars; only in comments, asides, menus and footers it is boilerplate, too. A form around an ``article`` or ``main``, or
around most of the page's text, isn't a form to fill in but holds the page.

Rows: null and empty pages have an empty text. Unclosed tags and comments, stray closing tags and unknown character
references are taken as browsers do. Other columns pass through unchanged.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .arrow_text import ship_by_value, text_slices

LEAST_WORDS = 10
LEAST_COMMON = 0.2
MOST_LINKED = 0.4
LONG_CHARS = 100
"""Blocks of this length are text in any language if at most a tenth of it is links."""

COMMON_WORDS = frozenset(
    # English
    "a an and are as at be but by for from have he her his i in is it not of on or she that the their they this to was we were which with you "
    # German
    "aber als am auch auf aus bei das dem den der des die durch ein eine einen er es für hat ich im ist mit nicht noch sich sie sind um und von war wie zu zum "
    # French
    "au aux avec ce cette dans de des du elle en est et il la le les leur mais ne nous on ou par pas pour que qui sa se son sur un une vous "
    # Spanish
    "al como con del el ella en entre es esta este fue ha la las lo los más no para pero por que se sin su sus también un una y".split()
)

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr del".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE = frozenset("nav footer aside menu dialog button select".split())
_HINT = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|nav\w*|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
# Names of elements whose articles are boilerplate, too.
_ASIDE = re.compile(r"(?<![a-z])(comments?|disqus|related)(?![a-z])|(?<!\S)(sidebar|complementary)(?!\S)")
# Names that say what an element has beside its text, and in articles those of the headline.
_HAS = re.compile(r"(?<![a-z])(has|no|with|without)[-_]\S*")
_HEADLINE = re.compile(r"(?<![a-z])(header|masthead)(?![a-z])")
_ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LINK = re.compile(r"(?<![\w-])href\s*=", re.I)
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][\w:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*>""",
    re.I | re.S,
)


_UNCLOSED = re.compile(r"<!--(?!.*-->\Z)|<(?!!--)(?!.*</[a-z]+\s*>\Z)", re.I | re.S)


def _markup(page: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start, end and match of every tag, comment and element without text; the last one may be a comment left open."""
    # Nothing after the last ">" is a tag, so it isn't searched for one again and again.
    at, last = 0, page.rfind(">") + 1
    while found := _MARKUP.search(page, at, last):
        at = found.end()
        open_end = at == last and (found[1] or found[0].startswith("<!--")) and _UNCLOSED.match(found[0])
        yield found.start(), len(page) if open_end else at, found
        if open_end:
            return
    comment = page.find("<!--", last)
    if comment >= 0:
        yield comment, len(page), None


@dataclass
class Block:
    part: int
    in_article: bool
    boilerplate: bool
    heading: bool
    form: int = 0
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def clearly_text(self) -> bool | None:
        """The first pass: whether the block is text, None if that isn't clear."""
        if self.boilerplate or self.linked > MOST_LINKED * len(self.text) and not self.heading:
            return False
        if len(self.text) >= LONG_CHARS and self.linked <= len(self.text) / 10:
            return True
        words = self.text.lower().split()
        common = sum(w.strip(".,;:!?\"'()*#%&$") in COMMON_WORDS for w in words)
        return True if len(words) >= LEAST_WORDS and common >= LEAST_COMMON * len(words) else None


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page that hold text, in page order."""
    # Open elements: tag, part of the page, in an article, boilerplate, boilerplate with its articles, form.
    opened: list[tuple[str, int, bool, bool, bool, int]] = [("", 0, False, False, False, 0)]
    out, parts, links, heading, forms, page_forms = [], 0, 0, False, 0, set()
    block = Block(0, False, False, False)

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            block.pieces.append(text)
            if links:
                block.linked += len(text.strip())

    def close() -> Block:
        block.text = " ".join("".join(block.pieces).split())
        if block.text:
            out.append(block)
        _, part, in_article, boilerplate, _, form = opened[-1]
        return Block(part, in_article, boilerplate, heading, form)

    at = 0
    markup = list(_markup(page))
    # Links that are closed, by their place in the page. Others end with their block.
    anchors = [(start, found[2]) for start, _, found in markup if found and (found[3] or "").lower() == "a"]
    closed = {start for (start, end_tag), (_, next_end) in zip(anchors, anchors[1:]) if not end_tag and next_end}
    for start, end, found in markup:
        add(page[at:start])
        at = end
        tag = (found[3] or "").lower() if found else ""
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if found[2] or not _LINK.search(found[4]) else 2 if start in closed else 1
            continue
        links = 0 if links == 1 else links
        if re.fullmatch("h[1-6]", tag):
            heading = not found[2]
        if found[2]:
            for depth in range(len(opened) - 1, 0, -1):
                if opened[depth][0] == tag:
                    del opened[depth:]
                    break
        elif tag not in _VOID and tag not in ("p", "html", "body"):
            _, part, in_article, boilerplate, aside, form = opened[-1]
            if tag in ("article", "main"):
                parts += 1
                part, in_article, boilerplate = parts, True, aside
                page_forms.add(form)
            else:
                hints = _HAS.sub("", " ".join("".join(x) for x in _ATTRIBUTES.findall(found[4])).lower())
                aside |= tag in _BOILERPLATE or bool(_ASIDE.search(hints))
                boilerplate |= aside or tag == "header" and not in_article or bool(_HINT.search(_HEADLINE.sub("", hints) if in_article else hints))
            if tag == "form":
                forms += 1
                form = forms
            opened.append((tag, part, in_article, boilerplate, aside, form))
        block = close()
    add(page[at:])
    close()
    if forms:
        sizes = [0] * (forms + 1)
        for block in out:
            sizes[block.form] += len(block.text) if block.clearly_text() else 0
        for block in out:
            block.boilerplate |= block.form > 0 and block.form not in page_forms and 2 * sizes[block.form] <= sum(sizes)
    return out


def main_text(page: str) -> str:
    """The text blocks of a page joined by one space."""
    blocks = blocks_of(page)
    first = [b.clearly_text() for b in blocks]
    # Blocks that their element marks as boilerplate say nothing about what stands beside them.
    decided = [i for i, b in enumerate(blocks) if first[i] is not None and not b.boilerplate]
    of_part: dict[int, list[int]] = {}
    for i in decided:
        of_part.setdefault(blocks[i].part, []).append(i)
    of_part = {part: near for part, near in of_part.items() if any(first[i] for i in near) or not any(blocks[i].in_article for i in near)}
    if not any(first[i] for i in decided):
        decided, of_part = [], {}
    kept = []
    for i, block in enumerate(blocks):
        is_text = first[i]
        if is_text is None:
            near = of_part.get(block.part, [] if block.in_article else decided)
            after = bisect(near, i)
            near = near[max(after - 1, 0) : after + 1]
            # Of two at the same distance a heading goes with what follows it, other blocks with what precedes them.
            nearest = min(near, key=lambda j: (abs(j - i), (j < i) == block.heading), default=None)
            is_text = first[nearest] if nearest is not None else True
        if is_text:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with a column ``into``: the main text of ``html_col``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = pa.RecordBatch.from_arrays([batch.column(html_col)], names=["text"])
            texts = [main_text(x) for part in text_slices([pages]) for x in part.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(into), into, pa.array(texts, pa.string()))

    rows = pages.withColumn(into, F.lit(None).cast("string"))
    return rows.mapInArrow(run, rows.schema)


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


ship_by_value(__name__)
