"""Extract a web page's main text using its line-block text distribution (Chen, 2010).

Stripping the markup produces one line per text block, with blank lines at the boundaries between
layout containers. Text length, summed over a sliding window of lines, rises sharply where an
article starts and drops to zero where it ends. The lines in between are kept. Sibling containers
with one block each are treated as continuous text, so the sum does not drop to zero between them.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from mailclock.llm.batches import map_slices
from mailclock.llm.columns import sanitize_text

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""\shidden(?:\s*$|=|\s+[\w-]+=)|display\s*:\s*none""", re.IGNORECASE
)
MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|without|no|tag|category|layout)[-_]\S+|\b\w++-(?:layout|open|closed|enabled)\b"
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{16,}")

# HTML void elements, layout containers, and block-level elements, which start a new line.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav td th".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote body caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li "
    "menu ol p pre section summary table tr ul".split()
)

# Tags, and words in class names, ids and roles, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

# The only kinds of boilerplate that may contain the article's own headline.
HEADER_MARKERS = frozenset("banner header masthead".split())

# Subheadings that introduce reader comments or teasers. The rest of the parent element is boilerplate.
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |no |reader )?comments?(?: \(\d+\))?|\d+ (?:responses?|reply|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|most (?:popular|read)|you (?:may|might) also like):?",
    re.IGNORECASE,
)

# Length multiplier for text inside <article> or <main>, and the number of blank lines separating it from other text.
ARTICLE_WEIGHT = 10
ARTICLE_GAP = 3


class Line(NamedTuple):
    """A block's text and its weighted length in the distribution, excluding link text."""

    text: str = ""
    length: int = 0


class _Element(NamedTuple):
    tag: str
    is_box: bool = False
    in_article: bool = False
    furniture: frozenset[str] = frozenset()
    # Line counts when the element was opened, and when its most recent single-block child was closed.
    start: int = 0
    single_end: int | None = None


def _find_boilerplate_markers(attributes: str) -> frozenset[str]:
    """Return the hidden or boilerplate markers in the attributes, ignoring modifier classes like ``has-sidebar``."""
    if HIDDEN_ATTRIBUTE_PATTERN.search(attributes):
        return frozenset(["hidden"])
    name_parts = NAME_PART_PATTERN.findall(
        MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
    )
    return BOILERPLATE_NAMES.intersection(map(str.lower, name_parts))


def _is_wrapped_in_form(html: str) -> bool:
    """Return whether the first form contains an ``<h1>``, as on sites that wrap the whole page in a form."""
    return "<h1" in html.lower().partition("<form")[2].partition("</form")[0]


class _LineExtractor:
    """Single-pass parser that converts HTML to lines and implicitly closes unclosed elements."""

    def __init__(self, boilerplate_tags: frozenset[str], sibling_gap: int):
        self._furniture_tags = boilerplate_tags
        self._sibling_gap = sibling_gap
        self._lines: list[Line] = []
        # Start index of the gap before the last line, and whether it borders article text or precedes the first headline.
        self._gap_start: int | None = None
        self._sets_off = self._has_headline = False
        self._last_weight = 1
        self._stack = [_Element("")]
        self._open = Counter()
        self._runs = []
        self._links = 0
        self._link_length = 0
        self._boxes_left = self._boxes_entered = self._paragraph_edge = 0

    def strip(self, html: str) -> list[Line]:
        end, after_br = 0, False
        for match in MARKUP_PATTERN.finditer(html):
            preceding_text = html[end : match.start()]
            end = match.end()
            tag = (match["tag"] or "").lower()
            self._add_text(preceding_text)
            ends_line = tag in BLOCK_TAGS or (
                tag == "br" and after_br and not preceding_text.strip()
            )
            line_text = self._end_line() if ends_line else ""
            after_br = tag == "br"
            if after_br:
                self._add_text(" ")
            elif match["closes"]:
                self._close(tag)
                if tag in SUBHEADING_TAGS and BOILERPLATE_HEADING_PATTERN.fullmatch(
                    line_text
                ):
                    self._lines[-1] = Line()
                    self._stack[-1] = self._stack[-1]._replace(
                        furniture=frozenset(["announced"])
                    )
            elif (
                tag
                and tag not in VOID_TAGS
                and (tag == "a" or not match["attributes"].endswith("/"))
            ):
                self._start(tag, match["attributes"])
        self._add_text(html[end:])
        self._end_line()
        while len(self._stack) > 1:
            self._close(self._stack[-1].tag)
        return self._lines

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].furniture:
            self._runs.append(
                unescape(OVERLONG_REFERENCE_PATTERN.sub("&#65533", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._link_length += (
                len(" ".join(self._runs[-1].split())) if self._open["a"] else 0
            )

    def _end_line(self) -> str:
        """Flush the current block and return its text, or an empty string if no line was emitted."""
        emitted_text = ""
        if text := " ".join("".join(self._runs).split()):
            in_prose = self._links <= 1 and any(
                self._open[tag] for tag in ("p", "h1", "h2", "h3")
            )
            if in_prose or 3 * self._link_length <= 2 * len(text):
                n_boundaries = self._boxes_left + self._boxes_entered
                weight = ARTICLE_WEIGHT if self._stack[-1].in_article else 1
                n_blank_lines = (
                    ARTICLE_GAP
                    if weight != self._last_weight
                    else n_boundaries and n_boundaries + self._paragraph_edge
                )
                is_headline = self._open["h1"] > 0 and not self._has_headline
                self._gap_start = len(self._lines)
                self._sets_off = is_headline or ARTICLE_WEIGHT in (
                    weight,
                    self._last_weight,
                )
                self._has_headline |= is_headline
                self._lines += [Line()] * n_blank_lines
                self._last_weight, emitted_text = weight, text
                self._lines.append(
                    Line(text, weight * max(len(text) - self._link_length, 1))
                )
                self._boxes_left = self._boxes_entered = self._paragraph_edge = 0
        self._runs, self._links, self._link_length = [], 0, 0
        return emitted_text

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in ("a", "li", "dd", "dt", "td", "th") and self._stack[-1].tag == tag:
            self._close(tag)
        parent = self._stack[-1]
        # Reset inherited markers: ancestors of the main content are just wrappers, and an article's header holds its title.
        is_title = (
            tag == "h1" and parent.in_article and parent.furniture <= HEADER_MARKERS
        )
        is_content = (
            is_title or tag == "main" or (tag == "article" and self._is_unread())
        )
        boilerplate_markers = frozenset() if is_content else parent.furniture
        if tag in self._furniture_tags:
            boilerplate_markers |= {tag}
        if attributes and tag not in ("html", "body", "main"):
            boilerplate_markers |= _find_boilerplate_markers(attributes)
        is_container = tag in CONTAINER_TAGS and not parent.in_article
        in_article = parent.in_article or tag in ("article", "main")
        self._stack.append(
            _Element(
                tag, is_container, in_article, boilerplate_markers, len(self._lines)
            )
        )
        self._open[tag] += 1
        self._links += tag == "a"
        self._boxes_entered += is_container
        self._paragraph_edge |= tag == "p"

    def _is_unread(self) -> bool:
        """Return whether no lines have been emitted yet and no aside, footer, header or nav element is open."""
        return not self._lines and not any(
            self._open[tag] for tag in ("aside", "footer", "header", "nav")
        )

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._paragraph_edge |= element.tag == "p"
            if element.is_box and self._boxes_entered:
                self._boxes_entered -= 1
            else:
                self._boxes_left += element.is_box
            if element.start == self._gap_start and element.tag != "p":
                self._join_sibling(element.start)

    def _join_sibling(self, start: int) -> None:
        """Shrink the gap before a single-block element if its previous sibling also contained a single block."""
        parent = self._stack[-1]
        if parent.single_end == start and not self._sets_off:
            del self._lines[start + self._sibling_gap : -1]
        self._stack[-1] = parent._replace(single_end=len(self._lines))


def find_content_span(lengths: list[int], window: int, threshold_ratio: float) -> slice:
    """Return the slice of lines covering all dense windows, extended to the nearest empty window on each side.

    A window of lines is dense if its total text length is at least ``threshold_ratio`` times that
    of the densest window, and empty if it contains no text.
    """
    window_sums = [sum(lengths[i : i + window]) for i in range(len(lengths) + 1)]
    threshold = threshold_ratio * max(window_sums)
    dense_indices = [
        i for i, total in enumerate(window_sums) if total and total >= threshold
    ]
    if not dense_indices:
        return slice(0, 0)
    start = max((i for i in range(dense_indices[0]) if not window_sums[i]), default=0)
    return slice(start, window_sums.index(0, dense_indices[-1]))


def main_text(html: str, window: int = 3, threshold_ratio: float = 0.4) -> str:
    """Return a page's main text blocks, joined by blank lines, with entities decoded and whitespace collapsed."""
    lines = _LineExtractor(
        BOILERPLATE_TAGS - {"form"} if _is_wrapped_in_form(html) else BOILERPLATE_TAGS,
        window - 1,
    ).strip(html)
    content_lines = lines[
        find_content_span([line.length for line in lines], window, threshold_ratio)
    ]
    return "\n\n".join(line.text for line in content_lines if line.text)


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: float = 0.4
) -> DataFrame:
    """Add or replace the ``text`` column with the :func:`main_text` of each row's full ``html``.

    Scripts, styles, forms, link lists and elements whose markup or heading identifies them as menus,
    ads, comments or similar boilerplate are removed. A null, empty or boilerplate-only page yields an
    empty string. ``surge`` is the threshold ratio for :func:`find_content_span`; windows tied for the
    highest density are all kept. Malformed markup is parsed on a best-effort basis. Rows, including
    duplicates, are processed independently, and other columns pass through.
    """
    if window < 1 or not 0 < surge <= 1:
        raise ValueError("window must be positive and surge a share above 0")

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, window, surge) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_slices(extract_batch, sanitize_text("html"), "string")
    )
