"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, with blank lines at layout boundaries. Line lengths are summed
over a sliding window. The article starts where this density rises to a peak and ends where it falls to zero. Blank
lines are derived from tags rather than source line breaks, so minified pages also work.

Only content that never renders as text is stripped. Links and boilerplate tags or keywords lower a line's weight.
Boilerplate keywords are ignored on an element that contains the headline and most of the page's text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from basinflow.llm.text import map_texts

# Matches a comment, a raw-text element, a declaration, or a tag (capturing its closing slash, name and attributes).
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")

# Tags grouped by their effect on text flow.
_LAYOUT_TAGS = frozenset(
    "div section article main center td nav aside header footer form menu dialog".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre address figure figcaption table caption tr th details "
    "summary fieldset br hr".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _PARAGRAPH_TAGS
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NON_CONTAINER_TAGS = frozenset(
    "html head body br hr img input meta link base area col embed source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd tr td th option".split())
_NON_TEXT_TAGS = frozenset(
    "button select label svg template object video audio".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination masthead footer contentinfo copyright sidebar aside complementary widget "
    "related share social cookie cookies consent notice popup modal newsletter subscribe comment comments "
    "replies commentlist disqus adsbygoogle topbar topnav sidenav navbox sharing cookiebar gdpr alertdialog".split()
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as `has-sidebar`, `tag-cookies` and `post-header` contain a keyword but do not indicate boilerplate.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category)[-_]\S*|(?:post|entry|article)[-_]+header)"
)
# Common comment-section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?"
    r"|(?:1|leave a) (?:comment|reply)",
    re.IGNORECASE,
)
_LONGEST_BYLINE = 60
_FULL_PARAGRAPH = 200
_SHORTEST_MENU = 3
# Per-character weight for short trailing content after the article's container.
_TRAILER_WEIGHT = 0.1


def extract_main_text(
    pages: DataFrame, window_lines: int = 3, min_peak_ratio: float = 0.4
) -> DataFrame:
    """Add or replace a `text` column with the article extracted from `html`. Does not shuffle.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines. A window
    of `window_lines` lines counts as content if it reaches `min_peak_ratio` of the peak density in the page's
    largest text region, so equally dense regions are all kept. Comments without an identifying tag or class are
    detected by their heading, or as consecutive containers after the article that each start with a byline.

    Null or empty pages and pages without an article produce an empty string. Long pages are not truncated, and
    malformed markup is parsed on a best-effort basis. Duplicate rows are preserved, no other column is read, and
    empty input produces empty output.
    """

    def extract(chunk: list[bytes]) -> pa.Array:
        return pa.array(
            [
                extract_page_text(
                    html.decode(errors="replace"), window_lines, min_peak_ratio
                )
                for html in chunk
            ]
        )

    return pages.withColumn("text", map_texts("html", extract, "string"))


def extract_page_text(
    html: str, window_lines: int = 3, min_peak_ratio: float = 0.4
) -> str:
    """Extract the article text from a single HTML page."""
    blocks = _parse_text_blocks(html)
    weights = _compute_line_weights(blocks)
    first = min(weights, default=0)
    last = max(weights, default=0)
    lines = []
    lengths = []
    headlines = []
    previous = None
    for line_number, text, unlinked_length, element in blocks:
        weight = weights.get(line_number, 0)
        # Skip boilerplate embedded in the article so it does not split the text.
        if weight or not first < line_number < last:
            same_flow = previous is None or (
                weight == previous[0] and _in_same_flow(previous[1], element)
            )
            lines += [""] * (0 if same_flow else window_lines) + [text]
            lengths += [0] * (0 if same_flow else window_lines) + [
                weight * max(unlinked_length, element.article is not None)
            ]
            headlines += [len(lines) - 1] * (element.block == "h1" and weight > 0)
            previous = weight, element
    start, end = find_content_bounds(lengths, window_lines, min_peak_ratio, headlines)
    return "\n".join(filter(None, lines[start:end]))


def find_content_bounds(
    lengths: Sequence[float],
    window_lines: int,
    min_peak_ratio: float,
    headlines: Sequence[int] = (),
) -> tuple[int, int]:
    """Return the half-open line range from the first dense text region through the last.

    If the largest region or the one before it contains one of the `headlines`, the range starts at that region.
    """
    prefix_sums = [0] * window_lines + list(
        accumulate([*lengths, *[0] * (window_lines - 1)])
    )
    densities = [
        upper - lower for upper, lower in zip(prefix_sums[window_lines:], prefix_sums)
    ]
    regions = [
        list(lines)
        for has_text, lines in groupby(
            range(len(densities)), lambda line: densities[line] > 0
        )
        if has_text
    ]
    if not regions:
        return 0, 0
    profiles = [densities[region[0] : region[-1] + 1] for region in regions]
    largest = max(range(len(regions)), key=lambda i: sum(profiles[i]))
    threshold = min_peak_ratio * max(profiles[largest])
    dense_regions = [
        region
        for region, profile in zip(regions, profiles)
        if max(profile) >= threshold
    ]
    headline_regions = [
        region
        for region in regions[max(largest - 1, 0) : largest + 1]
        if not set(region).isdisjoint(headlines)
    ]
    return (headline_regions[-1] if headline_regions else dense_regions[0])[
        0
    ], dense_regions[-1][-1] + 2 - window_lines


def _compute_line_weights(blocks: list[_Block]) -> dict[int, float]:
    """Map each block's line number to its per-character weight, omitting zero-weight blocks."""
    content_blocks = [block for block in blocks if not block.element.is_marked]
    weights = {
        block.number: 1.0
        for block in _drop_menus(_select_article_blocks(_drop_comments(content_blocks)))
    }
    return weights | {
        block.number: _TRAILER_WEIGHT
        for block in _find_trailing_blocks(content_blocks)
        if block.number in weights
    }


def _drop_menus(blocks: list[_Block]) -> Iterator[_Block]:
    """Drop lines that are mostly links. Within a declared article, drop only runs of link-only lines."""

    def is_link(block: _Block) -> bool:
        is_link_only = block.unlinked < 3 <= len(block.text) or not block.unlinked
        is_link_heavy = (
            is_link_only
            if block.element.article
            else 2 * block.unlinked < len(block.text)
        )
        return is_link_heavy and block.element.block not in ("p", "h1")

    for are_links, run in groupby(blocks, is_link):
        run = list(run)
        if not are_links or len(run) < _SHORTEST_MENU:
            yield from (
                block for block in run if block.element.article or not are_links
            )


def _find_trailing_blocks(blocks: list[_Block]) -> list[_Block]:
    """Return the blocks after the container of the last headline and its body, unless they have two full paragraphs."""
    headline = max(
        (line for line, block in enumerate(blocks[:-1]) if block.element.block == "h1"),
        default=None,
    )
    if headline is None or blocks[headline].element.article:
        return []
    container = blocks[headline + 1].element
    while container.first_line > headline or container.tag == "section":
        container = container.parent
    body = blocks[headline + 1 : container.end_line]
    trailing = blocks[container.end_line :]
    is_byline = (
        len(body) == 1
        and len(body[0].text) <= _LONGEST_BYLINE
        and body[0].text[-1] not in ".?!"
    )
    return (
        []
        if is_byline
        or sum(block.unlinked >= _FULL_PARAGRAPH for block in trailing) >= 2
        else trailing
    )


def _unflag_content_wrapper(blocks: list[_Block], elements: list[_Element]) -> None:
    """Unflag suspected boilerplate around a headline if its body text exceeds the page's unflagged text.

    An `h2` counts as a headline when the page has no other sign of an article.
    """
    blocks, flagged_lengths = [
        block for block in blocks if not block.element.furniture
    ], Counter()
    for block in blocks:
        flagged_lengths[block.element.mark] += block.unlinked * block.element.is_marked
    for element in elements:
        if element.suspect:
            flagged_lengths[element] += flagged_lengths[element.parent.mark]
    content_blocks = [block for block in blocks if not block.element.is_marked]
    has_article = any(block.element.article for block in content_blocks)
    has_prose = any(block.unlinked > _LONGEST_BYLINE for block in content_blocks)

    def is_headline(element: _Element) -> bool:
        allow_h2 = not has_article and (element.mark.tag == "article" or not has_prose)
        return element.block == "h1" or element.block == "h2" and allow_h2

    flagged_headlines = [
        block
        for block in blocks
        if block.element.is_marked and is_headline(block.element)
    ]
    best = max(
        flagged_headlines,
        key=lambda block: flagged_lengths[block.element.mark],
        default=None,
    )
    if best and flagged_lengths[best.element.mark] - best.unlinked > sum(
        block.unlinked for block in content_blocks
    ):
        best.element.acquit()


def _drop_comments(blocks: list[_Block]) -> list[_Block]:
    """Drop containers with a comments heading after the headline, and comment threads after the article body."""
    headline = next(
        (line for line, block in enumerate(blocks) if block.element.block == "h1"),
        len(blocks),
    )
    content_blocks, line = blocks[: headline + 1], headline + 1
    body_end = _find_body_end(blocks, headline)
    posts = {
        start: post
        for start in range(line, len(blocks))
        if (post := _find_post_by_byline(blocks[start], start))
    }
    while line < len(blocks):
        _, text, _, element = blocks[line]
        is_container_heading = (
            element.block in _HEADING_TAGS
            and element.box is not None
            and element.box.first_line == line
        )
        if is_container_heading and _COMMENTS_HEADING.fullmatch(text):
            line = max(element.box.end_line, line + 1)
        elif thread_end := _find_thread_end(posts, line + is_container_heading):
            content_blocks += blocks[line:thread_end] if line < body_end else []
            line = thread_end
        else:
            content_blocks.append(blocks[line])
            line += 1
    return content_blocks


def _find_body_end(blocks: list[_Block], headline: int) -> int:
    """Return the end line of the smallest element that contains the headline and two paragraphs.

    Two are required because the first may be just a lead. A declared article is included in full, while a section
    is treated as only part of an article.
    """
    paragraphs = [
        block.element
        for block in blocks[headline + 1 :]
        if len(block.text) > _LONGEST_BYLINE
    ]
    if len(paragraphs) < 2:
        return len(blocks)
    article = paragraphs[1].article
    container = article if article and article.tag == "article" else paragraphs[1]
    while container.first_line > headline or container.tag == "section":
        container = container.parent
    return container.end_line


def _find_post_by_byline(block: _Block, line: int) -> _Element | None:
    """Return the multi-line container or list item this block starts, if it is a byline (short and not a sentence)."""
    _, text, _, element = block
    if (
        len(text) > _LONGEST_BYLINE
        or text[-1] in ".?!"
        or element.block in _HEADING_TAGS
    ):
        return None
    while element.first_line == line and element.end_line <= line + 1:
        element = element.parent
    return (
        element
        if element.first_line == line and element.tag in ("div", "section", "li")
        else None
    )


def _find_thread_end(posts: dict[int, _Element], line: int) -> int | None:
    """Return the end line of two or more consecutive sibling posts starting at `line`, or None."""
    thread = []
    while (post := posts.get(line)) and (
        not thread or (post.parent, post.tag) == (thread[0].parent, thread[0].tag)
    ):
        thread.append(post)
        line = post.end_line
    return line if len(thread) > 1 else None


def _select_article_blocks(blocks: list[_Block]) -> list[_Block]:
    """Narrow the blocks to the page's declared article content where possible.

    Prefer `article` elements if they contain the headline, then all declared main content if it contains the
    headline or over a third of the non-link text. Otherwise return all blocks.
    """
    main_blocks = [block for block in blocks if block.element.article]
    for candidates in [
        block for block in main_blocks if block.element.article.tag == "article"
    ], main_blocks:
        length, total_length = (
            sum(block.unlinked for block in group) for group in (candidates, blocks)
        )
        if (
            any(block.element.block == "h1" for block in candidates)
            or candidates is main_blocks
            and 3 * length > total_length
        ):
            return candidates
    return blocks


class _Block(NamedTuple):
    """A text block: its line number, text, length excluding links, and the element it starts in."""

    number: int
    text: str
    unlinked: int
    element: _Element


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with its line range and inherited context.

    `block`, `box` and `article` are the nearest block tag, layout container and declared article at or above it.
    `furniture` is set inside boilerplate tags. Weaker signals, such as a form or a boilerplate keyword, only set
    `suspect`. `mark` is the nearest element that was flagged as suspect, even if the flag was later cleared.
    """

    tag: str = ""
    attributes: str = ""
    parent: _Element | None = None
    block: str = ""
    box: _Element | None = None
    article: _Element | None = None
    first_line: int = 0
    end_line: int = sys.maxsize
    in_link: bool = False
    in_code: bool = False
    in_entry: bool = False
    furniture: bool = False
    hidden: bool = False
    suspect: bool = False
    mark: _Element | None = None
    n_paragraphs: int = 0

    @property
    def is_marked(self) -> bool:
        return self.furniture or self.mark is not None and self.mark.suspect

    def child(self, tag: str, attributes: str) -> _Element:
        child = _Element(
            tag,
            attributes,
            self,
            tag if tag in _BLOCK_TAGS else self.block,
            self.box,
            self.article,
        )
        is_anchor = (
            child.block in _HEADING_TAGS
            or tag == "section"
            and self.article is not None
        )
        keywords, hidden, is_main = (
            _parse_attributes(attributes, is_anchor)
            if attributes
            else (frozenset(), False, False)
        )
        is_main |= tag == "main"
        child.in_link = self.in_link or tag == "a" and "href" in attributes.lower()
        child.hidden = self.hidden or hidden or tag in _NON_TEXT_TAGS
        child.furniture = (
            self.furniture
            or tag in _BOILERPLATE_TAGS
            or tag == "header"
            and not self.article
        )
        # In code blocks, classes such as `comment` are only used for syntax highlighting.
        child.in_code = (
            self.in_code and tag not in _LAYOUT_TAGS or tag in ("pre", "code")
        )
        in_article = self.article is not None and self.article.tag == "article"
        has_boilerplate_keyword = (
            not keywords.isdisjoint(_BOILERPLATE_KEYWORDS) and not child.in_code
        )
        is_page_header = (tag == "header" or "header" in keywords) and not in_article
        # Nested articles are entries rather than replies when the outer article has no body of its own.
        child.in_entry = self.in_entry or tag == "article" and in_article
        is_reply = tag == "article" and in_article and self.article.n_paragraphs >= 2
        child.suspect = (
            tag == "form" or has_boilerplate_keyword or is_page_header or is_reply
        )
        child.mark = child if child.suspect else self.mark
        if tag in _LAYOUT_TAGS and not (tag == "td" and self.box):
            child.box = child
        if is_main or tag == "article" and not in_article:
            child.article = child
        if is_main or tag == "h1" and self.article:
            child.acquit()
        return child

    def acquit(self) -> None:
        """Clear `suspect` on enclosing elements, since a form or misleadingly named element may wrap the whole page."""
        wrapper = self.mark
        while wrapper and wrapper.suspect:
            wrapper.suspect, wrapper = False, wrapper.parent.mark


def _parse_attributes(
    attributes: str, is_anchor: bool
) -> tuple[frozenset[str], bool, bool]:
    """Return an element's class, id and role keywords, whether it is hidden, and whether it declares main content."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if is_anchor and not _BOILERPLATE_KEYWORDS.issuperset(
        re.findall("[a-z]+", values.get("id", "").lower())
    ):
        # Ignore heading and section ids such as `market-share`, which are slugs of their own text.
        values.pop("id", None)
    names = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(filter(None, map(values.get, ("class", "id", "role"))))
    ).lower()
    return (
        frozenset(
            re.findall("[a-z]+", _IGNORED_CLASS_PATTERN.sub("", names)) if names else ()
        ),
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE.search(values["style"])),
        values.get("role", "").lower() == "main"
        or values.get("itemprop", "").lower() == "articlebody",
    )


def _in_same_flow(first: _Element, second: _Element) -> bool:
    """Return whether consecutive blocks share an article or container, or are in nested or similar containers."""
    if first.article and second.article:
        return (
            first.article is second.article
            or "articlebody" in second.article.attributes.lower()
        )
    first_box, second_box = first.box, second.box
    if first_box is None or second_box is None:
        return first_box is second_box
    are_similar = (first.block, first_box.attributes, first_box.parent) == (
        second.block,
        second_box.attributes,
        second_box.parent,
    )
    return (
        are_similar
        or first_box is second_box
        or first_box.parent.box is second_box
        or second_box.parent.box is first_box
    )


class _OpenElementStack:
    """Tracks tag nesting, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        self.innermost = _Element()
        self.n_lines = 0
        self.opened = []
        self._counts = Counter()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            self.end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.innermost.tag == tag:
            self.end(tag)
        if tag not in _NON_CONTAINER_TAGS and not _SELF_CLOSING.search(attributes[-2:]):
            self.innermost = self.innermost.child(tag, attributes)
            self.innermost.first_line = self.n_lines
            self.opened.append(self.innermost)
            self._counts[tag] += 1

    def end(self, tag: str) -> None:
        remaining = max(self._counts[tag] - 1, 0)
        while self._counts[tag] > remaining:
            self._counts[self.innermost.tag] -= 1
            self.innermost.end_line = self.n_lines
            self.innermost = self.innermost.parent


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects very long integers, and eight digits already exceed the Unicode range.
    """
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _parse_text_blocks(html: str) -> list[_Block]:
    """Parse a page into text blocks in document order. Element line ranges count only non-boilerplate blocks."""
    # The split alternates between text and the four markup capture groups. A sentinel `hr` flushes the last block.
    parts = [*_MARKUP.split(html), None, "", "hr", ""]
    stack, fragments, blocks = _OpenElementStack(), [], []
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        element = stack.innermost
        if text and not element.hidden:
            fragments.append((_decode_entities(text), element))
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and fragments:
            # Drop inline boilerplate, such as share links, from the line.
            content = [
                (fragment, parent)
                for fragment, parent in fragments
                if not parent.is_marked
            ]
            fragments = (
                content
                if any(not fragment.isspace() for fragment, _ in content)
                else fragments
            )
            if line := " ".join("".join(fragment for fragment, _ in fragments).split()):
                link_length = sum(
                    len(" ".join(fragment.split()))
                    for fragment, parent in fragments
                    if parent.in_link
                )
                parent = next(
                    parent for fragment, parent in fragments if not fragment.isspace()
                )
                blocks.append(
                    _Block(len(blocks), line, len(line) - link_length, parent)
                )
                stack.n_lines += 1
                if (
                    parent.article
                    and len(line) > _LONGEST_BYLINE
                    and not (parent.is_marked or parent.in_entry)
                ):
                    parent.article.n_paragraphs += 1
            fragments = []
        if closing:
            stack.end(tag)
        else:
            stack.start(tag, attributes)
    _unflag_content_wrapper(blocks, stack.opened)
    content_offsets = dict(
        enumerate(
            accumulate((not block.element.is_marked for block in blocks), initial=0)
        )
    )
    for element in stack.opened:
        element.first_line = content_offsets[element.first_line]
        element.end_line = content_offsets.get(element.end_line, element.end_line)
    return blocks
