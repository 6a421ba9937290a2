"""Parse a web page into lines of text, one per block.

Boilerplate is replaced by a blank line: scripts, and elements marked as menus, ads, comments and
similar. Each layout tag also adds a blank line. More markup between two text blocks therefore
means a larger gap between their lines, although markup alone separates two paragraphs by at most
one line. The boundary of an article or main element always produces a wide gap.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise
from typing import NamedTuple

EDGE_LINES = 3


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements, grouped by how they affect the text in and around them.
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_TEXT_BLOCK_TAGS = _HEADING_TAGS | _parse_name_set(
    "address blockquote br caption dd details dl dt figcaption figure hgroup hr li ol p pre "
    "summary tbody td tfoot th thead tr ul"
)
_LAYOUT_TAGS = _parse_name_set(
    "article aside body center dialog div fieldset footer form header html main menu nav section "
    "table"
)
_BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas datalist dialog footer form label menu nav object select svg "
    "template video"
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": (_TEXT_BLOCK_TAGS | _LAYOUT_TAGS) - {"br"},
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th tr"),
    "th": _parse_name_set("td th tr"),
    "tr": _parse_name_set("tr"),
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply search "
    "share sidebar social sponsor sponsored subscribe toolbar widget"
)
# Classes with these prefixes or suffixes describe page state, e.g. "has-sidebar" or "menu-open".
_STATE_WORDS = _parse_name_set("category has no tag with without")
_STATE_SUFFIXES = _parse_name_set("closed disabled enabled open")

_TOKEN_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+) ((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?
         )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A block's text, its non-link character count and its location in the page.

    ``prominence`` is 2 inside an article, 1 elsewhere in the main element, and 0 otherwise.
    ``article`` identifies the outermost enclosing article, and ``block`` is the block's tag name.
    """

    text: str = ""
    prose_chars: int = 0
    prominence: int = 0
    article: int | None = None
    block: str = ""
    links: int = 0

    @property
    def is_heading(self) -> bool:
        return self.block in _HEADING_TAGS

    @property
    def is_loose(self) -> bool:
        """Whether the text is directly in a layout element, not a paragraph or other text block."""
        return self.block not in _TEXT_BLOCK_TAGS


class _Scope(NamedTuple):
    """Parser state for an open element, where ``number`` is its index among the page's tags.

    ``silent`` is set for all boilerplate, whose text is suppressed. ``barred`` is also set when
    this follows from the kind of element rather than just an author-chosen class, id or role.
    """

    tag: str = ""
    number: int = -1
    barred: bool = False
    silent: bool = False
    in_header: bool = False
    in_heading: bool = False
    in_link: bool = False
    prominence: int = 0
    article: int | None = None
    block: str = ""


def _tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag_name, is_end_tag, attributes)`` for each tag."""
    pos = 0
    while token := _TOKEN_PATTERN.search(page, pos):
        slash, name, attributes = token.groups("")
        name = name.lower()
        yield page[pos : token.start()], name, bool(slash), attributes
        pos = token.end()
        if name in _RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(
                page, pos
            )
            pos = end_tag.start() if end_tag else len(page)
    yield page[pos:], "html", True, ""


def _decoded(text: str) -> str:
    """Decode character references, truncating long numeric ones to avoid Python's digit limit."""
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _extract_attribute_markers(attributes: str) -> set[str]:
    """Return the words in an element's class, id and role, plus ``<hidden>`` if it is hidden."""
    markers = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            for label in value.split():
                words = [word.lower() for word in _NAME_WORD_PATTERN.findall(label)]
                if _STATE_WORDS.isdisjoint(words[:-1]) and _STATE_SUFFIXES.isdisjoint(
                    words[-1:]
                ):
                    markers.update(words)
        if name == "role":
            markers.add(f"<{value.lower()}>")
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            markers.add("<hidden>")
    return markers


def _enter_scope(
    parent: _Scope,
    tag: str,
    tag_index: int,
    attributes: str,
    inside_forms: bool,
    wrappers: Set[int],
) -> _Scope:
    markers = (
        _extract_attribute_markers(attributes)
        if attributes and tag not in ("html", "body", "main")
        else set()
    )
    markers.add(f"<{tag}>")
    prominence = 2 if "<article>" in markers else 1 if "<main>" in markers else 0
    contains_article = "<main>" in markers or tag_index in wrappers
    is_header = tag == "header" or (tag == "div" and "header" in markers)
    is_excluded = (
        parent.barred
        or (tag in _BOILERPLATE_TAGS and not (inside_forms and tag == "form"))
        or (tag == "header" and not parent.prominence)
        or "<hidden>" in markers
    )
    has_boilerplate_marker = not _BOILERPLATE_WORDS.isdisjoint(markers) or (
        is_header and not parent.prominence
    )
    return _Scope(
        tag,
        tag_index,
        is_excluded,
        is_excluded
        or ((parent.silent or has_boilerplate_marker) and not contains_article),
        (parent.in_header or is_header) and not contains_article,
        parent.in_heading or tag in _HEADING_TAGS,
        parent.in_link or (tag == "a" and "href" in attributes.lower()),
        max(parent.prominence, prominence),
        tag_index if prominence == 2 and parent.article is None else parent.article,
        (
            tag
            if (tag in _LAYOUT_TAGS or tag in _TEXT_BLOCK_TAGS)
            and not parent.in_heading
            else parent.block
        ),
    )


def extract_page_lines(page: str, inside_forms: bool = False) -> list[Line]:
    """Return the page's blocks in order, decoding character references and collapsing whitespace.

    Runs in linear time and tolerates malformed markup: unclosed elements end with their parent,
    and unmatched end tags are ignored. Only headings are kept from an article's own header.

    Wrappers are often named after everything they contain, e.g. "content-sidebar". Boilerplate
    names therefore never suppress the main element, and suppress the article containing the
    headline only if the page shows another one.
    """
    lines, wrappers = _read(page, inside_forms, frozenset())
    if wrappers and not any(line.prominence and line.prose_chars for line in lines):
        lines, _ = _read(page, inside_forms, wrappers)
    return lines


def _read(
    page: str, inside_forms: bool, wrappers: Set[int]
) -> tuple[list[Line], Set[int]]:
    """Parse a page and return its lines and a set of wrapper tag indices.

    The set is empty unless boilerplate names suppressed every headline. It then holds the first
    article with a headline and that article's ancestors.
    """
    lines: list[Line] = []
    scopes, open_tags = [_Scope()], Counter()
    fragments: list[str] = []
    prose_chars = links = gap = 0
    has_headline, headline_wrappers = False, set()

    def pop_scope() -> str:
        tag = scopes.pop().tag
        open_tags[tag] -= 1
        return tag

    for tag_index, (text, tag, is_end_tag, attributes) in enumerate(
        _tokenize_html(page)
    ):
        scope = scopes[-1]
        if text and not scope.silent and (scope.in_heading or not scope.in_header):
            fragments.append(_decoded(text))
            is_article_cell = scope.prominence == 2 and scope.block in ("td", "th")
            if (
                not scope.in_link
                or (scope.in_heading and scope.prominence)
                or is_article_cell
            ):
                prose_chars += sum(map(len, fragments[-1].split()))
        if tag in _LAYOUT_TAGS or tag in _TEXT_BLOCK_TAGS:
            if block_text := " ".join("".join(fragments).split()):
                line = Line(
                    block_text,
                    prose_chars,
                    scope.prominence,
                    scope.article,
                    scope.block,
                    links,
                )
                lines += (
                    [Line()] * _count_blank_lines(lines[-1], line, gap) if lines else []
                )
                lines.append(line)
                gap = 0
            fragments, prose_chars, links = [], 0, 0

        if is_end_tag:
            while open_tags[tag] and pop_scope() != tag:
                pass
        elif tag:
            while tag in _IMPLICITLY_CLOSED_BY.get(scopes[-1].tag, ()):
                pop_scope()
            if tag not in _VOID_TAGS and not f" {attributes}".endswith(
                ('"/', "'/", " /")
            ):
                child = _enter_scope(
                    scopes[-1], tag, tag_index, attributes, inside_forms, wrappers
                )
                scopes.append(child)
                open_tags[tag] += 1
                links += tag == "a" and child.in_link and not child.silent
                if tag == "h1" and not child.barred:
                    has_headline |= not child.silent
                    if child.prominence == 2 and not headline_wrappers:
                        headline_wrappers = _get_article_path(scopes)
        # A suppressed element counts once, at its start tag, regardless of its contents.
        if not scope.silent and (
            tag in _LAYOUT_TAGS or (scopes[-1].silent and tag in _TEXT_BLOCK_TAGS)
        ):
            gap += 1
    return lines, set() if has_headline else headline_wrappers


def _count_blank_lines(previous: Line, current: Line, gap: int) -> int:
    """Return the number of blank lines between two text blocks separated by ``gap`` tags."""
    if (previous.prominence, previous.article) != (current.prominence, current.article):
        return max(gap, EDGE_LINES)
    are_paragraphs = all(
        line.prose_chars and not line.is_loose for line in (previous, current)
    )
    return min(gap, 1) if are_paragraphs else gap


def _get_article_path(scopes: list[_Scope]) -> set[int]:
    """Return the tag indices of the outermost open article and its ancestors."""
    return {child.number for parent, child in pairwise(scopes) if parent.prominence < 2}
