"""Parse an HTML page into a tree of block elements and the visible text blocks they contain."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
IGNORED_TAGS = frozenset("audio button canvas object select svg template video".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Keywords in a class, id or role that identify an advert, even inside a paragraph.
ADVERT_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored".split()
)
# These tags wrap the whole page, and are often hidden only until a script has run.
PAGE_TAGS = frozenset({"html", "head", "body"})
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Any unclosed element outside this set is closed along with its paragraph.
_ENCLOSING_TAGS = BLOCK_TAGS | IGNORED_TAGS

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_IGNORED_ATTRIBUTE_HINT = re.compile("hidden|style|class|id|role", re.IGNORECASE)
# Modifier classes such as has-sidebar or ads-enabled describe an element's state, not its type.
_DESCRIPTIVE_NAME = re.compile(
    r"""(?<!\S) (?: (?:tag|category|(?:\S*[-_])?(?:has|no|with))[-_]\S*
                  | \S*[-_](?:enabled|disabled|allowed|open|closed|free)(?!\S) )""",
    re.VERBOSE,
)
# Numeric suffixes are stripped from words. Generated alphanumeric identifiers are kept intact.
_NAME_WORD = re.compile(r"([A-Z]?[a-z]++|[A-Z]+)[0-9]*+(?![a-z])|[A-Z]?[a-z0-9]++")


@dataclass(eq=False)
class Element:
    """A block-level or ignored element, with the ``words`` from its class, id and role."""

    tag: str
    parent: Element | None = None
    words: frozenset[str] = frozenset()
    is_hidden: bool = False
    in_article: bool = False
    is_leaf: bool = True

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, nearest first."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text between two block tags, with its link text length."""

    element: Element
    text: str
    link_chars: int


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    parsed = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(parsed.get(name, "") for name in ("class", "id", "role"))
    matches = _NAME_WORD.finditer(_DESCRIPTIVE_NAME.sub("", names))
    words = frozenset((match[1] or match[0]).lower() for match in matches)
    return words, "hidden" in parsed or bool(
        _HIDDEN_STYLE.search(parsed.get("style", ""))
    )


def _is_ignored(tag: str, attributes: str) -> bool:
    """Return whether an inline start tag opens a control, an advert or a hidden element."""
    words, is_hidden = (
        _parse_attributes(attributes)
        if _IGNORED_ATTRIBUTE_HINT.search(attributes)
        else ((), False)
    )
    return tag in IGNORED_TAGS or is_hidden or not ADVERT_KEYWORDS.isdisjoint(words)


def parse_html(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements in pre-order (root first) and text blocks in document order."""
    current = Element("body")
    elements, blocks, open_tags = [current], [], Counter()
    text_buffer, link_chars, in_link = [], 0, False

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            visible_element = next(
                element for element in current.lineage() if not element.is_hidden
            )
            blocks.append(Block(visible_element, text, min(link_chars, len(text))))
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current
        closed, current = current, current.parent
        open_tags[closed.tag] -= 1
        return closed.tag

    def open_element(
        tag: str, words: frozenset[str] = frozenset(), is_hidden: bool = False
    ) -> None:
        nonlocal current
        is_hidden = is_hidden or current.is_hidden
        current = Element(tag, current, words, is_hidden, open_tags["article"] > 0)
        elements.append(current)
        open_tags[tag] += 1

    parts = [None, None, None, None, *_MARKUP.split(html)]
    for slash, name, attributes, text in zip(*(parts[i::5] for i in range(1, 5))):
        tag = name and name.lower()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        if not tag or tag in VOID_TAGS or tag in PAGE_TAGS:
            text_buffer.append(" " if tag in ("br", "hr") else "")
        elif slash and open_tags[tag]:
            if tag in BLOCK_TAGS:
                flush_block()
                in_link = False
            while close_element() != tag:
                pass
        elif tag in BLOCK_TAGS:
            flush_block()
            if not slash:
                while open_tags["p"] and current.tag not in _ENCLOSING_TAGS:
                    close_element()
                while current.tag in ("p", *HEADINGS, *IMPLIED_END_TAGS.get(tag, ())):
                    close_element()
                current.is_leaf = False
                open_element(
                    tag, *(_parse_attributes(attributes) if attributes else ())
                )
        elif not slash and not attributes.endswith("/"):
            # Track same-name tags inside an ignored element so their end tags don't close it early.
            if open_tags[tag] or _is_ignored(tag, attributes):
                open_element(tag, is_hidden=True)
        if text and not current.is_hidden:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
    flush_block()
    return elements, blocks
