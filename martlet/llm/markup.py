"""Blocks of web pages: the tree of block elements and the text that stands directly in each.

Tags may be unclosed, misplaced or cut off, as browsers accept them. Inline elements belong to the block around them;
scripts, styles, comments and other elements without readable text are left out."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_HIDDEN = "script|style|template|noscript|title|svg|math|iframe|object|textarea|select|canvas|video|audio"
_TOKEN = re.compile(
    rf"<!--(?:.*?-->|.*)|<({_HIDDEN})(?=[\s/>])(?:.*?</\1\b[^>]*>|.*)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|</?[a-z!?][^>]*(?:>|$)""",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark meta meter nobr output "
    "progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
_VOID = frozenset("hr area base col embed param source track".split())
#: A start tag ends an open element of the first kind, unless one of the second kind was opened after it.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set()),
}


@dataclass
class Page:
    """Block elements in page order: tag, attributes and parent of each (the page itself is block 0), and the pieces of text
    as (block, text, characters in links)."""

    tags: list[str] = field(default_factory=lambda: ["page"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, str, int]] = field(default_factory=list)


def read_page(source: str) -> Page:
    """The blocks of a page. White space within a piece of text becomes one space."""
    page, stack, parts, links, in_link, at = Page(), [0], [], 0, False, 0

    def end_piece():
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            page.texts.append((stack[-1], text, min(links, len(text))))
        parts.clear()
        links = 0

    def add(raw: str):
        nonlocal links
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        links += len(text) if in_link else 0

    for found in _TOKEN.finditer(source):
        if found.start() > at:
            add(source[at : found.start()])
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not found[2]
            continue
        end_piece()
        if found[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if page.tags[stack[depth]] == tag:
                    del stack[depth:]
                    break
            continue
        if page.tags[stack[-1]] == "p":
            stack.pop()
        ended, kept = _ENDS.get(tag, ((), ()))
        for depth in range(len(stack) - 1, 0, -1) if ended else ():
            if page.tags[stack[depth]] in ended:
                del stack[depth:]
            elif page.tags[stack[depth]] not in kept:
                continue
            break
        if tag not in _VOID:
            page.tags.append(tag)
            page.attributes.append(found[4])
            page.parents.append(stack[-1])
            stack.append(len(page.tags) - 1)
    add(source[at:])
    end_piece()
    return page
