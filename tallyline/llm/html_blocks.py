"""Blocks of text in an HTML page, with the elements around them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Their content is not text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object"}
_ALONE = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# These stand inside a line; all other elements begin and end a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# A new element of these ends an open one of the same kind.
_SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    link_share: float


def page_blocks(html: str) -> list[Block]:
    """Blocks in page order: names of the open elements and their classes, and the plain text.

    White space becomes one space and character references are decoded. Unclosed and crossed
    elements are accepted.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    linked = links = at = 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(path, text, min(1.0, linked / len(text))))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal path, linked
        if text:
            if not parts or not path:
                path = tuple(x for name, names in stack for x in (name, *names))
            parts.append(text)
            linked += len(text) if links else 0

    while match := _TOKEN.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, name, rest = match.groups()
        if not name:
            continue
        name = name.lower()
        if name not in _INLINE:
            flush()
        if name == "br":
            parts.append(" ")
        if closing:
            if any(name == x for x, _ in stack):
                while stack.pop()[0] != name:
                    pass
                links = sum(x == "a" for x, _ in stack)
        elif name in _HIDDEN:
            if name != "svg" or not rest.endswith("/"):  # HTML's own elements can't close themselves
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif name not in _ALONE and not rest.endswith("/"):
            if name in _SIBLINGS:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
                    if stack[i][0] in ("ul", "ol", "dl", "table", "div", "article", "section"):
                        break
            names = tuple(part.lower() for x in _NAMES.findall(rest) for part in _PARTS.findall(x))
            stack.append((name, names))
            links += name == "a"
    add(html[at:])
    flush()
    return blocks
