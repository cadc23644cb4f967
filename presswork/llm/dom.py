"""Read HTML into a tree of blocks: the elements that start a new piece of text.

Inline markup only passes its text on to the block around it, and scripts,
styles and form controls are skipped, so a page becomes a short list of nodes.
Unclosed and misplaced tags are mended the way browsers do for the common cases.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>)""", re.S)
_NAMED = re.compile(r"""(?:^|[\s"'/])(class|id|role|data-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")  # a tag that the end of the page cuts off

# Elements whose content is never text of the page.
SKIPPED = frozenset(
    "script style title noscript template iframe svg math object select button textarea canvas audio video".split()
)
BLOCKS = frozenset(
    "body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd nav aside header footer form fieldset "
    "table thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary dialog hr center ins".split()
)
# A start tag of the first kind ends an open element of the second kind, up to the given border.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
}


@dataclass
class Page:
    """Blocks in page order; block 0 is the page itself."""

    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[str] = field(default_factory=lambda: [""])  # classes, id and role, in lower case
    parents: list[int] = field(default_factory=lambda: [-1])
    marked: list[bool] = field(default_factory=lambda: [False])  # labelled as article text
    pieces: list[tuple[int, str]] = field(default_factory=list)  # a block's text between its child blocks
    linked: list[int] = field(default_factory=lambda: [0])  # characters of a block's own text inside links


def parse(source: str) -> Page:
    page, stack, text, link, at = Page(), [0], [], False, 0

    def flush() -> None:
        if text:
            joined = " ".join("".join(text).split())
            if joined:
                page.pieces.append((stack[-1], joined))
            text.clear()

    def add(raw: str) -> None:
        if raw:
            plain = html.unescape(raw) if "&" in raw else raw
            text.append(plain)
            if link:
                page.linked[stack[-1]] += len(plain)

    def close(tags, border) -> None:
        for k in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[k]]
            if tag in tags:
                del stack[k:]
                return
            if tag in border:
                return

    while token := _TOKEN.search(source, at):
        add(source[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in SKIPPED:
            if not token[1] and not token[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            text.append(" ")
        elif tag == "a":
            link = not token[1]
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            flush()
            link = False
            if token[1]:
                close({tag}, set())
                continue
            if tag == "body":
                continue
            close({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote"})
            if tag in _ENDS:
                close(*_ENDS[tag])
            if tag == "hr":
                continue
            given = {k.lower(): v.strip("\"'") for k, v in _NAMED.findall(token[3])}
            page.tags.append(tag)
            page.names.append(" ".join(given.get(k, "") for k in ("class", "id", "role")).lower())
            page.marked.append(given.get("data-label") == "text")
            page.parents.append(stack[-1])
            page.linked.append(0)
            stack.append(len(page.tags) - 1)
    add(_CUT_TAG.sub("", source[at:]))
    flush()
    return page
