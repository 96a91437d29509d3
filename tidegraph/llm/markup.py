"""HTML as a sequence of text blocks, each with the sections it lies in."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that stay within a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that form the section path of a block.
SECTIONS = frozenset("html head title body main article section nav header footer aside div form ul ol dl "
                     "table dialog menu figure details select button textarea p li blockquote".split())


def section_name(tag: str, attrs: str) -> str:
    """A tag with its classes, id and role, e.g. ``div.ad``."""
    names = " ".join(filter(None, (part for found in NAMED.findall(attrs) for part in found))).split() if attrs else []
    return ".".join([tag, *(name.lower().replace("/", "_") for name in names)])


def text_blocks(page: str) -> Iterator[tuple[str, str]]:
    """``(section path, text)`` of every block of a page, in page order.

    A section also yields an empty text where it opens.  Character references
    are decoded after markup is found, white space becomes one space, and a
    tag or comment that the end of the page cuts off is no text.
    """
    path: list[str] = ["html"]
    here, words = "html", []

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            yield here, text

    for token in TOKEN.finditer(page):
        kind = token.lastgroup
        if kind == "text":
            words.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag in ("br", "img"):
                words.append(" ")
            continue
        if not tag:
            continue
        yield from block()
        if not token["end"]:
            # The next block ends an open paragraph, and the next item of a list the one before it.
            for ended in ("p", "li") if tag == "li" else ("p",):
                if path[-1].split(".")[0] == ended:
                    path.pop()
            here = "/".join(path)
        if tag not in SECTIONS or tag == "html":
            continue
        if not token["end"]:
            path.append(section_name(tag, token["attrs"]))
            here = "/".join(path)
            yield here, ""
            continue
        depth = next((i for i in range(len(path) - 1, 0, -1) if path[i].split(".")[0] == tag), 0)
        if depth:
            del path[depth:]
            here = "/".join(path)
    yield from block()
