"""Read a web page into a tree of blocks, each holding its runs of text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import cached_property

# A tag also ends where the next one begins, so that a page of broken tags isn't searched to its end again and again.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<skip>script|style|noscript|template|svg|iframe|object|select|textarea|button|title)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^<>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|(?=<))"
    r"|<[!?/][^<>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
BLOCKS = frozenset(
    "html body main article section div header footer nav aside form fieldset figure figcaption p pre blockquote "
    "h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th hr address details summary dialog menu".split()
)
# An opening tag on the left ends an open element on the right if nothing on the stack bars it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


@dataclass
class Node:
    """A block element, or a run of text (tag ``#text``) inside one."""

    tag: str
    parent: int
    depth: int
    hints: str = ""
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def parse(page: str | None) -> list[Node]:
    """The page's nodes in page order, the root first; inline markup is dropped and character references are decoded."""
    nodes = [Node("#root", -1, 0)]
    stack, run, in_link = [0], None, 0
    last_close = (page or "").rfind(">")
    for m in TOKEN.finditer(page or ""):
        text, tag = m["text"], (m["tag"] or "").lower()
        if text == "<" and m.end() < len(page) and page[m.end()].isalpha() and m.end() > last_close:
            break  # a tag that the page's end cuts off
        if text is not None or tag == "br":
            if run is None:
                nodes.append(Node("#text", stack[-1], nodes[stack[-1]].depth + 1))
                run = nodes[-1]
            run.pieces.append(" " if text is None else html.unescape(text))
            if in_link and text:
                run.link_chars += len(text.strip())
        elif tag == "a":
            in_link = not m["end"]
        elif tag in BLOCKS:
            run = None
            if m["end"]:
                at = next((k for k in range(len(stack) - 1, 0, -1) if nodes[stack[k]].tag == tag), None)
                if at is not None:
                    del stack[at:]
                continue
            if nodes[stack[-1]].tag == "p":
                stack.pop()
            while nodes[stack[-1]].tag in ENDS.get(tag, ()):
                stack.pop()
            if tag == "hr":
                continue
            hints = " ".join(h.strip("\"'") for h in HINT.findall(m["attrs"])).lower()
            nodes.append(Node(tag, stack[-1], nodes[stack[-1]].depth + 1, hints))
            stack.append(len(nodes) - 1)
    return nodes
