"""Text blocks of a web page, with the path of elements that each lies in."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements that do not begin a new block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style noscript template iframe object svg canvas select textarea button".split())
#: Elements that may stand in the head. Anything else ends it, also without an end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that a new one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_WORDS = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str]] = [("", "")]
        self.hidden = 0
        self.parts: list[str] = []
        self.begun = False
        self.linked = 0
        self.path = ""
        self.found: list[tuple[str, str, float]] = []

    def cut(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((self.path, text, min(1.0, self.linked / len(text))))
        self.parts, self.begun, self.linked = [], False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.leave("head")
        if tag not in INLINE:
            self.cut()
            if tag == "body":
                self.leave("head")
            if tag in SELF_CLOSING or (tag not in VOID and self.inside("p")):
                self.leave(tag if tag in SELF_CLOSING else "p")
        if tag not in VOID:
            names = " ".join(_WORDS.findall(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))
            self.stack.append((tag, f"{self.stack[-1][1]}/{tag} {names}".rstrip()))
            self.hidden += tag in HIDDEN

    def inside(self, tag: str) -> bool:
        return any(t == tag for t, _ in self.stack)

    def leave(self, tag: str) -> None:
        """Closes the innermost such element; a list item or cell only within its own list or table."""
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place][0] == tag:
                self.hidden -= sum(t in HIDDEN for t, _ in self.stack[place:])
                del self.stack[place:]
                return
            if tag in SELF_CLOSING and self.stack[place][0] in ("ul", "ol", "dl", "table", "article", "section", "div"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place][0] == tag:
                self.hidden -= sum(t in HIDDEN for t, _ in self.stack[place:])
                del self.stack[place:]
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and data.strip():
            self.leave("head")
        if not self.hidden:
            if not self.begun:
                self.path, self.begun = self.stack[-1][1], bool(data.strip())
            self.parts.append(data)
            if any(t == "a" for t, _ in self.stack):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[str, str, float]]:
    """``(path, text, share of linked characters)`` of every visible block, in page order.

    Character references are decoded and white space becomes single spaces. Broken markup is read as far as
    it goes; a null or blank page has no blocks.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.cut()
    return parser.found
