"""The text blocks of a web page, in page order, each with its place in the page's markup."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not shown as text of the page.
UNSEEN = frozenset("script style title noscript template textarea select button iframe object svg canvas audio video math".split())
# An open element of the second kind ends where one of the first begins beside it.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

_NAME_WORDS = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Block:
    """``path`` names the open elements from the outside in, each with the words of its class, id and role."""

    text: str
    path: tuple[tuple[str, ...], ...]
    link_chars: int


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, ...]] = []
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.unseen: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, tuple(self.open), min(self.link_chars, len(text))))
        self.parts.clear()
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.append(tag)
        elif tag in UNSEEN:
            self.unseen.append(tag)
        elif tag in INLINE:
            if tag == "a":
                self.in_link = True
            elif tag == "br":
                self.parts.append(" ")
        else:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
            while self.open and self.open[-1][0] in ENDED_BY.get(tag, ()):
                self.open.pop()
            if tag not in VOID:
                names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
                self.open.append((tag, *_NAME_WORDS.findall(names.lower())))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Outside of void elements, browsers read <x/> as <x>; an empty unseen element must not hide what follows.
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.end_block()
            if any(element[0] == tag for element in self.open):
                while self.open.pop()[0] != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.link_chars += len(data)


def page_blocks(html: str) -> list[Block]:
    """All visible text blocks of a page; white space inside a block is one space.

    Unclosed and misplaced tags are read much as browsers read them.
    """
    reader = _Blocks()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
