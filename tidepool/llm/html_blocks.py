"""Text blocks of an HTML page, each with the elements that it stands in.

A page is read once from start to end, in time that grows with its length
alone, however its markup is broken.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

#: Elements that belong to the text around them; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup and not text of the page; they last until their own end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in ("script", "style", "title", "textarea", "iframe")}
#: Elements with markup that is not text of the page; they end with the element around them at the latest.
HIDDEN = frozenset("template noscript select datalist optgroup option svg".split())
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements nested more deeply are left out of paths.
DEEPEST = 100

#: A tag from its first letter on. Quoted values may hold any character; a quote that never closes is a plain character.
TAG = re.compile(r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
#: The same where quotes have no meaning.
PLAIN_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    """Text with white space normalised, the tags and names of the elements around it, and its share of link text."""

    text: str
    path: tuple[str, ...]
    linked: float


def names_of(tag: str, attributes: str) -> str:
    """An element as words: its tag, and the parts of its class, id and role."""
    found = [word for match in NAMES.findall(attributes) for word in re.findall(r"[a-z]+", "".join(match).lower())]
    return " ".join([tag, *(f".{word}" for word in found)])


def ends_itself(attributes: str) -> bool:
    """Whether a tag closes with a slash of its own, not one that belongs to a value."""
    return attributes[-1:] == "/" and (attributes[-2:-1] or " ") in " \t\r\n\f\"'"


class Elements:
    """The open elements around the current text."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.names: list[str] = []
        self.open: Counter[str] = Counter()
        self.hidden = 0
        self.outside: tuple[str, ...] = ()
        self.paths: dict[tuple[str, ...], tuple[str, ...]] = {}

    def path(self) -> tuple[str, ...]:
        """The elements around shown text by name; equal paths of a page are one object."""
        path = self.outside if self.hidden else tuple(self.names)
        return self.paths.setdefault(path, path)

    def start(self, tag: str, attributes: str) -> None:
        if tag in SELF_CLOSING and self.tags and self.tags[-1] == tag:
            self.pop()
        if tag in HIDDEN and not self.hidden:
            self.outside = tuple(self.names)
        if len(self.tags) < DEEPEST or (tag in HIDDEN and not self.hidden):
            self.tags.append(tag)
            self.names.append(names_of(tag, attributes))
            self.open[tag] += 1
            self.hidden += tag in HIDDEN

    def pop(self) -> str:
        self.names.pop()
        tag = self.tags.pop()
        self.open[tag] -= 1
        self.hidden -= tag in HIDDEN
        return tag

    def ends_hidden(self, tag: str) -> bool:
        """Whether the end of this element would end the hidden one inside it too."""
        return self.open[tag] > 0 and tag not in self.tags[len(self.outside):]

    def end(self, tag: str) -> None:
        """Close the nearest element of this kind with all inside it; without one, nothing happens."""
        if self.open[tag]:
            while self.pop() != tag:
                pass


def find_blocks(page: str) -> list[Block]:
    """All text blocks of a page in order. Markup that is cut off or never closed ends with the page."""
    out: list[Block] = []
    around = Elements()
    parts: list[str] = []
    links = 0
    in_link = False
    pattern = TAG

    def add(piece: str) -> None:
        nonlocal links
        if piece and not around.hidden:
            parts.append(piece)
            links += len(piece) * in_link

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, around.path(), min(1.0, links / len(text))))
        parts.clear()
        links = 0

    at, sign = 0, page.find("<")
    while sign >= 0:
        kind = page[sign + 1:sign + 3]
        if not (kind[:1].isascii() and kind[:1].isalpha() or kind[:1] in ("/", "!", "?") and len(kind) > 1):
            sign = page.find("<", sign + 1)  # a plain character
            continue
        if kind[0] in "!?" or kind[0] == "/" and not (kind[1].isascii() and kind[1].isalpha()):
            add(page[at:sign])
            comment = page.startswith("!--", sign + 1)
            stop = page.find("-->", sign + 2) if comment else page.find(">", sign)
            at = len(page) if stop < 0 else stop + (3 if comment else 1)
            sign = page.find("<", at)
            continue
        tag_found = pattern.match(page, sign + 1)
        if tag_found is None and pattern is TAG:  # its quotes take up the rest of the page, so they can't be trusted
            pattern = PLAIN_TAG
            tag_found = pattern.match(page, sign + 1)
        if tag_found is None:  # no tag ends any more: the last one is cut off
            last = page.rfind("<")
            add(page[at:last])
            at = last if not re.match(r"</?[a-zA-Z]", page[last:last + 3]) else len(page)
            break
        add(page[at:sign])
        at = tag_found.end()
        ends, tag, attributes = tag_found[1], tag_found[2].lower(), tag_found[3]
        if tag in RAW:
            if not ends and not ends_itself(attributes):
                stop = RAW[tag].search(page, at)
                at = stop.end() if stop else len(page)
        elif tag in INLINE:
            if tag == "a":
                in_link = not ends
            elif tag == "br":
                add(" ")
        else:
            # hidden elements, and all inside them, leave the text around them in one block
            if tag not in HIDDEN and (not around.hidden or ends and around.ends_hidden(tag)):
                close()
                in_link = False
            if ends:
                around.end(tag)
            elif tag not in VOID and not ends_itself(attributes):
                around.start(tag, attributes)
        sign = page.find("<", at)
    add(page[at:])
    close()
    return out
