"""Reading HTML into a tree of block elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: Comments, tags and declarations. Quotes only count where an attribute's value begins, so an apostrophe elsewhere
#: opens nothing. What is looked at is always used up, which keeps pages of any markup linear in time.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'=]|=\s*\"[^\"]*\"|=\s*'[^']*'|[=\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav noscript ol option p pre section "
    "select summary table tbody td template tfoot th thead tr ul".split()
)
#: Elements that end an open one of these kinds inside the same list, table or form.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th"),
}
SCOPES = frozenset("ul ol dl table select".split())
#: Blocks nested deeper than this stand side by side in the tree.
DEEPEST = 100

#: Elements that never belong to the main text.
OTHER_TAGS = frozenset("head nav footer aside form button select noscript template dialog menu".split())
#: Words that mark an element as something else than main text if its class, id or role is named for them.
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent "
    "contentinfo complementary cookie cookies dialog disqus footer gdpr login menu modal nav navbar navigation newsletter "
    "notice notices overlay pager pagination popup promo promotion promoted recommended related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that say how an element is laid out, not what it is: a "menu-box" is a menu, "related-work" nothing related.
LAYOUT_WORDS = frozenset(
    "actions area articles bar block body bottom box button buttons col column container content count feed form group header "
    "holder icons inner item items label left link links list main message more news pages panel posts rail reading right row "
    "section slot space stories strip text thread title toggle tools top topics unit wrap wrapper zone".split()
)
#: Elements that hold a page's main text whatever their class says.
WHOLE_TAGS = frozenset(["html", "body", "main", "article"])
#: Stands among the words of an element that is marked as something else.
MARK = "!"


def is_other(tag: str, words: frozenset[str] | set[str]) -> bool:
    return tag in OTHER_TAGS or (tag not in WHOLE_TAGS and MARK in words)


@dataclass(slots=True)
class Block:
    """A block element; ``parts`` are its texts and inner blocks in page order."""

    tag: str
    words: frozenset[str] = frozenset()
    parts: list = field(default_factory=list)

    @property
    def signature(self) -> str:
        """The tag with the words of its class, id and role; numbers in these are left out."""
        return " ".join([self.tag, *sorted(self.words)])

    def own_text(self) -> str:
        return clean("".join(p for p in self.parts if isinstance(p, str)))


def clean(text: str) -> str:
    """Character references decoded, white space as single spaces, trimmed."""
    return " ".join((unescape(text) if "&" in text else text).split())


def parse(html: str) -> Block:
    """The page as a tree of blocks. Missing end tags are added where the next block implies them."""
    root = Block("")
    stack = Open(root)
    at, end = 0, len(html)
    while at < end:
        match = _TOKEN.search(html, at)
        if match is None:
            stack.add(html[at:])
            break
        if match.start() > at:
            stack.add(html[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            stack.close(tag)
        elif tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else end
        elif tag in VOID:
            stack.add(Block(tag) if tag == "hr" else " " if tag == "br" else "")
        elif tag in BLOCKS:
            stack.make_room(tag)
            stack.begin(Block(tag, _words(match[3])))
        else:
            stack.push(tag)
    return root


def _words(attributes: str) -> frozenset[str]:
    """The words of class, id and role, with :data:`MARK` if one of these names is about something else than text.

    What a name is about says its last word, layout aside.
    """
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    words: set[str] = set()
    for name in names.split():
        parts = [w.lower() for w in _WORD.findall(name)]
        words.update(parts)
        while len(parts) > 1 and parts[-1] in LAYOUT_WORDS:
            parts.pop()
        if parts and parts[-1] in OTHER_WORDS:
            words.add(MARK)
    return frozenset(words)


class Open:
    """The open elements, innermost last, and how many there are of each tag."""

    def __init__(self, root: Block):
        self.items = [""]
        self.count: Counter[str] = Counter()
        self.blocks = [root]

    def push(self, tag: str) -> None:
        self.items.append(tag)
        self.count[tag] += 1

    def begin(self, block: Block) -> None:
        """Open a block inside the innermost one, or beside it if that is nested too deeply."""
        self.push(block.tag)
        self.blocks.append(block)
        if len(self.blocks) <= DEEPEST:
            self.blocks[-2].parts.append(block)
        elif is_other(self.blocks[-2].tag, self.blocks[-2].words):
            # Beside its marked parent it needs the mark itself.
            block.tag, block.words = self.blocks[-2].tag, self.blocks[-2].words

    def add(self, part: str | Block) -> None:
        inner = self.blocks[-1]
        if len(self.blocks) > DEEPEST:
            self.blocks[DEEPEST - 1].parts.append(Block(inner.tag, inner.words, [part]))
        else:
            inner.parts.append(part)

    def cut(self, k: int) -> None:
        """Close all elements from place ``k`` on."""
        for tag in self.items[k:]:
            self.count[tag] -= 1
            if tag in BLOCKS:
                self.blocks.pop()
        del self.items[k:]

    def close(self, tag: str) -> None:
        """End the innermost open ``tag``; an inline one only if no block began inside it."""
        if not self.count[tag]:
            return
        for k in range(len(self.items) - 1, 0, -1):
            name = self.items[k]
            if name == tag:
                self.cut(k)
                return
            if tag not in BLOCKS and name in BLOCKS:
                return

    def make_room(self, tag: str) -> None:
        """End the paragraph, item or cell that a new block can't stand in."""
        ended = ENDS.get(tag, ())
        if not any(self.count[name] for name in ("p", *ended)):
            return
        for k in range(len(self.items) - 1, 0, -1):
            name = self.items[k]
            if name == "p" or name in ended:
                self.cut(k)
                if not ended:
                    return
            elif name in SCOPES or (name in BLOCKS and not ended):
                return
