"""Parse possibly malformed HTML into text blocks annotated with their position in the DOM."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tag groups: headings, block-level elements, void elements and boilerplate containers.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
NON_NESTING_TAGS = frozenset("a dd dt li option td th".split())
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies search share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Content levels declared by the markup, from weakest to strongest: none, main content, article.
UNDECLARED, MAIN, ARTICLE = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block and its position in the DOM.

    ``markup`` holds the preceding tags. ``slot`` is a hash of the block-level ancestors, ``depth``
    is their count, and ``shared_depth`` is how many of them also contain the previous block.
    """

    markup: str
    text: str
    slot: int
    depth: int
    standing: int
    is_furniture: bool
    is_heading: bool
    is_links: bool
    shared_depth: int

    @property
    def is_prose(self) -> bool:
        return not (self.is_furniture or self.is_heading or self.is_links)


class _Element(NamedTuple):
    tag: str = ""
    slot: int = 0
    depth: int = 0
    standing: int = UNDECLARED
    is_furniture: bool = False
    is_heading: bool = False

    def child(self, tag: str, raw_attrs: str) -> "_Element":
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        path_hash = self.slot
        content_level = self.standing
        is_boilerplate = self.is_furniture
        if tag in BLOCK_TAGS:
            class_name = re.sub(r"\d+", "", attrs["class"]) if "class" in attrs else ""
            path_hash = zlib.crc32(f"{tag}.{class_name}".encode(), path_hash)
        if tag == "main" or attrs.get("role") == "main":
            content_level = max(content_level, MAIN)
            is_boilerplate = False
        elif tag == "h1" and self.tag == "header" and content_level == ARTICLE:
            is_boilerplate = False
        elif tag in BOILERPLATE_TAGS or (
            attrs and tag not in ("html", "body") and _has_boilerplate_attributes(attrs)
        ):
            is_boilerplate = True
        elif not is_boilerplate and (
            tag == "article" or attrs.get("itemprop") == "articlebody"
        ):
            content_level = ARTICLE
        depth = self.depth + (tag in BLOCK_TAGS)
        is_heading = self.is_heading or tag in HEADING_TAGS
        return _Element(
            tag, path_hash, depth, content_level, is_boilerplate, is_heading
        )


class _BlockParser:
    """Build blocks from tags and text in document order, tracking open elements on a stack."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.highest_standing = UNDECLARED
        self._stack = [_Element()]
        self._n_open = Counter()
        # Current block state: its containing element, preceding tags and buffered text.
        self._home = self._stack[0]
        self._tags = []
        self._shared_depth = 0
        self._pieces, self._n_linked = [], 0

    def text(self, text: str) -> None:
        # Skip inline boilerplate, such as a button inside a paragraph.
        if self._stack[-1].is_furniture <= self._home.is_furniture:
            self._pieces.append(unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            self._n_linked += len(text.strip()) if self._n_open["a"] else 0

    def tag(self, tag: str, is_end: bool, raw_attrs: str = "") -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            # The digit prefix makes the tag a single token that no ordinary word collides with.
            self._tags.append(f"{is_end:d}{tag}")
            if tag != "br":
                self._close("p")
        if is_end or (tag in NON_NESTING_TAGS and self._stack[-1].tag == tag):
            self._close(tag)
        self._shared_depth = min(self._shared_depth, self._stack[-1].depth)
        if (
            not is_end
            and tag not in VOID_TAGS
            and (tag == "a" or not raw_attrs.endswith("/"))
        ):
            self._stack.append(self._stack[-1].child(tag, raw_attrs))
            self._n_open[tag] += 1
            self.highest_standing = max(self.highest_standing, self._stack[-1].standing)
        if tag in BLOCK_TAGS:
            self._home = self._stack[-1]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            metadata = (
                *self._home[1:],
                2 * self._n_linked > len(text),
                self._shared_depth,
            )
            self.blocks.append(Block(" ".join(self._tags), text, *metadata))
            self._tags, self._shared_depth = [], self._home.depth
        self._pieces, self._n_linked = [], 0

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks, with entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. Unclosed elements end with their parent, and
    unmatched end tags are ignored. If the page declares an article (or, failing that, main
    content), everything outside it is marked as boilerplate.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.text(parts[0])
    for slash, tag, raw_attrs, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            parser.tag(tag.lower(), bool(slash), raw_attrs)
        if text:
            parser.text(text)
    parser.tag("html", is_end=True)
    return [
        (
            block._replace(is_furniture=True)
            if block.standing < parser.highest_standing
            else block
        )
        for block in parser.blocks
    ]


def _has_boilerplate_attributes(attrs: dict[str, str]) -> bool:
    """Return whether the attributes hide an element or mark it as boilerplate."""
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        words = re.findall(r"[a-z]+", name) or [""]
        describes_content = words[0] in ("has", "no", "with", "tag", "category")
        if not describes_content and BOILERPLATE_KEYWORDS & {words[0], words[-1]}:
            return True
    return False
