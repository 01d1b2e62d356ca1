"""Parses possibly malformed HTML into text blocks with their tag paths, in one linear pass."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that start a new text block. Any other tag is inline and leaves the path unchanged.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    select summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})

# HTML allows some end tags to be omitted. Maps a start tag to the elements it closes, besides <p>.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    {"aside", "button", "dialog", "footer", "menu", "nav", "select"}
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    signup social sponsor sponsored subscribe widget""".split()
)
# Inline elements that can contain hidden text or an advert, and the keywords that indicate adverts.
_INLINE_CONTAINER_TAGS = frozenset({"a", "font", "ins", "small", "span"})
_ADVERT_WORDS = frozenset(
    {"ad", "ads", "adsbygoogle", "advert", "advertisement", "sponsored"}
)
# Keywords that indicate a content container. A header inside one belongs to the article, not the site.
_CONTENT_WORDS = frozenset({"article", "entry", "post", "story"})
_LANDMARKS = ("article", "main")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|audio|video|canvas)(?![\w-])
        (?: [^>]*+(?<=/)> | .*?(?:</(?P=raw)\s*>|\Z) )
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Modifier classes that describe a layout or a topic, such as has-sidebar or tag-cookies.
_MODIFIER = re.compile(r"(?:\b(?:has|with|no|tag|category))[-_]\S*")
# A character reference with thousands of digits exceeds Python's integer conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_FILTERABLE_ATTRIBUTE = re.compile(r"class|id|style", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root. `landmark` is its nearest article or main element.

    `role` is article, main or header, inferred from the element's tag, role or name. `headed` is
    the container a heading at this path applies to: the nearest non-header ancestor. `length` is
    the character count of the path and its descendants, excluding boilerplate.
    """

    parent: TagPath | None = None
    tag: str = ""
    role: str = ""
    hint: str = ""
    in_content: bool = False
    landmark: TagPath | None = None
    headed: TagPath | None = None
    furniture: bool = False
    length: int = 0

    @property
    def in_article(self) -> bool:
        return self.landmark is not None and self.landmark.role == "article"

    def lies_in(self, landmarks: Collection[TagPath]) -> bool:
        """Return whether the nearest landmark, or the one enclosing it, is in `landmarks`."""
        nearest = self.landmark
        return nearest is not None and (
            nearest in landmarks or nearest.parent.landmark in landmarks
        )


class Block(NamedTuple):
    """A text block with its tag path, parent element position and link character count."""

    path: TagPath
    container: int
    text: str
    linked: int


class _Element(NamedTuple):
    """A parsed start tag: its first class, id or role name, keywords, role and visibility."""

    label: str
    words: set[str]
    role: str
    hidden: bool
    decorative: bool


def _parse_element(tag: str, attributes: str) -> _Element:
    normalized = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    values = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(normalized)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {tag, *re.findall("[a-z]+", _MODIFIER.sub("", names))}
    roles = [role for role in _LANDMARKS if role in (tag, values.get("role"))]
    return _Element(
        label="" if tag == "p" else re.sub(r"\d+", "", "".join(names.split()[:1])),
        words=words,
        role=roles[0] if roles else "header" if words & {"header", "hgroup"} else "",
        hidden="hidden" in values
        or bool(_HIDING_STYLE.search(values.get("style", ""))),
        decorative=values.get("aria-hidden") == "true",
    )


def _get_boilerplate_hint(
    tag: str, element: _Element, parent: TagPath, in_content: bool
) -> str:
    """Return "surely" for definite boilerplate, "named" for suspected boilerplate, or "".

    Nested articles are suspected because HTML uses them to mark up user comments.
    """
    is_page_header = "header" in element.words and not in_content
    if (
        tag in _BOILERPLATE_TAGS
        or element.hidden
        or (is_page_header and tag == "header")
    ):
        return "surely"
    is_comment = element.role == "article" and parent.in_article
    is_suspected = (
        tag == "form" or element.decorative or element.words & _BOILERPLATE_WORDS
    )
    return "named" if is_suspected or is_page_header or is_comment else ""


def _mark_boilerplate(blocks: list[Block], paths: list[TagPath]) -> None:
    """Compute each path's text length and flag boilerplate paths in place.

    Suspected boilerplate is exempt if it wraps an h1 or main element and most of the text.
    """
    for block in blocks:
        block.path.length += len(block.text)
    main_paths = {path for path in paths if path.tag == "h1" or path.role == "main"}
    for path in reversed(paths[1:]):
        if path in main_paths:
            main_paths.add(path.parent)
        if not path.hint or (path.hint == "named" and path in main_paths):
            path.parent.length += path.length
    for path in paths[1:]:
        is_wrapper = (
            path.hint == "named"
            and path in main_paths
            and 2 * path.length > paths[0].length
        )
        path.furniture = path.parent.furniture or (bool(path.hint) and not is_wrapper)


class _BlockParser:
    """Tracks the stack of open elements and buffers the current text block."""

    def __init__(self) -> None:
        self.root = TagPath()
        self.paths: dict[tuple, TagPath] = {}
        self.blocks: list[Block] = []
        self.open = [(self.root, -1), (self.root, -1)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False
        self.muting: list[str] = []

    def add_text(self, text: str) -> None:
        if self.muting:
            return
        self.pieces.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
        self.linked += len(self.pieces[-1].strip()) if self.in_link else 0

    def inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        """Track link state and suppress text inside hidden or advert inline elements."""
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        if self.muting:
            if tag == self.muting[-1] and is_end_tag:
                self.muting.pop()
            elif tag == self.muting[-1]:
                self.muting.append(tag)
        elif (
            not is_end_tag
            and not attributes.endswith("/")
            and _FILTERABLE_ATTRIBUTE.search(attributes)
        ):
            element = _parse_element(tag, attributes)
            self.muting = (
                [tag] if element.hidden or element.words & _ADVERT_WORDS else []
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            (_, container), (path, _) = self.open[-2:]
            self.blocks.append(
                Block(path, container, text, min(self.linked, len(text)))
            )
        self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str, position: int) -> None:
        self.end_block()
        while (
            current_tag := self.open[-1][0].tag
        ) == "p" or current_tag in _IMPLIED_ENDS.get(tag, ()):
            self.end(current_tag)
        parent = self.open[-1][0]
        element = _parse_element(tag, attributes)
        is_landmark = element.role in _LANDMARKS
        in_content = (
            parent.in_content or is_landmark or bool(element.words & _CONTENT_WORDS)
        )
        path_fields = (
            parent,
            tag,
            element.role,
            _get_boilerplate_hint(tag, element, parent, in_content),
            in_content,
        )
        # Key articles by position so that an article never shares a path with sibling teasers.
        key = (*path_fields, position if element.role == "article" else element.label)
        if key not in self.paths:
            path = self.paths[key] = TagPath(*path_fields)
            path.landmark = path if is_landmark else parent.landmark
            path.headed = parent.headed if parent.role == "header" else parent
        self.open.append((self.paths[key], position))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.end_block()
        target_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_count >= 0:
            self.open_tags[self.open.pop()[0].tag] -= 1
        # Unclosed inline elements are closed with their enclosing block.
        self.in_link, self.muting = False, []


def parse_text_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the text blocks in document order, and all tag paths with parents before children."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in _INLINE_CONTAINER_TAGS:
            parser.inline(tag, markup["attributes"], bool(markup["end"]))
        elif tag in _BREAK_TAGS:
            parser.end_block()
        elif tag in _BLOCK_TAGS and markup["end"]:
            parser.end(tag)
        elif tag in _BLOCK_TAGS:
            parser.start(tag, markup["attributes"], position)
    parser.add_text(html[position:])
    parser.end_block()
    paths = [parser.root, *parser.paths.values()]
    _mark_boilerplate(parser.blocks, paths)
    return parser.blocks, paths
