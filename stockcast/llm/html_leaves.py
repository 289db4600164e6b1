"""Parse HTML pages into text nodes (leaves), each with a bitmask describing its ancestor elements.

Malformed markup is parsed as leniently as in a browser, in time linear in the page length.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np

# Tags that indicate a leaf's text style, keyed by the mark they set in its path mask.
_STYLE_TAGS = {
    "link": "a",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dt dd",
    "cell": "td th caption",
    "quote": "blockquote pre figure",
    "emphasis": "b strong i em u code",
    "minor": "small time cite span",
    "division": "div section",
}
# Tag names and class, id or role keywords that identify a page region.
_REGION_KEYWORDS = {
    "story": "article post entry story",
    "main": "main content",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead banner topbar",
    "footer": "footer foot contentinfo copyright colophon",
    "sidebar": "aside sidebar side complementary widget related recommended",
    "notice": "dialog notice cookie cookies consent gdpr popup modal alert newsletter subscribe",
    "advert": "ad ads advert advertisement advertising promo sponsor sponsored",
    "form": "form button label search login signup",
    "comment": "comment comments reply replies respond discussion",
    "trimming": "share sharing social meta byline tags",
}
# Inline elements, void elements, and elements that render no text.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var
    wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Document-level elements, whose classes do not identify a region.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

MARK_BITS = {
    name: 1 << bit for bit, name in enumerate([*_STYLE_TAGS, *_REGION_KEYWORDS])
}
LANDMARK_MASK = MARK_BITS["story"] | MARK_BITS["main"]
BOILERPLATE_MASK = sum(MARK_BITS[name] for name in _REGION_KEYWORDS) - LANDMARK_MASK

_HIDDEN_BIT = 1 << len(MARK_BITS)
_MARKS_BY_KEYWORD = {
    word: MARK_BITS[name]
    for name, keywords in _REGION_KEYWORDS.items()
    for word in keywords.split()
}
_MARKS_BY_TAG = {
    tag: MARK_BITS[name] for name, tags in _STYLE_TAGS.items() for tag in tags.split()
} | _MARKS_BY_KEYWORD

# Each alternative always matches once started, up to end of input if needed, to avoid rescanning.
_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*+(?<=/))
          .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+))?""")
_OVERLONG_CHAR_REF_RE = re.compile("&#[0-9]{100,};?")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as ``has-sidebar`` or ``tag-social`` do not identify the element's region.
_MODIFIER_PREFIX_RE = re.compile("(?:has|no|with|without|tag|category)[-_]")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Leaves:
    """The concatenated leaves of a batch of pages; page ``i`` spans ``bounds[i]:bounds[i + 1]``.

    A block is a run of leaves separated only by inline tags. ``opens`` is true for its first leaf.
    ``paths`` holds one bitmask per leaf, combining the ``MARK_BITS`` of all its ancestor elements.
    """

    texts: list[str]
    paths: np.ndarray
    opens: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the length of each leaf in characters."""
        return np.fromiter(map(len, self.texts), np.int64, len(self.texts))

    def block_means(self, values: np.ndarray) -> np.ndarray:
        """Return, for each leaf, the length-weighted mean of ``values`` over its block."""
        block_ids = np.cumsum(self.opens) - 1
        lengths = self.lengths()
        return (
            np.bincount(block_ids, values * lengths) / np.bincount(block_ids, lengths)
        )[block_ids]


def parse_leaves(pages: Iterable[str | None]) -> Leaves:
    """Extract visible text from pages, decoding character references. Null pages have no leaves."""
    texts = []
    path_masks = []
    block_start_flags = []
    offsets = [0]
    marks_cache = {}
    for page in pages:
        pending_space = ""
        for text, path_mask, is_block_start in _iter_visible_text(
            page or "", marks_cache
        ):
            if text.isspace():
                pending_space = " "
                continue
            texts.append(pending_space + text)
            path_masks.append(path_mask)
            block_start_flags.append(is_block_start)
            pending_space = ""
        offsets.append(len(texts))
    path_masks = np.array(path_masks, np.int64)
    offsets = np.array(offsets)
    return Leaves(
        texts,
        path_masks & ~_layout_wrapper_marks(path_masks, offsets),
        np.array(block_start_flags, bool),
        offsets,
    )


def _layout_wrapper_marks(path_masks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each leaf, the boilerplate marks that come from layout wrappers.

    A mark counts as layout if it is set on every leaf of a page that contains a landmark.
    """
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    shared_marks = np.bitwise_and.reduceat(path_masks, starts)
    page_marks = np.bitwise_or.reduceat(path_masks, starts)
    return np.where(
        page_marks & LANDMARK_MASK, shared_marks & BOILERPLATE_MASK, 0
    ).repeat(sizes[sizes > 0])


class _OpenElementStack:
    """The stack of open elements, stored as (tag, nearest block tag, path mask) tuples."""

    def __init__(self) -> None:
        self._stack = [("", "", 0)]
        self._counts = Counter()

    def path(self) -> int:
        return self._stack[-1][2]

    def start(self, tag: str, marks: int) -> None:
        is_block = tag not in _INLINE_TAGS and not marks & _HIDDEN_BIT
        while is_block and self._stack[-1][1] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self.end(self._stack[-1][1])
        _, block_tag, path_mask = self._stack[-1]
        # Clear marks inherited from layout wrappers: any boilerplate around the main region, a form
        # around an article, or a header around an article's title.
        if tag == "main":
            path_mask &= ~BOILERPLATE_MASK
        elif tag == "article":
            path_mask &= ~MARK_BITS["form"]
        elif tag == "h1" and path_mask & MARK_BITS["story"]:
            path_mask &= ~MARK_BITS["header"]
        self._stack.append(
            (
                tag,
                block_tag if tag in _INLINE_TAGS and tag != "svg" else tag,
                path_mask | marks,
            )
        )
        self._counts[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._counts[tag]:
            closed_tag = self._stack.pop()[0]
            self._counts[closed_tag] -= 1


def _iter_visible_text(page: str, marks_cache: dict) -> Iterator[tuple[str, int, bool]]:
    """Yield each text node, its path mask, and whether only whitespace precedes it in its block."""
    open_elements = _OpenElementStack()
    is_block_start = True
    parts = iter(
        [*_MARKUP_RE.split(page.removeprefix("\ufeff")), *[None] * _MARKUP_RE.groups]
    )
    for text, _, is_end_tag, tag, attributes in zip(
        *[parts] * (1 + _MARKUP_RE.groups), strict=True
    ):
        text_mask = open_elements.path()
        if text and not text_mask & _HIDDEN_BIT and (text := _decode_char_refs(text)):
            yield text, text_mask, is_block_start
            is_block_start &= text.isspace()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            open_elements.end(tag)
        elif (
            tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and not _is_self_closing(attributes)
        ):
            if (tag, attributes) not in marks_cache:
                marks_cache[tag, attributes] = _element_marks(tag, attributes)
            open_elements.start(tag, marks_cache[tag, attributes])
        is_block_start |= (
            tag not in _INLINE_TAGS
            and not (text_mask | open_elements.path()) & _HIDDEN_BIT
        )


def _decode_char_refs(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text)) if "&" in text else text


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _element_marks(tag: str, attributes: str) -> int:
    marks = _HIDDEN_BIT if tag in _NON_TEXT_TAGS else _MARKS_BY_TAG.get(tag, 0)
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDDEN_STYLE_RE.search(value):
            marks |= _HIDDEN_BIT
        elif name in ("class", "id", "role"):
            tokens = [
                token
                for token in value.lstrip("\"'").split()
                if not _MODIFIER_PREFIX_RE.match(token)
            ]
            for word in _NAME_WORD_RE.findall(" ".join(tokens)):
                marks |= _MARKS_BY_KEYWORD.get(word.lower(), 0)
    return marks
