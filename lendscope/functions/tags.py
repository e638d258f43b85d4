"""Tokenize HTML into text and tags, and find element boundaries, in linear time."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from html.entities import html5
from typing import NamedTuple

from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form header "
    "hgroup hr main menu nav ol p pre section summary table ul".split()
)
# Block-level elements, which start and end a line of text.
BLOCK_TAGS = _PARAGRAPH_CLOSING_TAGS | frozenset(
    "body caption dd dt head html li tbody td tfoot th thead tr".split()
)
# Inline elements, whose end tag does not close a block element that is still open inside them.
_INLINE_TAGS = frozenset(
    "a b big cite code em font i label mark nobr s small span strike strong sub sup tt u".split()
)
# Self-closing syntax (`<tag/>`) only creates an empty element within these.
_FOREIGN_TAGS = ("svg", "math")
# Maps a start tag to the open elements it implicitly closes and the containers that act as scope boundaries.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_PARAGRAPH_CLOSING_TAGS, (("p",), ("table", "button"))),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "li": (("li",), ("ul", "ol")),
    "a": (("a",), ("table",)),
    "body": (("head",), ()),
}

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_SCRIPT_OR_STYLE = "|".join(
    rf"{name}[\s/>].*?(?:</{name}\s*>|\Z)" for name in ("script", "style")
)
_TEXT_ONLY = "|".join(
    rf"{name}(?=[\s/>]){_INSIDE_TAG}>(?:[^<]++|<(?!/?{name}))*+</{name}\s*>"
    for name in ("title", "textarea")
)
# Matches a comment, a text-only element, a tag or a declaration, allowing for a page truncated inside one.
_MARKUP = re.compile(
    rf"(<(?:!--.*?(?:-->|\Z)|{_SCRIPT_OR_STYLE}|{_TEXT_ONLY}|/?[a-z]{_INSIDE_TAG}(?:>|\Z)|[!?][^>]*+(?:>|\Z)))",
    _FLAGS,
)
_TEXT_ELEMENT = re.compile(
    rf"(<(?:title|textarea){_INSIDE_TAG}>)(.*)(</\w+\s*>)", _FLAGS
)
_TAG_NAME = re.compile(r"<(/?)([a-z][^\s/>]*)", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", _FLAGS
)
# In an attribute, `&copy=1` is a URL query parameter, not a character reference.
_ATTRIBUTE_REFERENCE = re.compile(
    r"&(?:#\d+;?|#x[\da-f]+;?|([a-z\d]++(?:;|(?!=))))", _FLAGS
)


class Tag(NamedTuple):
    """A parsed markup token. `name` is None for comments, scripts, styles and declarations."""

    name: str | None
    is_end: bool = False
    self_closing: bool = False
    attrs: Mapping[str, str] | None = None


def split_markup(page: str) -> list[str]:
    """Split a page into undecoded text (even indexes) and markup (odd indexes)."""
    tokens = _MARKUP.split(page)
    parts = tokens[:1]
    for markup, text in zip(tokens[1::2], tokens[2::2], strict=True):
        text_element = markup[1] in "tT" and _TEXT_ELEMENT.fullmatch(markup)
        parts += (*text_element.groups(), text) if text_element else (markup, text)
    return parts


def parse_tag(markup: str) -> Tag:
    """Parse a markup token into its name and decoded attributes, keeping the first of any duplicate attribute."""
    name_match = _TAG_NAME.match(markup)
    name = name_match[2].lower() if name_match and markup.endswith(">") else None
    if name in (None, "script", "style"):
        return Tag(None)
    if name_match[1]:
        return Tag(name, is_end=True)
    attrs = {}
    for key, *value_groups in _ATTRIBUTE.findall(markup, name_match.end()):
        attrs.setdefault(
            key.lower(),
            _ATTRIBUTE_REFERENCE.sub(_decode_reference, "".join(value_groups)),
        )
    return Tag(name, self_closing=markup.endswith("/>"), attrs=attrs)


def decode_text(text: str) -> str:
    """Decode HTML character references."""
    # Embedded JSON has a quote every few characters; replacing those first saves most of the work.
    return html.unescape(text.replace("&quot;", '"')) if "&" in text else text


def find_element_ends(tags: Sequence[Tag]) -> dict[int, int]:
    """Map each element's start index to its end index in the output of `split_markup`, given its parsed tags."""
    ends = {}
    stack = []
    depths = defaultdict(list)
    block_depths = [-1]

    def innermost_depth(names: Iterable[str]) -> int:
        return max([depths[name][-1] for name in names if depths[name]], default=-1)

    def close_elements(depth: int, pos: int) -> None:
        while len(stack) > depth:
            name, start = stack.pop()
            if start not in ends:
                ends[start] = pos
                depths[name].pop()
            if name in BLOCK_TAGS:
                block_depths.pop()

    for index, (name, is_end, self_closing, _) in enumerate(tags):
        pos = 2 * index + 1
        if is_end and depths[name]:
            depth = depths[name][-1]
            if name in _INLINE_TAGS and block_depths[-1] > depth:
                ends[stack[depths[name].pop()][1]] = pos
            else:
                close_elements(depth, pos)
        elif name and not is_end:
            if name in _IMPLIED_END_TAGS:
                tags_to_close, scope_tags = _IMPLIED_END_TAGS[name]
                if (
                    depth := innermost_depth(tags_to_close)
                ) >= 0 and depth > innermost_depth(scope_tags):
                    close_elements(depth, pos)
            if (
                name in VOID_TAGS
                or self_closing
                and (name in _FOREIGN_TAGS or innermost_depth(_FOREIGN_TAGS) >= 0)
            ):
                ends[pos] = pos
                continue
            if name in BLOCK_TAGS:
                block_depths.append(len(stack))
            depths[name].append(len(stack))
            stack.append((name, pos))
    close_elements(0, 2 * len(tags) + 1)
    return ends


def _decode_reference(reference: re.Match) -> str:
    return (
        html5.get(reference[1], reference[0])
        if reference[1]
        else html.unescape(reference[0])
    )
