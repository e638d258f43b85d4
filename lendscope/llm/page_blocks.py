"""Split an HTML page's visible text into blocks annotated with features from the markup."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from lendscope.functions.tags import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Tag,
    decode_text,
    find_element_ends,
    parse_tag,
    split_markup,
)
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template textarea title video".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CONTAINER_TAGS = frozenset("article center div main section td".split())
# Tags, ARIA roles, and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A paragraph, heading, table cell or other line of text on a page.

    `article` and `container` are the positions of the enclosing elements, with 0 meaning the page root. Containers
    with the same path of tags and classes have the same `style` hash.
    """

    text: str
    is_furniture: bool
    is_heading: bool
    is_links: bool
    article: int
    container: int
    style: int


class _ElementContext(NamedTuple):
    """Parser state that applies to the text inside an open element."""

    end: int
    is_block: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    in_header: bool = False
    in_heading: bool = False
    in_link: bool = False
    main: int = 0
    article: int = 0
    container: int = 0
    style: int = 0


def classify_tag(markup: str) -> tuple[Tag, str | None]:
    """Parse a tag and return it with its semantic category, which is None if the markup does not indicate one."""
    tag = parse_tag(markup)
    if not tag.name or tag.is_end or tag.name in ("html", "body"):
        return tag, None
    attrs = tag.attrs
    role = tag.attrs.get("role", "").lower()
    keywords = {
        word.lower()
        for word in _NAME_WORD.findall(
            f"{attrs.get('class', '')} {attrs.get('id', '')}"
        )
    }
    category_matches = {
        "unseen": tag.name in _HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", "")),
        "furniture": tag.name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        "main": "main" in (tag.name, role),
        "article": "article" in (tag.name, role)
        and keywords.isdisjoint({"comment", "reply"}),
        "suspect": tag.name == "form" or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS),
        "header": tag.name == "header" or "header" in keywords,
    }
    return tag, next(
        (category for category, is_match in category_matches.items() if is_match), None
    )


def extract_blocks(
    html: str, classify: Callable[[str], tuple[Tag, str | None]] = classify_tag
) -> list[Block]:
    """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parts = split_markup(html)
    classified_tags = [classify(markup) for markup in parts[1::2]]
    element_ends = find_element_ends([tag for tag, _ in classified_tags])
    anchor_pos = _find_content_anchor(classified_tags)
    blocks = []
    fragments = []
    context_stack = [_ElementContext(len(parts) + 1)]

    def flush_block() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            block_context = fragments[0][1]
            article = block_context.article or block_context.main
            # In an article's own header, headings are content but other text, such as the byline, is boilerplate.
            is_boilerplate = (
                block_context.is_furniture
                or block_context.in_header
                and not (article and block_context.in_heading)
            )
            is_link_dense = 2 * sum(
                len(fragment.strip())
                for fragment, context in fragments
                if context.in_link
            ) > len(text)
            layout_fields = article, block_context.container, block_context.style
            blocks.append(
                Block(
                    text,
                    is_boilerplate,
                    block_context.in_heading,
                    is_link_dense,
                    *layout_fields,
                )
            )
        fragments.clear()

    fragments.append((decode_text(parts[0]), context_stack[0]))
    for pos, (tag, category) in zip(
        range(1, len(parts), 2), classified_tags, strict=True
    ):
        is_boundary = tag.name in BLOCK_TAGS or tag.name == "br"
        while context_stack[-1].end <= pos:
            is_boundary |= context_stack.pop().is_block
        if is_boundary and fragments:
            flush_block()
        if element_ends.get(pos, pos) > pos:
            # A form or a class such as `has-sidebar` may wrap the whole page.
            wraps_content = (
                category in ("suspect", "header")
                and pos < anchor_pos < element_ends[pos]
            )
            context_stack.append(
                _enter_element(
                    context_stack[-1],
                    tag,
                    None if wraps_content else category,
                    pos,
                    element_ends[pos],
                )
            )
        if parts[pos + 1] and not context_stack[-1].is_unseen:
            fragments.append((decode_text(parts[pos + 1]), context_stack[-1]))
    flush_block()
    return blocks


def _find_content_anchor(classified_tags: Sequence[tuple[Tag, str | None]]) -> int:
    """Return the position of a known content element: the first main, article or h1, in that priority, or 0."""
    first_positions = {
        category or tag.name: 2 * i + 1
        for i, (tag, category) in reversed(list(enumerate(classified_tags)))
    }
    return (
        first_positions.get("main")
        or first_positions.get("article")
        or first_positions.get("h1", 0)
    )


def _enter_element(
    parent: _ElementContext, tag: Tag, category: str | None, start: int, end: int
) -> _ElementContext:
    is_block = tag.name in BLOCK_TAGS
    is_boilerplate = category in ("furniture", "suspect")
    container, style = parent.container, parent.style
    if tag.name in _CONTAINER_TAGS:
        container = start
        style = zlib.crc32(f"{tag.name} {tag.attrs.get('class')}".encode(), style)
    return _ElementContext(
        end,
        is_block,
        # Treat inline boilerplate, such as an ad label, as hidden so the rest of the line stays intact.
        parent.is_unseen or category == "unseen" or is_boilerplate and not is_block,
        parent.is_furniture or is_boilerplate,
        parent.in_header or category == "header",
        parent.in_heading or tag.name in HEADING_TAGS,
        parent.in_link or tag.name == "a",
        parent.main or (start if category == "main" else 0),
        parent.article or (start if category == "article" else 0),
        container,
        style,
    )
