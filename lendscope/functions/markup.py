"""Extract text and attributes from HTML with CSS selectors.

Spark's XPath functions reject the unclosed tags found in real pages, so this is the only step of page
extraction that runs in Python. It only extracts strings, in a single pass per page; alignment, type
conversion, deduplication of fetches and joins are all left to Spark.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import from_arrow_type

from lendscope.functions.tags import (
    Tag,
    decode_text,
    find_element_ends,
    parse_tag,
    split_markup,
)
from lendscope.functions.text import as_column, contains_any
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SELECTOR_STEP = re.compile(r"(?:[^\s\[]|\[[^\]]*\])+")
_SELECTOR_CONDITION = re.compile(
    r"""([.#])([\w-]+)|\[([\w-]+)(?:([*~]?=)["']?(.*?)["']?)?\]"""
)
_OPERATORS = {
    "=": lambda value, expected: value == expected,
    "~=": lambda value, expected: expected in value.split(),
    "*=": lambda value, expected: expected in value,
}


@dataclass(frozen=True)
class Pick:
    """Specifies what to extract from the elements matching a CSS selector, in document order.

    Selectors support tag names, `.class`, `#id`, `[attr]`, `[attr=value]`, `[attr*=part]` and the descendant
    combinator (a space). Each element yields its text by default, or else its attribute `attr`, the text of
    each descendant matching `inner`, or, with `children`, the text of each child node other than `br`.
    With `index`, the result is the value for that match, or null if out of range; otherwise an array of all values.
    """

    selector: str
    attr: str | None = None
    index: int | None = None
    inner: str | None = None
    children: bool = False


def select_markup(page: Column | str, specs: Mapping[str, Pick]) -> Column:
    """Extract a struct with one field per selector spec. A null page is treated as empty."""
    specs = dict(specs)
    selectors = {
        text: _parse_selector(text)
        for spec in specs.values()
        for text in (spec.selector, spec.inner)
        if text
    }
    steps = {step for selector in selectors.values() for step in selector}
    result_type = pa.struct({name: _result_type(spec) for name, spec in specs.items()})

    @arrow_udf(from_arrow_type(result_type))
    def select(pages: pa.Array) -> pa.Array:
        match_tag = lru_cache(maxsize=4096)(partial(_match_tag, steps))

        def extract(markup: str) -> tuple:
            parsed_page = _ParsedPage(markup, match_tag)
            return tuple(parsed_page.take(spec, selectors) for spec in specs.values())

        empty_result = extract("")
        return pa.array(
            [
                extract(markup) if markup else empty_result
                for markup in pages.to_pylist()
            ],
            result_type,
        )

    # Prefilter in the JVM: a page with none of the required class names or values can't match, so skip serializing it.
    literals = {_longest_literal(selectors[spec.selector]) for spec in specs.values()}
    return select(
        as_column(page)
        if "" in literals
        else when(contains_any(page, sorted(literals)), as_column(page))
    )


class _CompoundSelector(NamedTuple):
    """One selector step: a tag name (empty matches any tag) and (attribute, operator, value) conditions."""

    tag: str
    tests: tuple[tuple[str, str, str], ...]

    def accepts(self, attrs: Mapping[str, str]) -> bool:
        return all(
            name in attrs and _OPERATORS[op](attrs[name], expected)
            for name, op, expected in self.tests
        )


class _ParsedPage:
    """A page split into alternating text and markup. Elements are identified by the index of their start tag."""

    def __init__(
        self,
        markup: str,
        match_tag: Callable[[str], tuple[Tag, list[_CompoundSelector]]],
    ):
        self.parts = split_markup(markup)
        self.tags = []
        self.found = defaultdict(list)
        for pos in range(1, len(self.parts), 2):
            tag, steps = match_tag(self.parts[pos])
            self.tags.append(tag)
            for step in steps:
                self.found[step].append(pos)
        self.ends = find_element_ends(self.tags)

    def take(self, spec: Pick, selectors: Mapping[str, tuple[_CompoundSelector, ...]]):
        elements = self.select(selectors[spec.selector])
        inner = self.select(selectors[spec.inner]) if spec.inner else []

        def extract_value(pos: int):
            if spec.attr:
                return self.tags[pos // 2].attrs.get(spec.attr.lower())
            if spec.inner:
                return [
                    self.text(child)
                    for child in inner[
                        bisect(inner, pos) : bisect(inner, self.ends[pos] - 1)
                    ]
                ]
            return self.child_texts(pos) if spec.children else self.text(pos)

        if spec.index is None:
            return [extract_value(pos) for pos in elements]
        return (
            extract_value(elements[spec.index])
            if -len(elements) <= spec.index < len(elements)
            else None
        )

    def select(self, steps: tuple[_CompoundSelector, ...]) -> list[int]:
        """Find matching elements. An element is a descendant if it starts before the maximum end of earlier matches."""
        matches = self.found[steps[0]]
        for step in steps[1:]:
            max_ends = [0]
            for pos in matches:
                max_ends.append(max(max_ends[-1], self.ends[pos]))
            matches = [
                pos
                for pos in self.found[step]
                if pos < max_ends[bisect(matches, pos - 1)]
            ]
        return matches

    def text(self, pos: int) -> str:
        return "".join(map(decode_text, self.parts[pos + 1 : self.ends[pos] : 2]))

    def child_texts(self, parent: int) -> list[str]:
        texts, pos = [], parent + 1
        while pos < self.ends[parent]:
            if pos in self.ends:
                if self.tags[pos // 2].name != "br":
                    texts.append(self.text(pos))
                # An element with no explicit end tag ends where the next one starts.
                pos = max(self.ends[pos], pos + 1)
                continue
            if pos % 2 == 0 and self.parts[pos]:
                texts.append(decode_text(self.parts[pos]))
            pos += 1
        return texts


def _match_tag(
    steps: set[_CompoundSelector], markup: str
) -> tuple[Tag, list[_CompoundSelector]]:
    """Parse a tag and return it with the selector steps it matches. Only start tags can match."""
    tag = parse_tag(markup)
    is_start_tag = tag.name and not tag.is_end
    return tag, [
        step
        for step in steps
        if is_start_tag and step.tag in (tag.name, "") and step.accepts(tag.attrs)
    ]


def _parse_selector(selector: str) -> tuple[_CompoundSelector, ...]:
    steps = []
    for step in _SELECTOR_STEP.findall(selector) or [" "]:
        tag = _SELECTOR_CONDITION.sub("", step)
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(f"unsupported selector: {selector!r}")
        conditions = [
            {".": ("class", "~=", name), "#": ("id", "=", name)}.get(
                prefix, (attr.lower(), op or "*=", value)
            )
            for prefix, name, attr, op, value in _SELECTOR_CONDITION.findall(step)
        ]
        steps.append(_CompoundSelector(tag.lower(), tuple(conditions)))
    return tuple(steps)


def _longest_literal(selector: tuple[_CompoundSelector, ...]) -> str:
    words = [
        word
        for step in selector
        for _, _, value in step.tests
        for word in re.findall(r"(?a)[\w-]+", value)
    ]
    return max(words, key=len, default="")


def _result_type(spec: Pick) -> pa.DataType:
    element_type = (
        pa.list_(pa.string())
        if not spec.attr and (spec.inner or spec.children)
        else pa.string()
    )
    return pa.list_(element_type) if spec.index is None else element_type
