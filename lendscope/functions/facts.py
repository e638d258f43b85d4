"""Rule-based fact extraction from tokenized wealth-management announcements.

Each rule is a column expression over a document's token array, so extraction needs no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    concat,
    concat_ws,
    get,
    instr,
    lit,
    nullif,
    struct,
    substr,
    transform,
    when,
)

from lendscope.functions.arrays import let, positions_where
from lendscope.functions.text import slice_text
from lendscope.functions.values import parse_cn_amount

# Number of leading tokens to search for the company name.
HEADING_TOKENS = 10
# Company name suffixes: "company limited by shares" and "subsidiary".
COMPANY_SUFFIXES = ("股份有限公司", "子公司")
# The first character of 证券 ("securities"). It becomes a separate token in letter-spaced headings.
SPACED_HEADING_MARKER = "证"

# Keywords that appear around a purchase limit.
YUAN = "元"
CURRENCY = "币"
FUNDS = "资金"
AMOUNT = "额"
INVESTMENT_QUOTA = "投资额度"
AT_MOST = "不超过"
MORE_THAN = "超过"
NOT_OVER = "不超"
OVER = "超"
BEYOND = "过"
COLON = "："

# Keywords that introduce a product category.
PRODUCT_TYPE = "产品类型"
TYPE = "型"
CLASS = "类"
VARIETY = "品种"


def extract_city(tokens: Column | str) -> Column:
    """Extract the location from the company name, as a struct of `place` and `spaced_out`.

    Uses the last company name in the heading. `place` is the text in parentheses if present, otherwise the
    name's first two characters. `spaced_out` is true when a letter-spaced heading prevents extraction.
    """

    def extract_from_heading(heading: Column) -> Column:
        name_pos = array_max(
            positions_where(
                heading,
                lambda t: (t == SPACED_HEADING_MARKER)
                | _ends_with_any(t, *COMPANY_SUFFIXES),
            )
        )
        return let(
            name_pos, lambda i: parse_company_name(_make_token_getter(heading, i))
        )

    def parse_company_name(get_token: Callable[[int], Column]) -> Column:
        spaced_out = get_token(0).eqNullSafe(SPACED_HEADING_MARKER)
        place = when(get_token(-1) == ")", get_token(-2)).otherwise(
            slice_text(_substring_after(get_token(0), "（"), 0, 2)
        )
        return struct(
            when(~spaced_out, place).alias("place"), spaced_out.alias("spaced_out")
        )

    return let(F.slice(tokens, 1, HEADING_TOKENS), extract_from_heading)


def extract_amount_candidates(tokens: Column | str) -> Column:
    """Return a (`pos`, `rule`, `candidate`) struct for each phrase that may state a purchase limit."""

    def find_candidates(words: Column) -> Column:
        unit_positions = F.filter(
            positions_where(words, lambda word: word.contains(YUAN)),
            lambda pos: pos >= 2,
        )
        return array_compact(
            transform(unit_positions, lambda pos: _match_amount_phrase(words, pos))
        )

    return let(tokens, find_candidates)


def largest_amount(candidates: Column | str) -> Column:
    """Return a struct with the `yuan` and `text` of the largest candidate, breaking ties by earliest position."""

    def parse_candidate(candidate: Column) -> Column:
        text = candidate["candidate"]
        return struct(
            parse_cn_amount(text).alias("yuan"),
            (-candidate["pos"]).alias("earliness"),
            text.alias("text"),
        )

    return array_max(
        F.filter(
            transform(candidates, parse_candidate),
            lambda amount: amount["yuan"].isNotNull(),
        )
    )


def extract_amount(tokens: Column | str) -> Column:
    """Extract the largest purchase limit in a document. See `largest_amount` for the result format."""
    return largest_amount(extract_amount_candidates(tokens))


def extract_percentages(tokens: Column | str) -> Column:
    """Extract percentages in document order by joining each percent sign to the preceding token."""

    def find_percentages(words: Column) -> Column:
        sign_positions = positions_where(words, lambda word: word == "%")
        return transform(
            sign_positions, lambda pos: concat_ws("", get(words, pos - 1), lit("%"))
        )

    return let(tokens, find_percentages)


def extract_categories(tokens: Column | str) -> Column:
    """Extract product categories in document order.

    The value follows a `PRODUCT_TYPE` label within the same token, or a `VARIETY` label as the next token.
    A token that only contains `CLASS` is used only if it is the document's first match.
    """

    def find_categories(words: Column) -> Column:
        def parse_category(pos: Column, match_index: Column) -> Column:
            word = get(words, pos)
            return (
                when(
                    word.contains(PRODUCT_TYPE),
                    slice_text(_substring_after(word, TYPE), 1),
                )
                .when((match_index == 0) & word.contains(CLASS), word)
                .when(word.contains(VARIETY), get(words, pos + 1))
            )

        match_positions = positions_where(
            words, lambda word: word.contains(CLASS) | word.contains(VARIETY)
        )
        return array_compact(transform(match_positions, parse_category))

    return let(tokens, find_categories)


def _match_amount_phrase(words: Column, pos: Column) -> Column:
    """Return the first purchase-limit rule match ending at the currency unit token at `pos`, or null if none."""
    get_token = _make_token_getter(words, pos)
    two_before_prefix, before_prefix, prefix, number, unit = (
        get_token(offset) for offset in range(-4, 1)
    )
    yuan_pos = instr(unit, YUAN)
    short_unit = slice_text(unit, 0, 2)

    def extract_inline_amount(marker: str) -> Column:
        start = coalesce(nullif(instr(unit, CURRENCY), lit(0)), instr(unit, marker))
        return substr(unit, start + 1, yuan_pos - start)

    has_limit_prefix = (
        _ends_with_any(prefix, CURRENCY, FUNDS, AT_MOST)
        | ((yuan_pos < 3) & prefix.endswith(MORE_THAN))
        | ((prefix == BEYOND) & before_prefix.endswith(NOT_OVER))
        | before_prefix.endswith(INVESTMENT_QUOTA)
        | two_before_prefix.endswith(INVESTMENT_QUOTA)
    )
    has_amount_suffix = concat_ws("", unit, get_token(1), get_token(2)).contains(AMOUNT)
    rules = [
        # 不超过 500 万元
        ((yuan_pos <= 3) & has_limit_prefix, concat(number, short_unit)),
        # 不超过人民币800万元
        (unit.contains(BEYOND), extract_inline_amount(BEYOND)),
        # 不超出 人民币600 万 元 额度
        (
            (yuan_pos == 1) & before_prefix.contains(OVER) & has_amount_suffix,
            concat(_substring_after(prefix, CURRENCY), number, lit(YUAN)),
        ),
        # 金额：300 万元
        (
            (yuan_pos == 2) & _contains_all(number, AMOUNT, COLON),
            concat(_substring_after(number, COLON), short_unit),
        ),
        # 金额：200万元
        (_contains_all(unit, AMOUNT, COLON), extract_inline_amount(COLON)),
        # 额度不超人民币900万元
        (_contains_all(unit, AMOUNT, OVER, CURRENCY), extract_inline_amount(CURRENCY)),
    ]
    return coalesce(
        *(
            when(
                condition,
                struct(
                    pos.alias("pos"),
                    lit(rule_id).alias("rule"),
                    candidate.alias("candidate"),
                ),
            )
            for rule_id, (condition, candidate) in enumerate(rules, start=1)
        )
    )


def _make_token_getter(words: Column, pos: Column) -> Callable[[int], Column]:
    """Return a function that gets the token at an offset from `pos`, or null if out of bounds."""
    return lambda offset: get(words, pos + offset)


def _substring_after(word: Column, character: str) -> Column:
    """Return the substring after the first occurrence of `character`, or the whole word if it is absent."""
    return substr(word, instr(word, character) + 1)


def _ends_with_any(word: Column, suffix: str, *others: str) -> Column:
    return (
        word.endswith(suffix) | _ends_with_any(word, *others)
        if others
        else word.endswith(suffix)
    )


def _contains_all(word: Column, substring: str, *others: str) -> Column:
    return (
        word.contains(substring) & _contains_all(word, *others)
        if others
        else word.contains(substring)
    )
