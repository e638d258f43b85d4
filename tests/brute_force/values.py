import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import regex

SPACE = "".join(regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001)))))


def parse_decimal(text):
    if isinstance(text, int | Decimal) and not isinstance(text, bool):
        return Decimal(text)
    cleaned = text.strip(SPACE).replace(",", "") if isinstance(text, str) else ""
    return Decimal(cleaned) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cleaned) else None


def parse_fixed_point(text, precision, scale, factor=1):
    value = parse_decimal(text)
    decimal_context = Context(prec=200)
    if value is None:
        return None
    value = decimal_context.multiply(value, factor).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, decimal_context
    )
    return value if abs(value) < 10 ** (precision - scale) else None


def money(text, factor=1):
    return parse_fixed_point(text, 18, 2, factor)


def rate(text):
    return parse_fixed_point(text, 9, 4)


def whole(text):
    value = parse_decimal(text)
    if value is None or value != int(value) or (isinstance(text, str) and "." in text):
        return None
    return int(value) if -(2**31) <= value < 2**31 else None


def day(text):
    text = (text or "").strip(SPACE)
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def slice_or_none(text, start, stop=None):
    return None if text is None else text[start:stop]


def concat_or_none(*parts):
    return None if None in parts else "".join(map(str, parts))


def parse_json(text):
    try:
        return json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def get_nested(value, *path):
    for key in path:
        try:
            value = None if isinstance(value, str) else value[key]
        except (TypeError, LookupError):
            return None
    return value


def bucket(months):
    if months is None:
        return None
    return next(
        (
            label
            for max_months, label in ((1, "1m"), (3, "3m"), (6, "6m"), (12, "12m"))
            if months <= max_months
        ),
        "over_12m",
    )
