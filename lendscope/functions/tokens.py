"""Tokenization, sentence splitting and detection of unreadable text for Chinese documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_extract_all, when

from lendscope.functions.text import flatten_text

STATUS_READABLE = "ok"
STATUS_NOT_READABLE = "NR"
STATUS_UNMAPPED_GLYPHS = "NC"

# ASCII brackets and the percent sign are single-character tokens; everything else is split on whitespace.
_TOKEN = r"[()\[\]{}<>%]|[^\s()\[\]{}<>%]++"
# Use alternation: the JVM is many times slower at matching a class of several non-Latin characters.
_SENTENCE_TERMINATOR = r"(?:。|！|？|[!?])"
# Matches from a non-whitespace character through the next run of terminators, or else the last non-whitespace one.
_SENTENCE = rf"(?Us)(?=\S)(?:.*?{_SENTENCE_TERMINATOR}++|.*\S)"


def tokenize(text: Column | str) -> Column:
    """Split text into tokens. Numbers such as 5,000.00 and runs of Chinese characters are not split."""
    return regexp_extract_all(text, lit(f"(?U){_TOKEN}"), 0)


def text_status(text: Column | str) -> Column:
    """Return `NR` for null text or fewer than two tokens, `NC` for text starting like `(cid:12)`, otherwise `ok`."""
    second_token = regexp_extract(text, rf"(?U)\A\s*+(?:{_TOKEN})\s*+({_TOKEN})", 1)
    return (
        when(second_token.startswith("cid"), STATUS_UNMAPPED_GLYPHS)
        .when(second_token != "", STATUS_READABLE)
        .otherwise(STATUS_NOT_READABLE)
    )


def split_sentences(text: Column | str) -> Column:
    """Split text into trimmed sentences, keeping their terminators. A decimal point does not end a sentence."""
    return regexp_extract_all(flatten_text(text), lit(_SENTENCE), 0)
