"""Quality rules: a table of thresholds, compiled into one projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lendscope.functions.arrays import let
from lendscope.functions.text import contains_any
from lendscope.llm.frames import WORD_PATTERN, expand_struct, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Takes the space before the word along, since looking behind at every character costs four times as much.
_LETTERLESS_WORD = r"\s[^\s\p{L}]++(?!\S)"
_BULLET_START = r"^\s*+[-*•‣◦▪·]"
_ELLIPSIS_END = r"(?:\.\.\.|…)\s*+$"
_NGRAM_SIZE = 3

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he i in is it not of on or she that the they this to was we with you
    au avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui se sur un une vous
    als auf das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von wir zu
    al como con de del el en es la las lo los no para pero por que se su un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A text passes if the measure `count`, divided by the measure `per` if one is named, is within the bounds.

    Bounds are inclusive and compared in whole numbers, so nothing is rounded and a ratio of 0 to 0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def fails(self, measures: Column) -> Column:
        def excess(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(1_000_000)
            return (
                measures[self.count] * ratio.denominator
                - (measures[self.per] if self.per else 1) * ratio.numerator
            )

        too_low = lit(False) if self.at_least is None else excess(self.at_least) < 0
        too_high = lit(False) if self.at_most is None else excess(self.at_most) > 0
        return too_low | too_high


# A text that fails one of these is too short or too repetitive for any use.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("letterless_words", "n_letterless_words", per="n_words", at_most=0.25),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.6),
    QualityRule("repeated_line_text", "dup_line_chars", per="line_chars", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the measures of each whole text, the names of its `failed_rules`, and `kept` if there are none.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`, `n_letterless_words`, `n_stop_words`
    - `n_repeat_words`: words in a three-word window that the text has more than once, the first time included
    - `n_lines`, `line_chars`, `n_bullet_lines`, `n_ellipsis_lines`: of the lines that have a word
    - `n_dup_lines`, `dup_line_chars`: of those among them that equal an earlier one

    Every row is judged on its own, without a shuffle. A null text counts as empty: all its measures are 0.
    """

    def judged(measures: Column) -> Column:
        failures = (when(rule.fails(measures), rule.name) for rule in rules)
        failed = array_compact(array(*failures).cast("array<string>"))
        return measures.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text = coalesce(text_col, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = let(
        split_words(text),
        lambda found: let(
            lines, lambda filled: _compute_metrics(text, found, filled, stop_words)
        ),
    )
    return expand_struct(docs, let(measured, judged))


def _compute_metrics(
    text: Column, all_words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def trails_off(line: Column) -> Column:
        return contains_any(line, ("...", "…")) & line.rlike(_ELLIPSIS_END)

    counts = {
        "n_words": size(all_words),
        "word_chars": chars(all_words),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(_LETTERLESS_WORD)
        ),
        "n_stop_words": size(
            F.filter(all_words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_ngram_words(all_words),
        "n_lines": size(lines),
        "line_chars": chars(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "dup_line_chars": chars(lines) - chars(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET_START))),
        "n_ellipsis_lines": size(F.filter(lines, trails_off)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Sorting brings equal windows together, which keeps the work near linear in the length of the text.

    They are sorted as numbers, a hash above a position. Only those that share a hash are then compared as text.
    """

    def key(window: Column, start: Column) -> Column:
        return shiftleft(xxhash64(window), 32).bitwiseOR(start)

    def sharing_hash(keys: Column) -> Column:
        neighbours = arrays_zip(
            keys.alias("own"), F.slice(keys, 2, size(keys)).alias("next")
        )
        alike = F.filter(
            neighbours,
            lambda pair: shiftright(pair["own"].bitwiseXOR(pair["next"]), 32) == 0,
        )
        return let(alike, lambda pairs: array_union(pairs["own"], pairs["next"]))

    def spelt_out(suspect: Column) -> Column:
        start = suspect.bitwiseAND(2**31 - 1).cast("int")
        window = concat_ws(
            " ", *(get(all_words, start + i) for i in range(_NGRAM_SIZE))
        )
        return struct(window.alias("window"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
            )

        starts = F.filter(ordered, is_repeated)["start"]
        return size(
            array_distinct(
                flatten(
                    transform(starts, lambda at: sequence(at, at + _NGRAM_SIZE - 1))
                )
            )
        )

    n_windows = greatest(size(all_words) - _NGRAM_SIZE + 1, lit(0))
    windows = arrays_zip(
        *(F.slice(all_words, i + 1, n_windows) for i in range(_NGRAM_SIZE))
    )
    suspects = let(sort_array(transform(windows, key)), sharing_hash)
    return let(sort_array(transform(suspects, spelt_out)), covered)
