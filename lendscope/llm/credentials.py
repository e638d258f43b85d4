"""Secret scanning with multipart credential detection, using only built-in Spark expressions.

Strong matches are secrets in any context. Weak matches, such as a user name, a host or a random-looking token,
are harmless alone but can combine into a working credential. They are reported only if an interval
join finds a complementary part in the same scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lendscope.functions.arrays import let
from lendscope.functions.text import contains_any
from lendscope.llm.frames import unique_column_name, checkpoint_to_parquet

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Detector:
    """A rule that detects one kind of credential part in the leftmost non-overlapping matches of `pattern`.

    The part is the first capture group, which must end where the match does. Parts that don't match the
    `shape` regex are dropped. `clues` is a prefilter: texts containing none of these substrings are skipped.
    """

    kind: str
    role: str
    pattern: str
    shape: str = ""
    strong: bool = False
    clues: tuple[str, ...] = ("",)


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_CHARS = (":", "=")
_HOST = r"([A-Za-z0-9][A-Za-z0-9.-]*+(?::\d++)?+)(?!://)"
_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_PASSCODE = rf"""(?i)(?<![a-z])(?:pwd|pass|passphrase|pin|key|auth){_ASSIGNMENT_OPERATOR}([^\s"',;\[]+)"""
_ACCOUNT = rf"(?i)(?<![a-z])(?:(?:key|client|app|account)_?s?id|user(?:_?name)?|login|uid){_ASSIGNMENT_OPERATOR}([\w.@-]+)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _ASSIGNMENT,
        shape="^.{6}",
        strong=True,
        clues=_ASSIGNMENT_CHARS,
    ),
    Detector(
        "access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", strong=True, clues=("AKIA",)
    ),
    Detector("hex", SECRET, r"([0-9a-f]{24,})", strong=True),
    Detector(
        "short_assign", SECRET, _ASSIGNMENT, shape="^.{4,5}$", clues=_ASSIGNMENT_CHARS
    ),
    Detector("passcode", SECRET, _PASSCODE, shape="^.{4}", clues=_ASSIGNMENT_CHARS),
    Detector(
        "opaque",
        SECRET,
        r"(?<![\w+/.:-])([\w+/-]{20,}+={0,2})",
        shape=r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])",
    ),
    Detector(
        "url_password", SECRET, r"://[^\s/:@]++:([^\s/@\[]++)(?=@)", clues=("://",)
    ),
    Detector(
        "url_user", IDENTIFIER, r"://([^\s/:@\[]++)(?=:[^\s/@]++@)", clues=("://",)
    ),
    Detector("account", IDENTIFIER, _ACCOUNT, shape="^.{2}", clues=_ASSIGNMENT_CHARS),
    Detector("session_id", IDENTIFIER, r"(ASIA[A-Z0-9]{16,})", clues=("ASIA",)),
    Detector("url_host", ENDPOINT, rf"://(?:[^\s/@]++@)?{_HOST}", clues=("://",)),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}{_HOST}",
        clues=_ASSIGNMENT_CHARS,
    ),
)

# A scope ends at a blank line, a `[section]` header or a `---` separator.
_SCOPE_BOUNDARY_DETECTOR = Detector(
    "break", "break", r"(\n)(?=[\x20\t\r]*+\n|\[[\w .-]++\]\r?\n|---)", clues=("\n",)
)


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_gap: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `spans` column with the kind, start and end of each finding, sorted by start and then detector order.

    Offsets are zero-based code points, and the end is exclusive. Strong parts are always reported. A weak part
    requires a non-overlapping complement in the same scope: an identifier or endpoint for a secret, and a secret
    for an identifier or endpoint. `max_gap`, if set, limits the number of characters between the two.

    By default, a span covers only the value to redact. With `whole_matches`, the span of a strong part covers
    the full regex match, such as an assignment including the variable name.

    All rows are preserved and scanned independently, regardless of id. Null or empty texts have no spans.
    """
    row_key = struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))
    # Project the key first: in the same select as the generator, the text would be rehashed for every part.
    texts = docs.select(row_key.alias("row"), coalesce(text_col, lit("")).alias("text"))
    parts = checkpoint_to_parquet(
        texts.select(
            "row", inline(_find_credential_parts(col("text"), detectors))
        ).distinct(),
        "credential-parts",
    )
    paired_parts = (
        _find_paired_in_scope(parts)
        if max_gap is None
        else _find_paired_nearby(parts, max_gap)
    )
    strong_parts = parts.filter("strong").withColumn(
        "start", col("match_start" if whole_matches else "start")
    )
    findings = strong_parts.unionByName(paired_parts)

    key_col = unique_column_name(docs, "row")
    findings_col = unique_column_name(docs, "findings")
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", "end", "kind"))
    )
    spans = transform(
        sorted_findings,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    spans_by_row = findings.groupBy(col("row").alias(key_col)).agg(
        spans.alias(findings_col)
    )
    # The null-safe comparison gives each side its own shuffle, which lets Spark split partitions skewed by duplicate rows.
    joined = docs.join(spans_by_row, row_key.eqNullSafe(col(key_col)), "left")
    return joined.withColumn(
        "spans", coalesce(findings_col, array().cast(SPANS_TYPE))
    ).drop(key_col, findings_col)


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each span in the text with `mask`, merging overlapping and adjacent spans first."""

    def to_events(span: Column) -> Column:
        # At the same offset, start events sort before end events.
        endpoints = (("start", False), ("end", True))
        return array(
            *(
                struct(span[field].alias("at"), lit(is_end).alias("closes"))
                for field, is_end in endpoints
            )
        )

    def find_merged_bounds(events: Column) -> Column:
        depths = _prefix_sums(
            transform(events, lambda event: when(event["closes"], -1).otherwise(1))
        )
        outer_events = zip_with(
            events,
            depths,
            lambda event, depth: when(depth + event["closes"].cast("int") == 1, event),
        )
        return concat(
            array(lit(0)), array_compact(outer_events)["at"], array(length(text))
        )

    def apply_mask(chars: Column, bounds: Column) -> Column:
        # Index into a character array, since `substring` would rescan the text from the start for every segment.
        def extract_segment(i: Column) -> Column:
            start = get(bounds, i)
            end = get(bounds, i + 1)
            segment_chars = transform(
                sequence(start, end - 1), lambda offset: get(chars, offset)
            )
            return when(start < end, concat_ws("", segment_chars)).otherwise("")

        return concat_ws(
            mask, transform(sequence(lit(0), size(bounds) - 2, lit(2)), extract_segment)
        )

    segment_bounds = let(
        sort_array(flatten(transform(spans, to_events))), find_merged_bounds
    )
    masked = let(
        split(text, ""),
        lambda chars: let(segment_bounds, lambda bounds: apply_mask(chars, bounds)),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def _find_credential_parts(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the credential parts in a text, each tagged with its scope index."""

    def assign_scopes(sorted_parts: Column) -> Column:
        scopes = _prefix_sums(
            transform(sorted_parts, lambda part: (part["detector"] < 0).cast("int"))
        )
        scoped_parts = zip_with(
            sorted_parts, scopes, lambda part, scope: part.withField("scope", scope)
        )
        return F.filter(scoped_parts, lambda part: part["detector"] >= 0)

    def with_scopes(parts: Column) -> Column:
        return when(
            size(parts) > 0,
            let(
                sort_array(
                    concat(parts, _run_detector(text, _SCOPE_BOUNDARY_DETECTOR, -1))
                ),
                assign_scopes,
            ),
        )

    return let(
        concat(
            *(_run_detector(text, detector, i) for i, detector in enumerate(detectors))
        ),
        with_scopes,
    )


def _run_detector(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return the spans that a detector matches in the text.

    Spark doesn't expose match offsets, so they are computed from the cumulative lengths of matches and the gaps between them.
    """
    pattern = lit(detector.pattern)

    def build_span(match: Column, end: Column) -> Column:
        metadata = {
            "detector": detector_index,
            "kind": detector.kind,
            "role": detector.role,
            "strong": detector.strong,
        }
        metadata_cols = (lit(value).alias(name) for name, value in metadata.items())
        start, match_start = (end - length(match[name]) for name in ("value", "whole"))
        span = struct(
            start.alias("start"),
            end.alias("end"),
            *metadata_cols,
            match_start.alias("match_start"),
        )
        return when(match["value"].rlike(detector.shape), span)

    def build_spans(matches: Column) -> Column:
        gaps = split(text, detector.pattern)
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match["whole"])
        )
        return array_compact(zip_with(matches, _prefix_sums(lengths), build_span))

    def build_match(value: Column, full_match: Column) -> Column:
        return struct(value.alias("value"), full_match.alias("whole"))

    def locate_values(values: Column) -> Column:
        matches = zip_with(values, regexp_extract_all(text, pattern, 0), build_match)
        return when(size(values) > 0, let(matches, build_spans))

    values = when(
        contains_any(text, detector.clues), regexp_extract_all(text, pattern, 1)
    )
    return coalesce(let(values, locate_values), array())


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with doubling strides, since appending one element at a time takes quadratic time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def _find_paired_in_scope(parts: DataFrame) -> DataFrame:
    """Return the weak parts that have a non-overlapping complementary part in the same scope.

    The minimum end and maximum start of the complementary parts are enough to tell whether any lies entirely
    before or after a weak part, so each part is compared with one aggregated row regardless of scope size.
    """
    flagged_parts = parts.withColumn("is_secret", col("role") == SECRET)
    scope_bounds = flagged_parts.groupBy("row", "scope", "is_secret").agg(
        F.min("end").alias("end"), F.max("start").alias("start")
    )
    same_scope = [
        col(f"weak.{name}") == col(f"others.{name}") for name in ("row", "scope")
    ]
    is_complementary = col("weak.is_secret") != col("others.is_secret")
    is_disjoint = (col("others.end") <= col("weak.start")) | (
        col("others.start") >= col("weak.end")
    )
    weak_parts = flagged_parts.filter(~col("strong")).alias("weak")
    return weak_parts.join(
        scope_bounds.alias("others"),
        [*same_scope, is_complementary, is_disjoint],
        "semi",
    ).drop("is_secret")


def _find_paired_nearby(parts: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak parts that have a complementary part within `max_gap` characters in the same scope.

    Uses a binned range join: parts are matched only in bins containing or adjacent to their start and end
    offsets, which bounds the comparisons per part regardless of how many parts the document has.
    """
    bin_width = max_gap + 1

    def explode_bins(*positions: Column) -> Column:
        return explode(
            array_distinct(
                array(*(floor(position / bin_width) for position in positions))
            )
        )

    start, end = col("start"), col("end")
    weak_parts = parts.filter(~col("strong")).withColumn(
        "cell", explode_bins(start - max_gap, start, end, end + max_gap)
    )
    other_parts = parts.withColumn("cell", explode_bins(start, end))
    gap = greatest(
        col("other.start") - col("weak.end"), col("weak.start") - col("other.end")
    )
    same_bin = [
        col(f"weak.{name}") == col(f"other.{name}") for name in ("row", "scope", "cell")
    ]
    is_complementary = (col("weak.role") == SECRET) != (col("other.role") == SECRET)
    paired_parts = weak_parts.alias("weak").join(
        other_parts.alias("other"),
        [*same_bin, is_complementary, gap.between(0, max_gap)],
        "semi",
    )
    return paired_parts.drop("cell").distinct()
