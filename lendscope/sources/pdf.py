"""Extract text runs from PDF files with a caller-supplied decoder. The library does not parse PDFs itself."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column

from lendscope.session import register_pickle_by_value
from lendscope.sources.files import decode_with

register_pickle_by_value(__name__)

# Fields: 1-based page number, start x, start y (increasing upward), width, font size and text.
TextRun = tuple[int, float, float, float, float, str]

# Maps a file's bytes to its text runs in any order, or to its full text with form feeds between pages.
# A decoder must raise if it cannot read the whole file, and emit unmapped glyphs in the `UNMAPPED_GLYPH` format.
PdfDecoder = Callable[[bytes], Iterable[TextRun] | str]

UNMAPPED_GLYPH = r"\(cid:\d+\)"

_GEOMETRY_FIELDS = dict.fromkeys(["x", "y", "width", "size"], pa.float64())
_TEXT_RUNS_TYPE = pa.list_(
    pa.struct({"page": pa.int32(), **_GEOMETRY_FIELDS, "text": pa.string()})
)


def extract_text_runs(content: Column | str, decoder: PdfDecoder) -> Column:
    """Return text runs as structs of `page`, `x`, `y`, `width`, `size` and `text`, or null if decoding fails."""

    def decode_runs(data: bytes) -> list[tuple]:
        runs = decoder(data)
        if isinstance(runs, str):
            runs = (
                (page, 0, 0, 0, 1, text)
                for page, text in enumerate(runs.split("\f"), start=1)
            )
        return [
            (int(page), *map(float, (x, y, w, size)), text.encode())
            for page, x, y, w, size, text in runs
            if text
        ]

    return decode_with(content, decode_runs, _TEXT_RUNS_TYPE)
