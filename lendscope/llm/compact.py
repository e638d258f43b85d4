"""Compressed encodings that reduce the shuffle size of page blocks and long numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from lendscope.llm.batches import to_list_array, lengths_to_offsets
from lendscope.llm.page_blocks import Block
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_METADATA_DTYPES = (bool, bool, bool, np.int32, np.int32, np.int64)
# Below this size, a zstd block isn't worth the overhead of its own entropy coding table.
_MIN_BLOCK_BYTES = 256


def pack_blocks(blocks: Sequence[Block], compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize and compress a page's blocks: count, markup metadata, then texts, which must not contain line feeds."""
    metadata = np.array([block[1:] for block in blocks], "<u4").T.tobytes()
    texts = "".join(f"{block.text}\n" for block in blocks).encode()
    return compressor.compress(len(blocks).to_bytes(4) + metadata + texts)


def unpack_blocks(pages: pa.ChunkedArray) -> pa.Array:
    """Decode each packed page into a list of structs with the fields of `Block`. Requires at least one page."""
    decompressor = zstandard.ZstdDecompressor()
    metadata = []
    texts = []
    for page in map(decompressor.decompress, pages.to_pylist()):
        count = int.from_bytes(page[:4])
        metadata.append(
            np.frombuffer(page, "<u4", len(_BLOCK_METADATA_DTYPES) * count, 4).reshape(
                len(_BLOCK_METADATA_DTYPES), count
            )
        )
        texts += page[4 + metadata[-1].nbytes :].split(b"\n")[:-1]
    columns = (
        column.astype(dtype)
        for column, dtype in zip(
            np.hstack(metadata), _BLOCK_METADATA_DTYPES, strict=True
        )
    )
    blocks = pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), *columns], names=Block._fields
    )
    return to_list_array(
        blocks, lengths_to_offsets([page.shape[1] for page in metadata])
    )


def pack_numbers(
    row_indices: np.ndarray, n_rows: int, *columns: np.ndarray
) -> pa.Array:
    """Compress uint32 columns into `n_rows` binary values, grouped by the ascending `row_indices`.

    The first column is ascending within each row and is delta-encoded. Values are split into byte planes to compress.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    values = np.array(columns, "<u4")
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    for row in range(n_rows):
        row_values = values[:, offsets[row] : offsets[row + 1]].copy()
        row_values[0, 1:] = np.diff(row_values[0])
        stream = compressor.compressobj(size=row_values.nbytes)
        parts = []
        for plane in np.concatenate(
            row_values[:, :, None].view(np.uint8).swapaxes(1, 2)
        ):
            parts.append(stream.compress(plane.tobytes()))
            if len(plane) >= _MIN_BLOCK_BYTES:
                parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        packed.append(b"".join([*parts, stream.flush()]))
    return pa.array(packed, pa.binary())


def unpack_numbers(
    packed: pa.Array | pa.ChunkedArray, n_columns: int
) -> list[np.ndarray]:
    """Decode the output of `pack_numbers` into the original row indices and columns."""
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for data in map(decompressor.decompress, packed.to_pylist()):
        planes = np.frombuffer(data, np.uint8).reshape(n_columns, 4, -1)
        parts.append(planes.swapaxes(1, 2).copy().view("<u4")[:, :, 0])
        parts[-1][0] = np.cumsum(parts[-1][0])
    row_indices = np.repeat(np.arange(len(parts)), [part.shape[1] for part in parts])
    return [row_indices, *np.hstack([np.zeros((n_columns, 0), np.int64), *parts])]
