"""Splitting Arrow columns of text into words without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UPPER = range(0x41, 0x5B)
_SPACES = (0x20, *range(0x09, 0x0E))
_ALNUM = (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100))

#: Byte maps that lower-case A-Z and turn every separator into a blank.
BY_WHITESPACE = bytes(0x20 if b in _SPACES else b + 32 if b in _UPPER else b for b in range(256))
ALPHANUMERIC = bytes(
    b + 32 if b in _UPPER else b if b in _ALNUM else 0x20 for b in range(256)
)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, table: bytes = BY_WHITESPACE) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words start (one more at the end).

    ``table`` maps every byte of the UTF-8 text; separators must map to a
    blank. A null text has no words.
    """
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    _, offsets, data = texts.buffers()
    mapped = (data.to_pybytes() if data else b"").translate(table)
    texts = pa.Array.from_buffers(
        pa.string(), len(texts), [None, offsets, pa.py_buffer(mapped)], offset=texts.offset
    )
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.values
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return flat.filter(full), before[lists.offsets.to_numpy()]


def word_codes(words: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Each word's position in the list of distinct words, and that list as UTF-8."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.cast(pa.binary()).to_pylist()
