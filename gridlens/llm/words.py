"""Words of many texts at once, as numbers, for operators that count them in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands between texts and pieces; no UTF-8 text holds this byte.
MARK = b"\xff"
#: Text handled at once, in bytes; its words take about ten times as much.
CHUNK = 4 << 20
#: Texts handled at once, so that 16 bits number them.
MOST = 1 << 16


def byte_table(breaks: bytes = b"") -> bytes:
    """Lower-cases A-Z and turns each byte of breaks into MARK."""
    return bytes(MARK[0] if b in breaks else b + 32 if 65 <= b <= 90 else b for b in range(256))


def chunks(batches: Iterable[pa.RecordBatch], text: str, size: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Slices of batches with about size bytes of text each: one text at least, MOST at most."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            stop = min(stop, start + MOST)
            yield batch.slice(start, stop - start)
            start = stop


def encode(texts: pa.Array, table: bytes) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in order, as places in a list of distinct words.

    Place 0 is MARK. It follows each text, and stands for each byte that the
    table turns into it. Words are separated by ASCII white space; null texts are
    empty.
    """
    joined = b" \xff ".join(t.encode() if t else b"" for t in texts.to_pylist())
    words = [MARK, *joined.translate(table).replace(MARK, b" \xff ").split(), MARK]
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy()[1:], coded.dictionary
