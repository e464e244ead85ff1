"""Document fingerprints from content-defined chunks.

A gear hash rolls over the UTF-8 bytes of a text and cuts it where the hash
has a run of zero bits: a long run before the usual chunk length, a short one
after it, which keeps lengths close together.  Cuts depend only on the bytes
just before them, so an insertion moves text without changing the chunks
around it.  A fingerprint is the set of the text's distinct chunks, each a
four-byte digest and its length, as hexadecimal text in sorted order.  The
likeness of two fingerprints is the length of their common chunks over the
length of the smaller one (containment).

Rows: null text counts as empty.  An empty text has the empty fingerprint,
which is like another empty one (1.0) and unlike any other (0.0).  Equal
texts have equal fingerprints; repeated rows are kept; an empty table gives
an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfstat.session import ship_by_value

#: Chunk lengths in bytes.  The hash spans 16 bytes, so no cut looks beyond its chunk.
SHORTEST, USUAL, LONGEST = 16, 32, 127
STRICT, LOOSE = np.uint32(0b11111 << 27), np.uint32(0b111 << 29)
GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 2**32, 256, np.uint32)
ENTRY = 5


def cut_points(data: bytes) -> tuple[list[int], list[int]]:
    """Ends of possible chunks in ``data`` by the strict and by the loose rule."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        if len(h) > width:
            h[width:] += h[:-width] << np.uint32(width)
    ends = np.flatnonzero((h & LOOSE) == 0)
    strict = ends[(h[ends] & STRICT) == 0]
    return (strict + 1).tolist(), (ends + 1).tolist()


def fingerprints(texts: list[str]) -> list[frozenset[bytes]]:
    """Distinct chunks of each text as digest and length."""
    data = [t.encode("utf-8", "replace") for t in texts]
    joined = b"".join(data)
    strict, loose = cut_points(joined)
    strict.append(len(joined) + LONGEST)
    loose.append(len(joined) + LONGEST)
    out, start, i, j = [], 0, 0, 0
    digest = xxhash.xxh64_digest
    for text in data:
        end, chunks = start + len(text), set()
        while start < end:
            i = bisect_left(strict, start + SHORTEST, i)
            cut = strict[i]
            if cut >= start + USUAL:
                j = bisect_left(loose, start + USUAL, j)
                cut = min(loose[j], start + LONGEST)
            cut = min(cut, end)
            chunks.add(digest(joined[start:cut])[:4] + bytes((cut - start,)))
            start = cut
        out.append(frozenset(chunks))
    return out


def likeness(a: frozenset[bytes], b: frozenset[bytes]) -> float:
    """Length of the common chunks over that of the smaller set."""
    if a == b:
        return 1.0
    least = min(sum(x[-1] for x in a), sum(x[-1] for x in b))
    return sum(x[-1] for x in a & b) / least if least else 0.0


def written(chunks: frozenset[bytes]) -> str:
    """A fingerprint as text."""
    return b"".join(sorted(chunks)).hex()


def parsed(fingerprint: str) -> frozenset[bytes]:
    """The chunks of a written fingerprint."""
    data = bytes.fromhex(fingerprint)
    return frozenset(data[i:i + ENTRY] for i in range(0, len(data), ENTRY))


def runs(columns: list[pa.Array], chars: int = 4_000_000):
    """(first row, one list of texts per column) of Arrow columns in runs of bounded length."""
    start, size, held = 0, 0, [[] for _ in columns]
    for i in range(len(columns[0])):
        for texts, column in zip(held, columns, strict=True):
            texts.append(column[i].as_py() or "")
            size += len(texts[-1])
        if size >= chars:
            yield start, held
            start, size, held = i + 1, 0, [[] for _ in columns]
    if held[0]:
        yield start, held


def fingerprint_texts(docs: DataFrame, text: str = "text", others: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint of a text column and its likeness to other text columns of the row.

    Returns ``doc_id, n_chars, fingerprint`` and, for each column X of
    ``others``, ``X_fingerprint`` and ``X_likeness``; then the string columns of ``keep``.
    """
    ship_by_value(__name__)
    names = ["doc_id", "n_chars", "fingerprint", *(f"{x}_{what}" for x in others for what in ("fingerprint", "likeness")), *keep]
    n_texts = 1 + len(others)

    def run(batches):
        for batch in batches:
            for start, (own, *rest) in runs(batch.columns[1:1 + n_texts]):
                prints = fingerprints(own)
                columns = [batch.column(0).slice(start, len(own)), pa.array(list(map(len, own)), pa.int64()),
                           pa.array(list(map(written, prints)), pa.string())]
                for texts in rest:
                    theirs = fingerprints(texts)
                    columns.append(pa.array(list(map(written, theirs)), pa.string()))
                    columns.append(pa.array(list(map(likeness, prints, theirs)), pa.float64()))
                columns += [c.slice(start, len(own)) for c in batch.columns[1 + n_texts:]]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_chars long, fingerprint string" + "".join(
        f", `{x}_fingerprint` string, `{x}_likeness` double" for x in others)
    schema += "".join(f", `{x}` string" for x in keep)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in (text, *others, *keep)))
    return rows.mapInArrow(run, schema)
