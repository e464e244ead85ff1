"""Byte-level BPE encoding and decoding by replaying merges over a block of text.

A rank file lists the vocabulary: every token's bytes and its rank, which is
both its id and its merge priority.  Each task reads its documents in Arrow
batches.  The distinct words of a batch are laid out as one array of byte
tokens, an inverted index maps every mergeable pair to its positions, and the
merges are applied in rank order, touching only the neighbours of merged
positions.  Documents are then put together from the encoded words, so a word
is merged once per batch however often it occurs.  There is no shuffle.

Rows: null text counts as empty; an empty text has no ids.  Repeated rows and
rows with equal text each get their own equal result.  An empty table gives an
empty result.  Other columns, whatever their names, are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.session import ship_by_value

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words and runs that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Positions whose merges are looked up together.
AT_ONCE = 500_000
#: Encoded pieces a task keeps between batches; a full store is emptied and refills.
KEPT_PIECES = 400_000
SCHEMA = "doc_id long, n_tokens long, ids binary"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class Merges(NamedTuple):
    """Vocabulary as arrays: ``pairs`` holds left id * 2**32 + right id, sorted."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    #: Per token, the lowest rank of a merge that has the token as one half.
    lowest: np.ndarray


def read_merges(path: str) -> Merges:
    """Merges of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, f))}
    tokens = [b""] * (max(ranks.values()) + 1)
    pairs = []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append((left << 32 | right, rank))
    table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    lowest = np.full(len(tokens), len(tokens), np.int64)
    np.minimum.at(lowest, table[:, 0] >> 32, table[:, 1])
    np.minimum.at(lowest, table[:, 0] & 0xFFFFFFFF, table[:, 1])
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    return Merges(tokens, byte_ids, table[:, 0].copy(), table[:, 1].copy(), lowest)


def replay(data: bytes, ends: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the words that end at ``ends`` in ``data``, and their first bytes' positions."""
    n = len(data)
    # A batch has far fewer than 2**31 bytes, and these arrays are most of a task's memory.
    sym = merges.byte_ids.astype(np.int32)[np.frombuffer(data, np.uint8)]
    right, left = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
    right[ends - 1] = -1
    left[ends[ends < n]] = -1
    word = np.zeros(n, np.int32)
    word[ends[ends < n]] = 1
    np.cumsum(word, out=word)

    def rank_of(at: np.ndarray) -> np.ndarray:
        """Rank of the merge of each position with its right neighbour; -1: none."""
        after = right[at]
        key = np.where(after >= 0, sym[at].astype(np.int64) << 32 | sym[after], -1)
        i = np.minimum(np.searchsorted(merges.pairs, key), len(merges.pairs) - 1)
        return np.where(merges.pairs[i] == key, merges.merged[i], -1)

    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enter(at: np.ndarray) -> None:
        ranks = rank_of(at)
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        starts = [0, *cuts.tolist()]
        for r, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)], strict=True):
            if r not in index:
                index[r] = []
                heapq.heappush(queue, r)
            index[r].append(at[a:b])

    if n and len(merges.pairs):
        for start in range(0, n, AT_ONCE):
            enter(np.arange(start, min(start + AT_ONCE, n), dtype=np.int32))
    while queue:
        rank = heapq.heappop(queue)
        found = index.pop(rank)
        at = np.sort(np.concatenate(found))
        at = at[np.r_[True, at[1:] != at[:-1]] & (sym[at] >= 0)]
        at = at[rank_of(at) == rank]
        if not len(at):
            continue
        if merges.lowest[rank] < rank and len(at) > 1:
            # The new token may take part in an earlier merge, so each word waits after its first.
            first = np.r_[True, np.diff(word[at]) > 0]
            if not first.all():
                index[rank] = [at[~first]]
                heapq.heappush(queue, rank)
                at = at[first]
        elif len(at) > 1:
            # Overlapping pairs (x x x): every other one of a run merges, from the left.
            joined = np.r_[False, right[at[:-1]] == at[1:]]
            if joined.any():
                run = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
        gone = right[at]
        after = right[gone]
        sym[at], sym[gone] = rank, -1
        right[at] = after
        left[after[after >= 0]] = at[after >= 0]
        before = left[at]
        enter(np.concatenate([before[before >= 0], at]))
    kept = np.flatnonzero(sym >= 0)
    return sym[kept], kept


def encode_pieces(texts: list[str], merges: Merges) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers."""
    find = regex.compile(SPLIT).findall
    words = [[w.encode("utf-8", "replace") for w in find(t)] for t in texts]
    lengths = np.array([len(w) for ws in words for w in ws], np.int64)
    ids, starts = replay(b"".join(b"".join(ws) for ws in words), np.cumsum(lengths), merges)
    ends = np.searchsorted(starts, np.cumsum([sum(map(len, ws)) for ws in words])) * 4
    packed = ids.astype("<u4").tobytes()
    return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]


class Encoder:
    """Encodes batches of texts and keeps the ids of frequent pieces between them.

    A blank after a word always starts a new match of the split pattern.  So a
    text without neighbouring white space falls apart at its blanks, and each
    piece (with its leading blank) is encoded once for all its occurrences.
    """

    def __init__(self, merges: Merges | None):
        self.merges = merges
        self.known: dict[str, bytes] = {}
        self.apart = re.compile(r"\s\s").search

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        return encode_pieces(texts, self.merges)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        known = self.known
        new: set[str] = set()
        heads = []
        for text in texts:
            if self.apart(text):
                heads.append(text)
            else:
                head, *pieces = text.split(" ")
                heads.append(head)
                new.update(pieces)
        fresh = [p for p in new if p not in known]
        ids = self.encode_pieces([*heads, *(f" {p}" for p in fresh)])
        known.update(zip(fresh, ids[len(heads):], strict=True))
        out = []
        for text, head, first in zip(texts, heads, ids, strict=False):
            rest = text[len(head) + 1:]
            joined = len(text) > len(head)
            out.append(b"".join([first, *map(known.__getitem__, rest.split(" "))]) if joined else first)
        return out


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    """Bytes of packed little-endian ids."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def slices(texts: pa.Array, chars: int = 8_000_000):
    """(first row, texts) of an Arrow column in runs of bounded length; nulls are empty."""
    start, held, size = 0, [], 0
    for i, value in enumerate(texts):
        text = value.as_py() or ""
        held.append(text)
        size += len(text)
        if size >= chars:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def encode_documents(docs: DataFrame, rank_file: str, digests: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text): ``doc_id, n_tokens, ids`` (packed 32-bit ids).

    With ``digests``, the ids are decoded again in the same task and both
    sequences are returned as SHA-256 digests instead.
    """
    ship_by_value(__name__)
    sent = docs.sparkSession.sparkContext.broadcast(tuple(read_merges(rank_file)))

    def run(batches):
        merges = Merges(*sent.value)
        encoder, tokens = Encoder(merges), merges.tokens
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                keys = batch.column("doc_id").slice(start, len(texts))
                ids = encoder.encode(texts)
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                if digests:
                    digest = [pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                              pa.array([hashlib.sha256(decode(x, tokens)).hexdigest() for x in ids], pa.string())]
                    yield pa.RecordBatch.from_arrays([keys, counts, *digest],
                                                     ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    yield pa.RecordBatch.from_arrays([keys, counts, pa.array(ids, pa.binary())],
                                                     ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, DIGEST_SCHEMA if digests else SCHEMA)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Texts of encoded documents: ``doc_id, text`` (bytes that are no UTF-8 become U+FFFD)."""
    ship_by_value(__name__)
    tokens = encoded.sparkSession.sparkContext.broadcast(read_merges(rank_file).tokens)

    def run(batches):
        for batch in batches:
            texts = [decode(x.as_py() or b"", tokens.value).decode("utf-8", "replace")
                     for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoded_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), path, digests=True)
