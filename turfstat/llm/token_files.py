"""Token ids in compressed files: context mixing drives an arithmetic coder.

Documents are tokenised, closed with an end id and written in ascending order
of doc_id.  A row of a file holds whole documents in blocks of equal length.
Every block is coded by itself with a fresh model and carries a CRC-32 of its
ids, so any block can be read and checked alone.  The ids that last followed the
two ids before, or else the one id before, are the guess for the next.  Counters
that know no, one or two ids before it tell how often such guesses were right, and
a mixer learns in integer arithmetic whom to trust.  A right guess is one decision
of the coder; any other id follows as a whole, at a length by its place in the
vocabulary, where frequent ids come first.  Blocks of a task are coded side by side, one
array element each.  The files are Parquet tables of such blocks, written by
Spark, so a lost executor leaves no half-written file behind.

Rows: null text counts as empty and holds the end id alone.  Rows without an
id come first; repeated rows follow one another.  An empty table gives an empty
result.  Other columns are ignored.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.llm import byte_bpe
from turfstat.session import materialize, ship_by_value

VOCABULARY = "byte_bpe_50k.json"
END = 0
#: Ids of a block, ids from which a row is closed, and ids that a task codes side by side.
BLOCK, ROW, TOGETHER = 1_024, 8_192, 1_000_000
#: Texts or pieces that the library encodes at a time.
PIECES = 1_000
#: Contexts of each order in a block's model, as a power of two.
SLOTS = 11
RATE = 4
_x = np.arange(-2047, 2048)
SQUASH = np.clip(np.round(4096 / (1 + np.exp(-_x / 256))), 1, 4095).astype(np.int64)
STRETCH = np.clip(np.round(256 * np.log((np.arange(4096) + 0.5) / (4095.5 - np.arange(4096)))), -2047, 2047).astype(np.int64)
#: Shares of the ids that were not guessed, out of 2**SHARES: each has one, the rest falls with the place in the vocabulary.
SHARES = 18
_places = np.arange(1 << 16)
_starts = _places + ((1 << SHARES) - (1 << 16)) * np.log1p(_places / 256) // np.log1p(256)
STARTS = np.append(_starts, 1 << SHARES).astype(np.uint64)
WIDTHS = np.diff(STARTS)
ID_AT = np.repeat(_places, WIDTHS.astype(np.int64))
WORD, LOW_WORD = np.uint64(32), np.uint64(0xFFFFFFFF)


class Lanes:
    """Models and coder states of many blocks, the longest first."""

    def __init__(self, n: int):
        # For one and two ids before: the id that followed last, plus one, and how often it was right.
        self.followed = np.zeros((2, n << SLOTS), np.int32)
        self.counters = np.full((2, n << SLOTS), 1 << 15, np.int32)
        self.overall = np.full(n, 1 << 15, np.int64)
        self.weights = np.full((3, n), 1 << 15, np.int64)
        self.low, self.size = np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64)
        self.last, self.older = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.at = np.zeros(n, np.int64)
        self.first_slot = np.arange(n) << SLOTS

    def code(self, n: int, find) -> np.ndarray:
        """One id of the first ``n`` lanes; ``find(guess, hit_size, share)`` tells or reads it and whether it was guessed."""
        last, older, low, size = self.last[:n], self.older[:n], self.low[:n], self.size[:n]
        slots = [((context * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - SLOTS)) + self.first_slot[:n] for context in (last + 1, last * 65_599 + older + 7)]
        followed = [table.take(s) for table, s in zip(self.followed, slots, strict=True)]
        counts = [*(table.take(s) for table, s in zip(self.counters, slots, strict=True)), self.overall[:n]]
        guess = np.where(followed[1] > 0, followed[1], followed[0]) - 1
        votes = [STRETCH.take(c >> 4) for c in counts]
        vote = sum(v * w[:n] for v, w in zip(votes, self.weights, strict=True)) >> 16
        chance = SQUASH.take(np.clip(vote, -2047, 2047) + 2047)

        hit_size = (size >> np.uint64(12)) * chance.astype(np.uint64)
        share = (size - hit_size) >> np.uint64(SHARES)
        ids, hit = find(guess, hit_size, share)
        start = np.where(hit, np.uint64(0), hit_size + share * STARTS.take(ids))
        low += start
        size[:] = np.where(hit, hit_size, share * WIDTHS.take(ids))
        self.passed(n, start)
        small = np.flatnonzero(size <= LOW_WORD)
        if small.size:
            rest = low[small] & LOW_WORD
            self.shift(small)
            low[small] = rest << WORD
            size[small] = np.minimum(size[small], LOW_WORD - rest + np.uint64(1)) << WORD

        error = ((hit.astype(np.int64) << 12) - chance) * 6
        for v, w in zip(votes, self.weights, strict=True):
            w[:n] += v * error >> 10
        for k in (0, 1):
            self.counters[k][slots[k]] = counts[k] + (((followed[k] == ids + 1) * 65_535 - counts[k]) >> RATE)
            self.followed[k][slots[k]] = ids + 1
        self.overall[:n] += (hit * 65_535 - counts[2]) >> RATE
        older[:] = last
        last[:] = ids
        return ids

    def passed(self, n: int, start: np.ndarray) -> None:
        """The coder went on by ``start`` in each lane."""


class Writer(Lanes):
    def __init__(self, n: int, longest: int):
        super().__init__(n)
        self.out = np.zeros((n, longest + 1), ">u4")

    def shift(self, rows: np.ndarray) -> None:
        self.out[rows, self.at[rows]] = self.low[rows] >> WORD
        self.at[rows] += 1

    def close(self) -> None:
        """End each lane with the first word that leads into its last interval."""
        rows = np.arange(len(self.at))
        self.out[rows, self.at] = (self.low >> WORD) + ((self.low & LOW_WORD) > 0)
        self.at += 1


class Reader(Lanes):
    def __init__(self, payloads: list[bytes]):
        super().__init__(len(payloads))
        self.data = np.zeros((len(payloads), max(map(len, payloads)) // 4 + 2), np.uint64)
        for row, payload in zip(self.data, payloads, strict=True):
            row[: len(payload) // 4] = np.frombuffer(payload, ">u4", len(payload) // 4)
        self.value = self.data[:, 0] << WORD | self.data[:, 1]
        self.at[:] = 2

    def find(self, guess: np.ndarray, hit_size: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = self.value[: len(guess)]
        hit = value < hit_size
        place = np.minimum((value - np.where(hit, value, hit_size)) // share, np.uint64((1 << SHARES) - 1))
        return np.where(hit, guess, ID_AT.take(place.astype(np.int64))), hit

    def passed(self, n: int, start: np.ndarray) -> None:
        self.value[:n] -= start

    def shift(self, rows: np.ndarray) -> None:
        self.value[rows] = self.value[rows] << WORD | self.data[rows, np.minimum(self.at[rows], self.data.shape[1] - 1)]
        self.at[rows] += 1


def compress(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids (below 65,536) by itself."""
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    sizes = np.array([len(blocks[i]) for i in order])
    ids = np.zeros((len(blocks), int(max(sizes, default=0))), np.int64)
    for row, i in zip(ids, order, strict=True):
        row[: len(blocks[i])] = blocks[i]
    coder = Writer(len(blocks), ids.shape[1])
    for step in range(ids.shape[1]):
        n = int(np.searchsorted(-sizes, -step))
        own = ids[:n, step]
        coder.code(n, lambda guess, *_, own=own: (own, guess == own))
    coder.close()
    out = [b""] * len(blocks)
    for row, i in enumerate(order):
        out[i] = coder.out[row, : coder.at[row]].tobytes()
    return out


def expand(payloads: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of coded blocks of the given sizes."""
    if not payloads:
        return []
    order = sorted(range(len(payloads)), key=lambda i: -sizes[i])
    lengths = np.array([sizes[i] for i in order])
    ids = np.zeros((len(payloads), int(lengths[0])), np.int64)
    coder = Reader([payloads[i] for i in order])
    for step in range(ids.shape[1]):
        n = int(np.searchsorted(-lengths, -step))
        ids[:n, step] = coder.code(n, coder.find)
    out = [ids[:0, 0]] * len(payloads)
    for row, i in enumerate(order):
        out[i] = ids[row, : sizes[i]]
    return out


class LibraryEncoder(byte_bpe.Encoder):
    """Encodes the pieces of texts with the tokenizers library."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__(None)
        self.library = Tokenizer.from_str(vocabulary)

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        # The library's results hold much more than ids, so only some exist at a time.
        parts = (texts[i:i + PIECES] for i in range(0, len(texts), PIECES))
        return [np.array(e.ids, "<u4").tobytes() for part in parts for e in self.library.encode_batch_fast(part, add_special_tokens=False)]


def tokenise(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, ids``: packed 32-bit ids of every document with the end id."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = LibraryEncoder(vocabulary.value)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for start, texts in byte_bpe.slices(batch.column("text")):
                ids = [x + end for x in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


FILE = "shard int, first long, doc_ids array<long>, sizes array<int>, n_ids long, crc32 array<long>, payloads array<binary>"


def pack(tokens: DataFrame) -> DataFrame:
    """Rows of the file format from ``doc_id, ids``, which must be in ascending order of doc_id."""

    def run(batches):
        shard, first = TaskContext.get().partitionId(), 0
        closed, held, size = [], [], 0

        def rows():
            nonlocal first
            joined = [np.frombuffer(b"".join(i for _, i in own), "<u4") for own in closed]
            blocks = [[ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK)] for ids in joined]
            payloads, out = iter(compress([b for own in blocks for b in own])), []
            for docs, ids, own in zip(closed, joined, blocks, strict=True):
                out.append({"shard": shard, "first": first, "doc_ids": [d for d, _ in docs], "sizes": [len(i) // 4 for _, i in docs],
                            "n_ids": len(ids), "crc32": [zlib.crc32(b.tobytes()) for b in own], "payloads": [next(payloads) for _ in own]})
                first += len(ids)
            return pa.RecordBatch.from_pylist(out, SCHEMA)

        total = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                held.append((doc_id, ids.as_py()))
                size += len(held[-1][1]) // 4
                if size >= ROW:
                    closed.append(held)
                    total += size
                    held, size = [], 0
                    if total >= TOGETHER:
                        yield rows()
                        closed, total = [], 0
        if held:
            closed.append(held)
        if closed:
            yield rows()

    return tokens.mapInArrow(run, FILE)


SCHEMA = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                    ("n_ids", pa.int64()), ("crc32", pa.list_(pa.int64())), ("payloads", pa.list_(pa.binary()))])


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the documents in files of ``pack``; a damaged block raises an error."""
    ship_by_value(__name__)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = files.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")  # a row for each file

    def run(batches):
        for batch in batches:
            step = TOGETHER // ROW
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                rows, out = part.to_pylist(), []
                sizes = [min(BLOCK, r["n_ids"] - i) for r in rows for i in range(0, r["n_ids"], BLOCK)]
                blocks = iter(expand([p for r in rows for p in r["payloads"]], sizes))
                for row in rows:
                    parts = [next(blocks).astype("<u4").tobytes() for _ in row["payloads"]]
                    if list(map(zlib.crc32, parts)) != row["crc32"]:
                        raise ValueError(f"damaged block in shard {row['shard']} after id {row['first']}")
                    packed = b"".join(parts)
                    start = 0
                    for doc_id, n in zip(row["doc_ids"], row["sizes"], strict=True):
                        out.append((doc_id, row["before"] + row["first"] + start, n, packed[4 * start:4 * (start + n)]))
                        start += n
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def write_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and write them to the checkpoint folder; returns the files' rows."""
    ship_by_value(__name__)
    ship_by_value(byte_bpe.__name__)
    # Sorted as text: to find the ranges Spark reads its input twice, which must not tokenise twice.
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(pack(tokenise(rows, vocabulary_file)), "token-files")


def written_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document as read back from the files."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = read_documents(write_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), path))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
