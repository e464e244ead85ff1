import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turfstat.llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


def test_blocks_round_trip():
    rng = np.random.default_rng(6)
    blocks = [rng.integers(0, 65_536, 300), np.zeros(900, int), np.array([65_535]), np.tile([7, 50_000, 3], 400), np.minimum(rng.zipf(1.3, 700), 50_000)]
    packed = token_files.compress(blocks)
    assert [x.tolist() for x in token_files.expand(packed, list(map(len, blocks)))] == [b.tolist() for b in blocks]
    assert len(packed[1]) < 30
    assert len(packed[3]) < 300


def test_files_hold_the_library_ids(spark):
    texts = ["", None, "same text", "same text", "It's  odd \n\n", "long words " * 3_000, "é😀 <|endoftext|> x"]
    docs = spark.createDataFrame([(9 * i % 7, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    files = token_files.write_documents(docs, VOCABULARY)
    got = {r.doc_id: r for r in token_files.read_documents(files).collect()}
    library, start = Tokenizer.from_file(VOCABULARY), 0
    for doc_id, text in sorted((9 * i % 7, t or "") for i, t in enumerate(texts)):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (got[doc_id].start, got[doc_id].n_tokens, zlib.crc32(got[doc_id].ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_documents(files.withColumn("crc32", F.transform("crc32", lambda x: x + 1))).collect()
    assert token_files.read_documents(token_files.write_documents(docs.limit(0), VOCABULARY)).count() == 0
    unnamed = docs.where("doc_id = 4").select(F.lit(None).cast("long").alias("doc_id"), "text").union(docs.select("doc_id", "text"))
    first = token_files.read_documents(token_files.write_documents(unnamed, VOCABULARY)).orderBy("start").first()
    assert (first.doc_id, first.start) == (None, 0)


def test_a_right_guess_is_one_decision():
    steps = []

    class Counted(token_files.Writer):
        def shift(self, rows):
            steps.append(len(rows))
            super().shift(rows)

    coder, ids = Counted(1, 900), np.array([7])
    for _ in range(900):
        coder.code(1, lambda guess, *_: (ids, guess == ids))
    assert sum(steps) < 5
