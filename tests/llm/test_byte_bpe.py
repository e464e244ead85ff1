import base64
import os
import tracemalloc

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from turfstat.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def merges():
    return byte_bpe.read_merges(RANKS)


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@given(st.lists(st.text(st.sampled_from("aabcthe 's\n\t1é😀.,　")), max_size=8))
@settings(max_examples=150, deadline=None)
def test_ids_equal_the_library(merges, library, texts):
    got = byte_bpe.Encoder(merges).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [library.encode_ordinary(t) for t in texts]


def test_round_trip_of_odd_rows(spark, merges):
    texts = ["", None, " ", "same", "same", "x" * 20_000, "the  end\n\n", "word " * 9_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_bpe.encode_documents(docs, RANKS)
    back = {r.doc_id: r.text for r in byte_bpe.decode_documents(encoded, RANKS).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in encoded.collect()}[1] == 0
    assert byte_bpe.encode_documents(docs.limit(0), RANKS).count() == 0


def test_merging_takes_little_memory(merges):
    text = b" some words of a long text" * 60_000
    tracemalloc.start()
    try:
        byte_bpe.replay(text, np.arange(26, len(text) + 1, 26), merges)
        assert tracemalloc.get_traced_memory()[1] < 60 * len(text)
    finally:
        tracemalloc.stop()
