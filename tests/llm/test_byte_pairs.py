import os
from base64 import b64decode
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from zonelens.llm.byte_pairs import PIECES, VOCABULARY_FILE, PerfectHash, with_tokens

TEXTS = [
    "", None, "The the  cat's  \n\n sat.", "Überraschung für señor 12345!!", "a" * 3000, " \t x  y ", "\U0001f600 ok 你好", "<|endoftext|>",
    "thinbleing erorea " * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def test_slots_are_all_used_once():
    keys = [b"%d" % i for i in range(5000)]
    found = PerfectHash(keys)
    assert sorted(map(found.slot, keys)) == list(range(5000))
    assert 0 <= found.slot(b"unknown") < 5000


def test_ids_equal_the_public_encoder_and_decode_exactly(spark, vocabulary_path):
    with open(vocabulary_path, "rb") as lines:
        ranks = {b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    own = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    for row in with_tokens(docs, vocabulary_path).collect():
        want = own.encode_ordinary(TEXTS[row.doc_id] or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert sha256(row.decoded).digest() == sha256((TEXTS[row.doc_id] or "").encode()).digest()
    assert with_tokens(docs.limit(0), vocabulary_path).count() == 0
