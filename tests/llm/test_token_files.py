import os
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from zonelens.llm import token_files as tf


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], tf.VOCABULARY_FILE)


TEXTS = ["It's  a\tTEST, isn't it?\n\n42 Äpfel", None, "", " \n", "no" * 5000, "a<|endoftext|>b \x01 c\x01\x01d \x1c 　x y z", "é ́e ΑΣ Σ",
         "'s 's' ''ll don'tt", "日本語 テスト 한국어 \U0001f600\U0001f600", "İstanbul ǅ ﬁ ﻿x ​", "a b " * 3000, "It's  a\tTEST, isn't it?\n\n42 Äpfel"]


@lru_cache
def library_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(path, text):
    return [*library_tokenizer(path).encode(text or "", add_special_tokens=False).ids, tf.END_ID]


def test_words_get_the_ids_of_whole_texts(vocabulary, monkeypatch):
    monkeypatch.setattr(tf, "KEPT_IDS", 50)
    rng = np.random.default_rng(1)
    letters = list("aEsT'lvd.,!» 1\n\t,.-ÄßéΣσ́ 　日")
    texts = TEXTS + ["".join(rng.choice(letters, 60)) for _ in range(300)]
    coder = tf.WordCoder(vocabulary)
    for text in texts:
        ids, sizes = coder.encode([b"x", (text or "").encode()])
        assert ids[sizes[0]:].tolist() == library_ids(vocabulary, text), text


@pytest.mark.parametrize("at_once", [3, 10**6])
def test_files_give_back_every_document(spark, vocabulary, monkeypatch, at_once):
    monkeypatch.setattr(tf, "IDS_AT_ONCE", at_once)
    rows = [(len(TEXTS) - i if i else -5, text, i) for i, text in enumerate(TEXTS)] + [(3, "~ same id", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(4)
    folder = tf.write_token_files(docs, vocabulary)
    got = sorted((r.doc_id, r.start, r.token_ids) for r in tf.read_token_files(spark, folder).collect())
    want, start = [], 0
    for doc_id, text in sorted(((i, t) for i, t, _ in rows if i is not None), key=lambda x: (x[0], (x[1] or "").encode())):
        ids = np.array(library_ids(vocabulary, text), "<u4")
        want.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    assert [(i, s, bytes(t)) for i, s, t in got] == want


def test_no_documents(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tf.read_token_files(spark, tf.write_token_files(docs, vocabulary)).count() == 0


def test_job_reports_places_and_checksums(spark, small_root, vocabulary):
    rows = tf.token_files_job(spark, small_root).orderBy("doc_id").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    assert rows[0].asDict().keys() == {"doc_id", "start", "n_tokens", "ids_crc32"} and len(rows) == len(texts)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    for r in rows[:40]:
        ids = np.array(library_ids(vocabulary, texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
