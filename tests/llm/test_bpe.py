"""Token ids against the tokenizers library, on ordinary and odd texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from speechframes.llm.bpe import WordBpe, encode_documents, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(1)
    texts = [None, "", " ", "aaaaaaaaa aaaa", "ΣΑΣ Σ", "İstanbul ǅ ß ﬁ", "a\x1cb\x85c\xa0d", "it's I'LL they'RE '''s",
             "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "é Å 한국 🙂👍🏽", "ab" * 3000, "٣٤ ½²", "word " * 30_000]
    return texts + ["".join(rng.choice("aAbé Σ'tsS1²🙂\n\t _-<|>İﬁ́") for _ in range(60)) for _ in range(500)]


def test_ids_and_texts_equal_the_library(spark):
    library, texts = Tokenizer.from_file(PATH), odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = encode_documents(docs.repartition(3), PATH).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


def test_digests_alone_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Hello"), (1, "Hello"), (None, "x")], "doc_id long, text string")
    assert token_digests(docs, PATH).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert token_digests(docs, PATH).count() == 3 and token_digests(docs.limit(0), PATH).count() == 0


def test_remembered_words_start_afresh(monkeypatch):
    monkeypatch.setattr("speechframes.llm.bpe.REMEMBERED_WORDS", 2)
    bpe = WordBpe(PATH)
    assert bpe.encode(["one two three", "four"]) == [*bpe.encode(["one two three"]), *bpe.encode(["four"])]
