"""Token record files: a round trip against the tokenizers library, order, offsets and damage."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pyspark.cloudpickle as cloudpickle
import pytest
from tokenizers import Tokenizer

import speechframes
from speechframes.llm import token_records
from speechframes.llm.token_records import WordEncoder, frame, read_at, read_record, read_records, write_records
from speechframes.session import scratch_path

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_records_come_back_in_order(spark, monkeypatch):
    texts = {9: "It's  two\n\n spaces \t", 2: None, 5: "", 7: "<|endoftext|> ends <|endoftext|>", 1: "é한🙂 ½ 12 345",
             3: "  ", 4: "word\n" * 30_000, -4: "a\x85b\xa0 c", 12: "x\r\n\r\ny   z"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string")
    target = scratch_path(spark, "records")
    write_records(docs.repartition(3), PATH, target)
    got = sorted(read_records(spark, target).collect())
    library, start = Tokenizer.from_file(PATH), 0
    assert [r.doc_id for r in got] == sorted(texts)
    for r in got:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    last = spark.read.parquet(f"{target}/files").orderBy("position").collect()[-1]
    key, ids = read_at(target, last.file, last.width, last.documents - 1)
    assert key == 12 and len(ids) == got[-1].n_tokens


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    for rows in (docs, docs.limit(0)):
        target = scratch_path(spark, "records")
        write_records(rows, PATH, target)
        got = read_records(spark, target).collect()
        assert sorted((r.doc_id or 0, r.start) for r in got) == ([(0, 0), (3, 2), (3, 4)] if rows is docs else [])


def test_words_encode_as_within_the_text(monkeypatch):
    monkeypatch.setattr(token_records, "REMEMBERED_WORDS", 500)
    parts = [" ", " ", "  ", "\n", "\t", "\r", "\0", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "a", "don't", "'s", "12", "½", "漢字",
             "🙂", "!", "long" * 20, "<|", "<|endoftext|>"]
    some = random.Random(5)
    texts = ["".join(some.choices(parts, k=some.randint(0, 12))) for _ in range(4000)]
    library, encoder = Tokenizer.from_file(PATH), WordEncoder(PATH)
    got = [ids for at in range(0, 4000, 500) for ids in encoder.encode(texts[at:at + 500])]
    assert [np.frombuffer(ids, encoder.width).tolist() for ids in got] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert max(map(len, encoder.known)) <= token_records.LONGEST_REMEMBERED


def test_later_tasks_remember_words(spark):
    def words_known(n: int) -> int:
        encoder = WordEncoder.kept(PATH)
        encoder.encode([f"number{n}"])
        return len(encoder.known)

    # As when the package is sent with each task.
    cloudpickle.register_pickle_by_value(speechframes)
    try:
        known = spark.sparkContext.parallelize(range(24), 24).map(words_known).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(speechframes)
    assert max(known) > 1


def test_damage_is_noticed():
    # Deliberately corrupted records.
    good = frame(b"content")
    assert read_record(io.BytesIO(good)) == b"content" and read_record(io.BytesIO(b"")) is None
    for at in range(len(good)):
        with pytest.raises(ValueError):
            read_record(io.BytesIO(good[:at] + bytes([good[at] ^ 1]) + good[at + 1:]))
    with pytest.raises(ValueError):
        read_record(io.BytesIO(good[:-1]))
    assert token_records.masked(b"") == 0xA282EAD8
