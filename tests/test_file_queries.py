"""Uploaded-file jobs: reference SQL, the standard library's WAV reader as a yardstick, and golden bytes."""

from __future__ import annotations

import datetime as dt
import io
import struct
import wave

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from audio_tables import duck, table_dir
from speechframes.plans import files, files_sql
from speechframes.sources.wav import AUDIO_FILE_SCHEMA, parse_wav_header, wav_frames


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", [
    ("audio_scan", files.audio_scan, files_sql.AUDIO_SCAN_SQL),
    ("duplicate_audio_content", files.duplicate_audio_content, files_sql.DUPLICATE_AUDIO_CONTENT_SQL),
])
def test_query_matches_reference_sql(spark, name, fn, sql, tables):
    folder = table_dir(tables)
    assert_same_rows(rows_of(fn(spark, folder)), duck(folder).execute(sql).fetchall(), key_len=1)


def _stdlib_read(content: bytes):
    """(rate, channels, width, ints) by the standard library's reader, or None if it refuses."""
    try:
        w = wave.open(io.BytesIO(content))
        raw = w.readframes(w.getnframes())
        rate, ch, width = w.getframerate(), w.getnchannels(), w.getsampwidth()
    except (wave.Error, EOFError, struct.error):
        return None
    if width not in (1, 2, 3):
        return None
    n = len(raw) // (ch * width)
    raw = raw[:n * ch * width]
    if width == 1:
        v = np.frombuffer(raw, np.uint8).astype(np.int64) - 128
    elif width == 2:
        v = np.frombuffer(raw, "<i2").astype(np.int64)
    else:
        b = np.frombuffer(raw, np.uint8).reshape(-1, 3).astype(np.int64)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        v = np.where(v >= 1 << 23, v - (1 << 24), v)
    return rate, ch, width, v


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_catalogue_and_frames_match_stdlib_reader(spark, tables):
    folder = table_dir(tables)
    raw = spark.read.parquet(f"{folder}/audio_files.parquet").collect()
    expected = {}
    for r in raw:
        if r.length and r.path.endswith(".wav"):
            got = _stdlib_read(bytes(r.content))
            if got is not None:
                expected[r.path] = got
    cat = {r.recording_id: r for r in files.recording_catalogue(spark, folder).collect()}
    assert set(cat) == set(expected)
    for path, (rate, ch, width, v) in expected.items():
        c = cat[path]
        assert (c.sample_rate, c.channels, c.sample_width, c.n_samples) == (rate, ch, width, len(v) // ch)
    frames = files.wav_float_frames(spark, folder).collect()
    by_rec = {}
    for f in frames:
        by_rec.setdefault(f.recording_id, []).append(f)
    for path, (rate, ch, width, v) in expected.items():
        fs = 512 if rate == 16000 else 256
        got = sorted(by_rec.get(path, []), key=lambda f: f.frame_idx)
        assert [f.frame_idx for f in got] == list(range(len(got)))
        flat = np.array([x for f in got for x in f.samples], dtype=np.float64)
        assert np.array_equal(flat, v.astype(np.float64) / float(1 << (8 * width - 1)))
        if got:
            assert [f.is_last for f in got] == [False] * (len(got) - 1) + [True]
            assert all(f.n_valid == fs for f in got[:-1]) and 0 < got[-1].n_valid <= fs
            assert all(f.start_sample == f.frame_idx * fs for f in got)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarantine_and_catalogue_partition_the_files(spark, tables):
    folder = table_dir(tables)
    allf = {r.path for r in spark.read.parquet(f"{folder}/audio_files.parquet").collect()}
    bad = {r.recording_id: r.reason for r in files.corrupt_file_quarantine(spark, folder).collect()}
    good = {r.recording_id for r in files.recording_catalogue(spark, folder).collect()}
    assert good.isdisjoint(bad) and good | set(bad) == allf
    for path, reason in bad.items():
        if reason == "unsupported_suffix":
            assert not (path.endswith(".wav") or path.endswith(".mp3"))
        if reason == "needs_decoder":
            assert path.endswith(".mp3")


def _wav_bytes(ints, rate=16000, ch=1, width=2):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(ch)
        w.setsampwidth(width)
        w.setframerate(rate)
        w.writeframes(ints)
    return buf.getvalue()


def _files_df(spark, items):
    t = dt.datetime(2026, 3, 2, 1, 0, 0)
    rows = [(p, t, len(b), b) for p, b in items]
    return spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)


def test_golden_sample_values_and_tails(spark):
    pcm16 = struct.pack("<4h", 1, -1, -32768, 32767)
    pcm24 = bytes.fromhex("000080FFFF7F")
    pcm8 = bytes.fromhex("0080FF")
    short_tail = struct.pack("<1300h", *([5] * 1300))
    exact = struct.pack("<1024h", *([7] * 1024))
    items = [("/a/limits16.wav", _wav_bytes(pcm16)), ("/a/limits24.wav", _wav_bytes(pcm24, width=3)),
             ("/a/eight.wav", _wav_bytes(pcm8, width=1)), ("/a/tail.wav", _wav_bytes(short_tail)),
             ("/a/exact.wav", _wav_bytes(exact)), ("/a/header only.wav", _wav_bytes(b"")),
             ("/a/x.WAV", _wav_bytes(exact)), ("/a/x.flac", b"fLaC0000")]
    df = _files_df(spark, items)
    fr = {}
    for f in wav_frames(df).collect():
        fr.setdefault(f.recording_id, []).append(f)
    vals = lambda p: [x for f in sorted(fr[p], key=lambda f: f.frame_idx) for x in f.samples]
    assert vals("/a/limits16.wav") == [1 / 32768, -1 / 32768, -1.0, 32767 / 32768]
    assert vals("/a/limits24.wav") == [-1.0, 8388607 / 8388608]
    assert vals("/a/eight.wav") == [-1.0, 0.0, 127 / 128]
    assert [f.n_valid for f in sorted(fr["/a/tail.wav"], key=lambda f: f.frame_idx)] == [512, 512, 276]
    assert [f.n_valid for f in fr["/a/exact.wav"]] == [512, 512]
    assert "/a/header only.wav" not in fr and "/a/x.WAV" not in fr and "/a/x.flac" not in fr
    recs, bad = files.catalogue(df)
    assert {r.recording_id: r.n_samples for r in recs.collect()}["/a/header only.wav"] == 0
    assert {r.path: r.reason for r in bad.collect()} == {"/a/x.WAV": "unsupported_suffix",
                                                         "/a/x.flac": "unsupported_suffix"}


def test_header_parser_rejects_broken_headers():
    ok = _wav_bytes(struct.pack("<2h", 1, 2))
    assert parse_wav_header(ok, len(ok))[0]
    assert not parse_wav_header(ok[:16], 16)[0]                       # cut inside the fmt chunk
    assert not parse_wav_header(b"RIFX" + ok[4:], len(ok))[0]          # not RIFF
    assert not parse_wav_header(ok[:8] + b"AVI " + ok[12:], len(ok))[0]
    truncated = ok[:-2]                                                 # data chunk shorter than declared
    assert parse_wav_header(truncated, len(truncated))[6] == 1


def test_single_named_file_with_unsupported_suffix_raises():
    from speechframes.sources.wav import check_named_file

    assert check_named_file("/x/a.wav") == "wav" and check_named_file("/x/b.mp3") == "mp3"
    with pytest.raises(ValueError, match="c.WAV"):
        check_named_file("/x/c.WAV")


def test_chunks_are_found_wherever_they_lie(spark):
    import struct

    def chunk(name, body):
        return name + struct.pack("<I", len(body)) + body

    fmt = chunk(b"fmt ", struct.pack("<HHIIHH", 1, 1, 16000, 32000, 2, 16))
    note, short, long = chunk(b"LIST", b"x" * (2 << 20)), chunk(b"data", b"\1\0" * 600), chunk(b"data", b"\1\0" * (1 << 20))
    bodies = {"late-data.wav": fmt + note + short, "late-fmt.wav": long + fmt, "no-fmt.wav": long, "plain.wav": fmt + short}
    rows = [(name, None, len(b) + 12, b"RIFF" + struct.pack("<I", len(b) + 4) + b"WAVE" + b) for name, b in bodies.items()]
    from speechframes.sources.wav import AUDIO_FILE_SCHEMA, with_header

    got = {r.path: (r.hdr.readable, r.hdr.n_samples) for r in with_header(
        spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)).select("path", "hdr").collect()}
    assert got == {"late-data.wav": (True, 600), "late-fmt.wav": (True, 1 << 20), "no-fmt.wav": (False, None),
                   "plain.wav": (True, 600)}


def test_only_chunk_heads_leave_the_jvm(spark, monkeypatch):
    """Odd orders and sizes of chunks, made up for the test, are read as by the parser of whole files."""
    from speechframes.sources import wav

    def chunk(name, body, size=None):
        return name + struct.pack("<I", len(body) if size is None else size) + body + b"\0" * (len(body) % 2)

    fmt, other = (chunk(b"fmt ", struct.pack("<HHIIHH", 1, 1, rate, 2 * rate, 2, 16) + b"\0\0") for rate in (16000, 8000))
    data, many = chunk(b"data", b"\1\0" * 90), chunk(b"note", b"abc") * 40
    bodies = [fmt + data, many + fmt + many + data + many, data + many + fmt, fmt + other + data, data + data[:50] + fmt,
              chunk(b"fmt ", b"short") + fmt + data, data + fmt[:20], fmt + chunk(b"data", b"\1\0" * 9, 2**32 - 1), many, b"",
              fmt + chunk(b"junk", b"", 2**32 - 1) + data, fmt + b"data"]
    contents = [b"RIFF\0\0\0\0WAVE" + b for b in bodies] + [b"RIFX\0\0\0\0WAVE" + fmt + data, b"RIFF"]
    rows = [(f"{i}.wav", None, len(c), c) for i, c in enumerate(contents)]
    seen = []
    monkeypatch.setattr(wav, "wav_header", lambda head, length, at: seen.append(head) or F.length(head))
    df = spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)
    assert all((r.hdr or 0) <= 44 for r in wav.with_header(df).collect()) and seen
    monkeypatch.undo()
    got = {r.path: tuple(r.hdr) for r in wav.with_header(df).collect()}
    assert got == {f"{i}.wav": parse_wav_header(c, len(c)) for i, c in enumerate(contents)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_blocks_and_daily_volume_match_stdlib_reader(spark, tables):
    folder = table_dir(tables)
    ints, raw, days = {}, {}, {}
    for r in spark.read.parquet(f"{folder}/audio_files.parquet").withColumn(
            "day", F.to_date("modification_time")).collect():
        day = days.setdefault(r.day, [0, 0, 0.0])
        day[0] += 1
        got = _stdlib_read(bytes(r.content)) if r.length and r.path.endswith(".wav") else None
        if got is None:
            continue
        rate, channels, width, values = got
        day[1] += 1
        day[2] += len(values) / channels / rate
        for i, at in enumerate(range(0, len(values), 1024 * channels)):
            block = values[at:at + 1024 * channels]
            ints[r.path, i] = (width, channels, len(block) // channels, block.tolist())
            # 8-bit files hold unsigned bytes, the others signed little-endian integers
            raw[r.path, i] = b"".join(int(v + 128 if width == 1 else v).to_bytes(width, "little", signed=width > 1)
                                      for v in block)
    assert ints
    assert {(r.recording_id, r.block_idx): (r.sample_width, r.channels, r.n_valid, r.samples)
            for r in files.wav_int_blocks(spark, folder).collect()} == ints
    got = files.wav_byte_blocks(spark, folder).collect()
    assert {(r.recording_id, r.block_idx): bytes(r.pcm) for r in got} == raw
    assert all(r.n_bytes == len(r.pcm) for r in got)
    assert_same_rows(rows_of(files.corpus_audio_volume(spark, folder)),
                     [(day, n, ok, n - ok, seconds) for day, (n, ok, seconds) in days.items()], key_len=1)
