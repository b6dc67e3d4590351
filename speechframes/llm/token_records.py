"""Token ids of documents in binary record files that can be read in order or at random.

A data file is a row of records. Each record is framed by the length of its
content and by checksums:

    length    unsigned 64-bit      bytes of the content
    check     unsigned 32-bit      masked CRC-32 of the length
    content   signed 64-bit        document id
              then the token ids, unsigned, 16 or 32 bits each
    check     unsigned 32-bit      masked CRC-32 of the content

All numbers are little-endian. Next to each data file lies an index file with
the offset of every record, 64 bits each, for shuffled reads. The ``files``
table lists the files that belong to the data set, with their token counts;
a file left behind by a lost task is not in it.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from speechframes.llm.batches import portions

HEAD, CHECK, ID = "<QI", "<I", "<q"
HEAD_BYTES, CHECK_BYTES, ID_BYTES = 12, 4, 8
NO_ID = -(1 << 63)
END_ID = 0

# A word with all the white space before it; byte-level vocabularies encode it to the same ids wherever it stands.
WORDS = regex.compile(r"\s*\S+|\s+")
# A space before which a text can't be cut.
SPACE_IN_SPACES = re.compile(r"\s (?!\S)")
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 32
MEMORY = "speechframes_word_memory"
FILE_BYTES = 64 << 20


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted by a constant, so that checksums of data that hold checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(content: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(content))
    return length + struct.pack(CHECK, masked(length)) + content + struct.pack(CHECK, masked(content))


def read_record(file) -> bytes | None:
    """The content of the next record, or None at the end; a damaged record raises ValueError."""
    head = file.read(HEAD_BYTES)
    if not head:
        return None
    length, check = struct.unpack(HEAD, head) if len(head) == HEAD_BYTES else (0, None)
    if masked(head[:8]) != check:
        raise ValueError("damaged record length")
    body = file.read(length + CHECK_BYTES)
    if len(body) != length + CHECK_BYTES or masked(body[:-4]) != struct.unpack(CHECK, body[-4:])[0]:
        raise ValueError("damaged record content")
    return body[:-4]


def split_words(text: str) -> list[str]:
    """A text cut before the white space of each word; where only single spaces divide words, the faster way."""
    if "\0" in text or SPACE_IN_SPACES.search(text):
        return WORDS.findall(text)
    return text.replace(" ", "\0 ").split("\0")


class WordEncoder:
    """Encodes texts with the tokenizers library and a byte-level vocabulary, each distinct word once.

    A word here begins with the white space before it, so no token reaches from one word into the next.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        # Each letter of a token stands for one byte.
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        self.known: dict[str, bytes] = {}

    @classmethod
    def kept(cls, path: str) -> WordEncoder:
        """This process's encoder of a vocabulary file, with the words that it remembers from earlier tasks.

        It is kept in a module of its own, since this one may come anew with each task.
        """
        memory = vars(sys.modules.setdefault(MEMORY, ModuleType(MEMORY)))
        file = os.stat(path)
        version = path, file.st_mtime_ns, file.st_size
        if memory.get("version") != version:
            memory.update(encoder=cls(path), version=version)
        return memory["encoder"]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, at the width of the vocabulary."""
        # Special tokens may take in white space around them.
        special = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        words = [[] if i in special else split_words(t) for i, t in enumerate(texts)]
        if len(self.known) > REMEMBERED_WORDS:
            # Common words are mostly among those met first.
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, self._encode_words(new), strict=True))
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for i in special:
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, self.width).tobytes()
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. The library takes all words at once; the bytes of the tokens tell where each ends."""
        if not words:
            return []
        encoded = self.tokenizer.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(encoded.ids, self.width)
        token_ends = np.cumsum(self.token_bytes[ids])
        word_ends = np.cumsum([len(w.encode()) for w in words])
        if token_ends[-1:].sum() != word_ends[-1]:
            raise ValueError("the vocabulary is not byte-level: its tokens don't add up to the text")
        ends = (np.searchsorted(token_ends, word_ends, side="right") * ids.itemsize).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def write_records(docs: DataFrame, vocabulary: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int = END_ID) -> None:
    """Write every text's token ids, with ``end_id`` after each, in ascending order of the id.

    ``vocabulary`` is a vocabulary file that every machine can read.
    ``folder`` must be new and shared by all machines. Null texts count as
    empty. Rows with equal ids stand together in no set order, rows without an
    id come first. An empty table gives a data set without files.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = None, b""
        store, top = fs.FileSystem.from_uri(folder)
        data = index = None

        def closed() -> pa.RecordBatch:
            data.close()
            index.close()
            return pa.RecordBatch.from_pylist([entry])

        for part in portions(batches):
            if encoder is None:
                encoder = WordEncoder.kept(vocabulary)
                end = np.array([end_id], encoder.width).tobytes()
            ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
            for key, one in zip(part.column("id").to_pylist(), ids, strict=True):
                if data is None:
                    name = uuid.uuid4().hex
                    data = store.open_output_stream(f"{top}/{name}.records")
                    index = store.open_output_stream(f"{top}/{name}.index")
                    entry = {"file": name, "first_id": NO_ID if key is None else key, "width": encoder.width,
                             "documents": 0, "tokens": 0}
                    at = 0
                record = frame(struct.pack(ID, NO_ID if key is None else key) + one + end)
                data.write(record)
                index.write(struct.pack("<Q", at))
                at += len(record)
                entry["documents"] += 1
                entry["tokens"] += (len(one) + len(end)) // len(end)
                if at >= FILE_BYTES:
                    entry["bytes"] = at
                    yield closed()
                    data = None
        if data is not None:
            entry["bytes"] = at
            yield closed()

    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))
    rows.mapInArrow(run, "file string, first_id long, width string, documents long, tokens long, bytes long").withColumn(
        "position", F.monotonically_increasing_id()).write.parquet(f"{folder}/files")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a data set: doc_id, ``start`` (tokens before it), ``n_tokens``, ``ids`` in order and ``ids_crc32``.

    One task reads a file record by record; checksums are verified.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", "width", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_stream(f"{top}/{row['file']}.records", buffer_size=1 << 20) as f:
                start, out, held = row["start"], [], 0
                while (content := read_record(f)) is not None:
                    key = struct.unpack(ID, content[:ID_BYTES])[0]
                    ids = np.frombuffer(content, row["width"], offset=ID_BYTES).astype("<u4")
                    out.append({"doc_id": None if key == NO_ID else key, "start": start, "n_tokens": len(ids),
                                "ids_crc32": zlib.crc32(ids)})
                    start, held = start + len(ids), held + 1
                    if held == 4096:
                        yield pa.RecordBatch.from_pylist(out)
                        out, held = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out)

    return placed.repartition(max(1, files.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_at(folder: str, file: str, width: str, number: int) -> tuple[int | None, np.ndarray]:
    """The id and the tokens of one record of a file, found through the index."""
    store, top = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{top}/{file}.index") as f:
        f.seek(8 * number)
        at = struct.unpack("<Q", f.read(8))[0]
    with store.open_input_file(f"{top}/{file}.records") as f:
        f.seek(at)
        content = read_record(f)
    key = struct.unpack(ID, content[:ID_BYTES])[0]
    return (None if key == NO_ID else key), np.frombuffer(content, width, offset=ID_BYTES)
