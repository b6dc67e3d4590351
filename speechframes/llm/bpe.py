"""Byte-pair encoding of texts into token ids, and back, for vocabularies with word ends.

Many words are encoded at once. Their symbols lie in one flat array, and each
round finds the lowest-ranked mergeable pair of every word by binary search
over the sorted pair keys and merges it everywhere in that word, until no
word has a mergeable pair.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.llm.batches import portions

# How the vocabulary's texts are cut into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"

# Words whose ids are remembered within a task; beyond that, the memory starts afresh.
REMEMBERED_WORDS = 300_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: itself, or one from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + WORD_END] for c in letters], dtype=np.int64)
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.word_pattern = regex.compile(WORD_PATTERN)
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word, as little-endian 32-bit integers."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        ends = np.cumsum([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(raw)), np.diff(ends, prepend=0))
        done_symbols, done_owner = [], []
        no_rank = len(self.keys)
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            found = np.minimum(np.searchsorted(self.keys, key), no_rank - 1)
            rank = np.full(len(symbols), no_rank)
            rank[:-1] = np.where((self.keys[found] == key) & (owner[:-1] == owner[1:]), self.ranks[found], no_rank)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(symbols))
            lowest = np.minimum.reduceat(rank, starts)
            open_words = np.repeat(lowest < no_rank, lengths)
            merge = open_words & (rank == np.repeat(lowest, lengths))
            # Of overlapping pairs, as in "aaa", every second one merges, from the left.
            at = np.flatnonzero(merge)
            if len(at):
                run_start = np.flatnonzero(np.diff(at, prepend=-2) > 1)
                within = np.arange(len(at)) - np.repeat(run_start, np.diff(run_start, append=len(at)))
                at = at[within % 2 == 0]
                symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            done_symbols.append(symbols[~open_words])
            done_owner.append(owner[~open_words])
            keep &= open_words
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate(done_owner) if done_owner else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate(done_symbols)[order].astype("<u4").tobytes() if done_symbols else b""
        bounds = np.cumsum(np.bincount(owner, minlength=len(raw))) * 4
        return [ids[a:b] for a, b in zip([0, *bounds[:-1].tolist()], bounds.tolist(), strict=True)]

    def _words(self, text: str) -> list[str]:
        """The words of an ordinary text, in lower case letter by letter."""
        return self.word_pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def pieces(self, text: str) -> list[str]:
        """Words and special tokens of a text in order."""
        if "<|" not in text:
            return self._words(text)
        out, at = [], 0
        for m in self.special_pattern.finditer(text):
            out += [*self._words(text[at:m.start()]), m[0]]
            at = m.end()
        return out + self._words(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        pieces = [self.pieces(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        self.known |= {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        new = list(dict.fromkeys(w for p in pieces for w in p if w not in self.known))
        self.known.update(zip(new, self.encode_words(new), strict=True))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens of encoded ids, joined by spaces; this vocabulary has no other way back to a text."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as token ids, and decoded again.

    ``vocabulary`` is the path of the vocabulary file, which every machine
    can read. Returns one row per input row: the id, ``ids`` (array of int),
    ``decoded``, ``n_tokens``, ``ids_sha256`` (hash of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256``. Null and
    empty texts have no ids. Columns that the result doesn't use are not computed
    downstream but cost their transfer; ``token_digests`` leaves out the two large ones.
    """
    return _encoded(docs, vocabulary, id_col, text_col, digests_only=False)


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_documents``, without ``ids`` and ``decoded``."""
    return _encoded(docs, vocabulary, id_col, text_col, digests_only=True)


def _encoded(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, digests_only: bool) -> DataFrame:
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(vocabulary)
        for part in portions(batches):
            ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            decoded = [bpe.decode(x) for x in ids]
            columns = {
                "id": part.column("id"), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in decoded]}
            if not digests_only:
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                columns |= {"ids": pa.ListArray.from_arrays(offsets, values), "decoded": decoded}
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if not digests_only:
        schema += ", ids array<int>, decoded string"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
