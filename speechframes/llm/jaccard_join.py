"""Linking documents that share most of their word shingles, by parity sketches.

Two documents are linked if their sets of shingles have a Jaccard similarity
of at least 0.8. The result is exact: every link counts, none is left to chance.

**Sketch.** Each shingle flips one bit of a sketch, so the sketches of two
sets differ in no more bits than the sets have differing shingles. Linked sets
differ in at most a quarter of the smaller one's size.

**Candidates.** For each band of sizes, the sketch is cut into more segments
than linked sets can have differences, so linked sets agree in some segments.
A set sends the codes of those of its segments that hold most shingles, as
many as guarantee ``spare + 1`` common codes. Sets that meet at a code are
compared, first by their sketches, then by their shingles.

**Frequent codes.** Where many sets meet, as on a passage that thousands of
documents hold, only the first is compared with the others. That misses no
link of a set with no more frequent codes than its smallest possible partner
has to ``spare``, for its links show at a rare code too. The others are compared with one another in blocks, apart
from the largest star of sets already linked. Each task keeps only links that connect what its earlier ones don't, so a
group of thousands gives about one link per set.

Words are separated by ASCII white space and compared with A-Z in lower case.
A shorter text is one shingle, and a text without words has none and no links.
Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframes.llm.batches import portions
from speechframes.llm.components import components
from speechframes.llm.hashing import BASE, mix, shingle_sets
from speechframes.llm.text import written

MIN_PERCENT = 80
# Smallest sets that can be linked without being equal.
SMALLEST = 4
MIN_SEGMENTS = 16
# A code at which more sets meet counts as frequent.
FREQUENT = 16
# Shingles of the sets that a task compares others with; bounds what it holds.
BLOCK_SHINGLES = 1_000_000
# Fewest sets that are worth a task of their own.
SLICE_SETS = 500

SHIFT, ONE = np.uint64(20), np.uint64(1)


def spare(n: int) -> int:
    """Common codes that linked sets have beyond the first."""
    return n // 12 + 1


def set_code(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(mix(np.array([mix(shingles + BASE).sum()]) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """The parity bits of a set, a power of two of at least twice its size."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(bool)).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """Differing bits of two sketches; the longer one is folded to the length of the other."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    x = np.bitwise_xor.reduce(x.reshape(-1, len(y)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def segment_codes(shingles: np.ndarray) -> np.ndarray:
    """The codes at which a set looks for others."""
    n = len(shingles)
    if n < SMALLEST:
        return np.zeros(0, np.uint64)
    band, out = 1 << (n.bit_length() - 1), []
    keep = n // 4 + 1 + spare(n)
    # A set near the upper end of its band also meets the next band, whose smallest sets it may be linked to.
    for low in (band, 2 * band) if 100 * n >= MIN_PERCENT * 2 * band else (band,):
        count = np.uint64(max(MIN_SEGMENTS, 2 * low // 3))
        segment = (shingles >> SHIFT) % count
        order = np.argsort(segment, kind="stable")
        segment = segment[order]
        first = np.flatnonzero(np.diff(segment, prepend=count))
        parity = np.bitwise_xor.reduceat(mix(shingles[order] + ONE), first)
        codes = mix(parity + segment[first] * BASE + np.uint64(low))
        if len(codes) < keep:  # empty segments can be what linked sets agree in
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), segment[first])
            out += [codes, mix(empty * BASE + np.uint64(low))]
        else:
            # By the number of shingles, as far as the parities show it, so that both sides rank a common code alike.
            held = np.diff(first, append=n)
            out.append(codes[np.lexsort((codes, -held))[:keep]])
    return np.concatenate(out)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= MIN_PERCENT * (len(a) + len(b) - common)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in portions(batches):
        sets = shingle_sets(part.column("text"))
        yield pa.RecordBatch.from_pydict({
            "id": part.column("id"), "text_hash": part.column("text_hash"), "n": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array([set_code(s) if len(s) else None for s in sets], pa.int64()),
            "sketch": pa.array([sketch(s) if len(s) >= SMALLEST else None for s in sets], pa.binary())})


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for part in portions(batches):
        nodes, codes = [], []
        for s in shingle_sets(part.column("text")):
            if len(s) >= SMALLEST and (node := set_code(s)) not in seen:  # copies have nothing to add
                seen.add(node)
                codes.append(segment_codes(s).view(np.int64))
                nodes.append(np.full(len(codes[-1]), node))
        if nodes:
            yield pa.RecordBatch.from_pydict({"code": np.concatenate(codes), "node": np.concatenate(nodes)})


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches allow a link."""
    for b in batches:
        x, y = b.column("x_sketch").to_pylist(), b.column("y_sketch").to_pylist()
        most = (b.column("x_n").to_numpy() + b.column("y_n").to_numpy()) * (100 - MIN_PERCENT) // (100 + MIN_PERCENT)
        near = [sketch_distance(p, q) <= d for p, q, d in zip(x, y, most.tolist(), strict=True)]
        yield b.select(["u", "v"]).filter(pa.array(near, pa.bool_()))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in portions(batches, "x_text"):
        sides = [shingle_sets(part.column(c)) for c in ("x_text", "y_text")]
        yield part.select(["u", "v"]).filter(pa.array([linked(a, b) for a, b in zip(*sides, strict=True)], pa.bool_()))


class _Forest:
    """Which of the sets that a task has met are connected."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        while (up := parent.get(node, node)) != node:
            parent[node] = parent.get(up, up)
            node = up
        return node

    def connect(self, a: int, b: int) -> bool:
        """Join two groups; False if they were one already."""
        a, b = self.root(a), self.root(b)
        self.parent[a] = b
        return a != b


class _Block:
    """Sets among whose shingles those of other sets are looked up."""

    def __init__(self, names: list[int], sets: list[np.ndarray]) -> None:
        self.names, self.sizes = np.array(names), np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owner = shingles[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.forest = _Forest()

    def links(self, node: int, s: np.ndarray) -> list[int]:
        """Members linked to a set that earlier links don't connect to it."""
        low, high = np.searchsorted(self.shingles, s), np.searchsorted(self.shingles, s, "right")
        held = high - low
        places = np.repeat(low, held) + np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
        common = np.bincount(self.owner[places], minlength=len(self.sizes))
        hits = self.names[(100 * common >= MIN_PERCENT * (self.sizes + len(s) - common)) & (self.names != node)]
        return [v for v in hits.tolist() if self.forest.connect(node, v)]


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each cell's block, which come first, and its other sets."""
    cell, names, sets, block = None, [], [], None
    for part in portions(batches):
        out = []
        rows = zip(*[part.column(c).to_pylist() for c in ("block", "slice", "other", "node")],
                   shingle_sets(part.column("text")), strict=True)
        for b, k, other, node, s in rows:
            if (b, k) != cell:
                cell, names, sets, block = (b, k), [], [], None
            if not other:
                names.append(node)
                sets.append(s)
            elif names:
                block = block or _Block(names, sets)
                out += [(node, v) for v in block.links(node, s)]
        yield pa.RecordBatch.from_pydict({"u": pa.array([u for u, _ in out], pa.int64()),
                                          "v": pa.array([v for _, v in out], pa.int64())})


def crowded_links(crowded: DataFrame, rest: DataFrame) -> DataFrame:
    """Links (u, v) that connect what linked sets connect, where one is in ``rest`` and the other in ``crowded``.

    Both have node, n and text. The sets of ``rest`` are dealt into blocks of bounded size, and those of ``crowded`` into
    slices; each block meets each slice in one task.
    """
    total = rest.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES)
    partitions = int(rest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, min(partitions // max(blocks, 1), crowded.count() // SLICE_SETS))

    def dealt(seed: int, parts: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(max(parts, 1))).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1)))

    held = rest.withColumn("block", dealt(1, blocks)).withColumn("slice", each(slices)).withColumn("other", F.lit(False))
    others = (crowded.withColumn("slice", dealt(2, slices)).withColumn("block", each(blocks))
              .withColumn("other", F.lit(True)))
    columns = ["block", "slice", "other", "node", "text"]
    cells = (held.select(columns).unionByName(others.select(columns)).repartition("block", "slice")
             .sortWithinPartitions("block", "slice", "other"))
    return cells.mapInArrow(_compare_cells, "u long, v long")


def set_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (u, v) between different sets that connect whatever linked documents connect.

    ``docs`` has id, text and text_hash, ``sets`` one row per document: id, text_hash, n, node, sketch.
    """
    codes = docs.mapInArrow(_codes, "code long, node long")
    nodes = sets.where(F.col("sketch").isNotNull()).groupBy("node").agg(
        F.min(F.struct("id", "text_hash")).alias("row"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    by_code = Window.partitionBy("code")
    met = (codes.withColumn("lowest", F.min("node").over(by_code)).withColumn("highest", F.max("node").over(by_code))
           .where("lowest < highest").select("code", "node").distinct())
    met = written(met.withColumn("place", F.row_number().over(by_code.orderBy("node")))
                  .withColumn("size", F.count(F.lit(1)).over(by_code)), "codes")
    first = met.where((F.col("size") <= FREQUENT) | (F.col("place") == 1))
    pairs = (first.select("code", F.col("node").alias("u"), F.col("place").alias("at"))
             .join(met.select("code", F.col("node").alias("v"), "place"), "code").where("at < place")
             .select("u", "v").distinct())

    def side(s: str, key: str) -> DataFrame:
        return nodes.select(F.col("node").alias(key), F.col("n").alias(f"{s}_n"), F.col("sketch").alias(f"{s}_sketch"))

    near = written(pairs.join(side("x", "u"), "u").join(side("y", "v"), "v").where(
        F.least("x_n", "y_n") * 100 >= F.greatest("x_n", "y_n") * MIN_PERCENT)
        .mapInArrow(_near, "u long, v long"), "near-pairs")

    frequent = met.where(F.col("size") > FREQUENT).groupBy("node").agg(F.count(F.lit(1)).alias("frequent"))
    # Linked sets are only sure to share what the smaller one spares, so the smallest possible partner counts.
    partner = F.ceil(F.col("n") * MIN_PERCENT / 100)
    crowded = (frequent.join(nodes.select("node", "n"), "node")
               .where(F.col("frequent") > F.floor(partner / 12) + 1).select("node"))
    crowded = written(crowded, "crowded-sets")
    wanted = near.select(F.col("u").alias("node")).unionByName(near.select(F.col("v").alias("node"))).unionByName(crowded)
    ids = wanted.distinct().join(nodes.select("node", "n", "row"), "node")
    same = (F.col("id") == F.col("row.id")) & (docs["text_hash"] == F.col("row.text_hash"))
    texts = written(docs.join(ids, same).dropDuplicates(["node"]).select("node", "n", "text"), "candidate-texts")

    def text(s: str, key: str) -> DataFrame:
        return texts.select(F.col("node").alias(key), F.col("text").alias(f"{s}_text"))

    links = written(near.join(text("x", "u"), "u").join(text("y", "v"), "v").mapInArrow(_verified, "u long, v long"),
                    "set-links")

    crowded = texts.join(crowded, "node", "left_semi")
    rest = crowded
    star = links.join(crowded, F.col("v") == F.col("node"), "left_semi").groupBy("u").count().orderBy(
        F.desc("count"), "u").first()
    if star:
        members = links.where(F.col("u") == star.u).select(F.col("v").alias("node"))
        rest = crowded.join(members, "node", "left_anti")
    if rest.isEmpty():
        return links
    return links.unionByName(written(crowded_links(crowded, rest), "set-links"))


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of documents that links connect, directly or through others.

    Returns one row per input row: the id, ``n_shingles`` (size of its set of
    five-word shingles), ``component_id``, the smallest id of its group, and ``text_hash`` (64 bits of its text, which
    tells rows with the same id apart). A document without words, null texts included, is a group of its own. Rows
    without an id are left out. Repeated rows each appear. An empty table
    gives an empty result.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                                    F.xxhash64(text_col).alias("text_hash"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sets = written(rows.mapInArrow(_describe, f"id {id_type}, text_hash long, n long, node long, sketch binary"), "shingle-sets")
    roots = components(set_links(rows, sets))
    placed = (sets.select("id", "text_hash", "n", "node").join(roots, F.col("node") == F.col("u"), "left")
              .select("id", "text_hash", "n", F.coalesce("root", "node").alias("root")))
    groups = placed.where(F.col("root").isNotNull()).groupBy(F.col("root").alias("group")).agg(
        F.min("id").alias("smallest"))
    return placed.join(groups, F.col("root") == F.col("group"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"),
        "text_hash")
