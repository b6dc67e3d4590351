"""Mining hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of integer vectors, so they are exact and ties are the
same on every machine. Anchors are searched against all rows in blocks: a task
holds one group of anchors, reads its share of the rows in portions, and keeps the best
rows of each anchor.

**Bounds.** Vectors are cut into segments, of which the mean and the deviation
(the length of what is left without the mean) are kept. The product of two segments lies within the product of their
deviations around that of their means. A portion's rows are first held against bounds over
long segments, those that can still matter against bounds over shorter ones, and only the rest are
scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speechframes.llm.text import written
from speechframes.llm.vectors import matrix, usable, width

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Negatives score between these shares of the positive's score, in percent.
LOWEST, HIGHEST = 30, 90
# Anchors that a task holds at once, and the most and fewest rows that it holds them against. Bound memory and the
# number of lists to merge, not results.
GROUP_ANCHORS = 16_384
SHARE_ROWS = 1 << 20
FEWEST_ROWS = 1 << 12
# Scores computed at once.
BLOCK_ANCHORS = 1_024
SEGMENTS = (16, 4)
# Below every score.
NONE = -(2**62)
# Scores stay below this, so that their percentages fit in 64 bits too.
MOST_SCORE = 2**56


def length_bound(x: np.ndarray) -> float:
    return float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))


def exact_type(bound: float) -> type:
    """The fastest number type in which scores up to ``bound`` are exact."""
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def summaries(x: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean, times the root of its length, and deviation."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % length))).reshape(len(x), -1, length).astype(np.float64)
    mean = x.mean(axis=2)
    return mean * np.sqrt(length), np.sqrt(((x - mean[..., None]) ** 2).sum(axis=2))


def rows_in_reach(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Places of the rows that may score between ``least`` and ``most`` with some anchor."""
    live = np.arange(len(rows))
    for length in SEGMENTS:
        a_mean, a_dev = summaries(anchors, length)
        r_mean, r_dev = summaries(rows[live], length)
        middle, reach = a_mean @ r_mean.T, a_dev @ r_dev.T
        # The bounds themselves are rounded; this margin is far above the rounding.
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        live = live[((middle + reach >= least[:, None]) & (middle - reach <= most[:, None])).any(axis=0)]
    return live


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and place of the ``count`` highest allowed scores of each anchor, ties by place."""
    scores = np.where(allowed, scores, NONE if scores.dtype == np.int64 else -np.inf)
    if scores.shape[1] > count:
        limit = -np.partition(-scores, count - 1, axis=1)[:, count - 1:count]
        tied = scores == limit
        spare = count - (scores > limit).sum(axis=1, keepdims=True)
        allowed = allowed & ((scores > limit) | tied & (np.cumsum(tied & allowed, axis=1) <= spare))
    return np.nonzero(allowed)


class Leaders:
    """The best rows so far for each anchor and each of its score ranges."""

    def __init__(self, anchors: int, ranges: int, count: int) -> None:
        self.scores = np.full((anchors * ranges, count), NONE)
        self.ids = np.full((anchors * ranges, count), np.iinfo(np.int64).max)

    def add(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Enter rows found for some lists; ``lists`` is sorted."""
        if not len(lists):
            return
        touched, start, n = np.unique(lists, return_index=True, return_counts=True)
        count = self.scores.shape[1]
        wide = count + int(n.max())
        all_scores = np.full((len(touched), wide), NONE)
        all_ids = np.full((len(touched), wide), np.iinfo(np.int64).max)
        all_scores[:, :count], all_ids[:, :count] = self.scores[touched], self.ids[touched]
        at = np.repeat(np.arange(len(touched)), n), count + np.arange(len(lists)) - np.repeat(start, n)
        all_scores[at], all_ids[at] = scores, ids
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :count]
        self.scores[touched] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[touched] = np.take_along_axis(all_ids, order, axis=1)


class Search:
    """One group of anchors, searched against rows that come in portions.

    ``anchors`` holds id, label, vector, and the ranges of scores that are looked for, ``least`` and ``most``.
    """

    def __init__(self, anchors: dict[str, np.ndarray], same_label: bool, count: int) -> None:
        self.anchors, self.same_label, self.count = anchors, same_label, count
        self.ranges = anchors["least"].shape[1]
        self.longest = length_bound(anchors["vector"])
        self.leaders = Leaders(len(anchors["id"]), self.ranges, count)

    def add(self, rows: dict[str, np.ndarray]) -> None:
        """Score one portion of the rows."""
        order = np.argsort(rows["id"], kind="stable")
        rows = {k: v[order] for k, v in rows.items()}
        bound = self.longest * length_bound(rows["vector"])
        if bound >= MOST_SCORE:
            raise ValueError("the vectors are too long for scores of 64 bits")
        for begin in range(0, len(self.anchors["id"]), BLOCK_ANCHORS):
            self._score(begin, rows, exact_type(bound))

    def _score(self, begin: int, rows: dict[str, np.ndarray], kind: type) -> None:
        ranges = self.ranges
        a = {k: v[begin:begin + BLOCK_ANCHORS] for k, v in self.anchors.items()}
        held = self.leaders.scores[begin * ranges:(begin + BLOCK_ANCHORS) * ranges, -1].reshape(-1, ranges)
        live = rows_in_reach(a["vector"], rows["vector"], np.maximum(a["least"], held).min(axis=1),
                             a["most"].max(axis=1))
        label, ids, vectors = rows["label"][live], rows["id"][live], rows["vector"][live].astype(kind)
        if self.same_label:  # label by label, so that no other pairs are scored
            groups = [(np.flatnonzero(a["label"] == v), np.flatnonzero(label == v))
                      for v in np.intersect1d(a["label"], label)]
        else:
            groups = [(np.arange(len(a["id"])), np.arange(len(live)))]
        for of, among in groups:
            scores = a["vector"][of].astype(kind) @ vectors[among].T
            fits = (a["id"][of, None] != ids[among] if self.same_label else a["label"][of, None] != label[among])
            for r in range(ranges):
                low, high = a["least"][of, r, None], a["most"][of, r, None]
                i, j = best(scores, fits & (scores >= low) & (scores <= high), self.count)
                self.leaders.add((begin + of[i]) * ranges + r, ids[among[j]], scores[i, j].astype(np.int64))

    def found(self) -> pa.RecordBatch:
        lists, place = np.nonzero(self.leaders.scores != NONE)
        return pa.RecordBatch.from_pydict({
            "anchor": self.anchors["id"][lists // self.ranges], "range": (lists % self.ranges).astype(np.int32),
            "other": self.leaders.ids[lists, place], "score": self.leaders.scores[lists, place]})


def _best_rows(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int, int], same_label: bool,
               count: int) -> DataFrame:
    """The ``count`` best rows for each anchor and range of scores: anchor, range, other, score, rank.

    ``anchors`` has the columns of ``rows`` (id, label, vector), and ``least`` and ``most``. ``sizes``: how
    many anchors and rows there are, and the length of vectors.
    """
    n_anchors, n_rows, dims = sizes
    groups = max(1, -(-n_anchors // GROUP_ANCHORS))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // groups
    shares = max(min(tasks, -(-n_rows // FEWEST_ROWS)), -(-n_rows // SHARE_ROWS), 1)

    def dealt(id_seed: int, parts: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(id_seed)), F.lit(parts)).cast("int")

    none = F.lit(None).cast("array<bigint>")
    columns = ["group", "share", "id", "label", "vector", "least", "most"]
    all_rows = (rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
                .withColumns({"share": dealt(0, shares), "least": none, "most": none}))
    held = (anchors.withColumn("group", dealt(1, groups))
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    cells = (all_rows.select(columns).unionByName(held.select(columns))
             .repartition(groups * shares, "group", "share")
             .sortWithinPartitions("group", "share", F.col("least").isNull()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, search = None, [], None
        for batch in batches:
            at = batch["group"].to_numpy().astype(np.int64) * shares + batch["share"].to_numpy()
            is_row = batch["least"].is_null().to_numpy(zero_copy_only=False)
            borders = (np.flatnonzero((np.diff(at) != 0) | (np.diff(is_row.astype(int)) != 0)) + 1).tolist()
            for begin, end in zip([0, *borders], [*borders, len(at)], strict=True):
                if at[begin] != cell:  # a new group of anchors or share of the rows
                    if search is not None:
                        yield search.found()
                    cell, parts, search = at[begin], [], None
                part = batch.slice(begin, end - begin)
                arrays = {k: part[k].to_numpy() for k in ("id", "label")} | {"vector": matrix(part["vector"], dims)}
                if not is_row[begin]:
                    wide = len(part["least"][0])
                    parts.append(arrays | {k: matrix(part[k], wide) for k in ("least", "most")})
                    continue
                if search is None and parts:
                    search = Search({k: np.concatenate([p[k] for p in parts]) for k in parts[0]}, same_label, count)
                if search is not None:
                    search.add(arrays)
        if search is not None:
            yield search.found()

    found = cells.mapInArrow(run, "anchor long, range int, other long, score long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    ``anchor`` says which rows are anchors. Entries of vectors are multiplied by 256 and rounded down; a score is the
    inner product of two such vectors. An anchor's positives are its ``positives`` best other rows of its
    label; their negatives are the ``negatives`` best rows of other labels that score 30 to 90 % of the
    positive's score. Higher scores come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Ids and labels are whole numbers. Rows without an id, a label or a vector, or with an
    entry that is null or not finite, take no part. Of rows with the same id, the one with the smallest label
    and vector counts. Shorter vectors count as ending in zeros. Without anchors or positives the result is empty.
    """
    vector = F.col(vector_col).cast("array<double>")
    known = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        vector.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    whole = F.transform("vector", lambda x: F.floor(x * SCALE))
    known = written(known.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"), "anchor")).alias("row"))
                    .select("id", "row.*"), "integer-vectors")
    anchors = known.where("anchor").drop("anchor")
    sizes = anchors.count(), known.count(), width(known, "vector")
    known = known.drop("anchor")

    any_score = {"least": F.array(F.lit(NONE + 1)), "most": F.array(F.lit(-(NONE + 1)))}
    near = written(_best_rows(known, anchors.withColumns(any_score), sizes, True, positives), "positives")
    # 30 * positive <= 100 * negative <= 90 * positive, for whole numbers.
    near = near.withColumns({"least": F.expr(f"(score * {LOWEST} + pmod(-score * {LOWEST}, 100)) div 100"),
                             "most": F.expr(f"(score * {HIGHEST} - pmod(score * {HIGHEST}, 100)) div 100")})
    ranges = near.groupBy(F.col("anchor").alias("of")).agg(*[
        F.array_agg(F.when(F.col("rank") == i + 1, F.struct("least", "most"))).alias(f"r{i}")
        for i in range(positives)])
    # An anchor with fewer positives gets ranges that no score is in.
    bounds = {name: F.array(*[F.coalesce(F.get(f"r{i}", F.lit(0))[name], F.lit(missing)) for i in range(positives)])
              for name, missing in (("least", 1), ("most", 0))}
    asking = anchors.join(ranges.select("of", *[c.alias(n) for n, c in bounds.items()]), F.col("id") == F.col("of"))
    far = _best_rows(known, asking.drop("of"), sizes, False, negatives)
    return (far.select(F.col("anchor").alias("of"), (F.col("range") + 1).alias("nth"), F.col("rank").alias("place"),
                       F.col("other").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(near, (F.col("anchor") == F.col("of")) & (F.col("rank") == F.col("nth")))
            .select(F.col("anchor").alias("anchor_id"), F.col("other").alias("positive_id"),
                    F.col("place").alias("rank"), "negative_id", F.col("score").alias("positive_score"),
                    "negative_score"))
