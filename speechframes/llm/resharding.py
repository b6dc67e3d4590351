"""Moving documents between shards so that sizes fit, with the fewest bytes moved.

The sizes of the present shards and the capacities of the new ones make a
flow network in which staying costs nothing and moving costs one per byte.
Its cheapest flow says how much each shard sends where. Within a shard, documents are
ordered by a hash of their id, and what it sends is a run of that order. So
a few cut points say where every document goes, and documents need no table
of their own to look that up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframes.llm.text import written

# Steps of the order at which sizes are summed before single rows are looked at.
STEPS = 4096


def cheapest_transfers(held: list[int], wanted: list[int]) -> list[tuple[int, int, int]]:
    """(from, to, bytes) that turn the sizes ``held`` into ``wanted`` with the fewest bytes between different shards.

    Both lists have the same sum. Repeatedly sends as much as possible along the
    cheapest remaining path, which may take back part of an earlier transfer.
    """
    sources, targets = range(len(held)), range(len(wanted))
    flow = {(i, j): 0 for i in sources for j in targets}
    left, room = list(held), list(wanted)
    while any(left):
        # Cheapest known way to each target: (cost, source it came from, target whose transfer is taken back).
        cost = {("s", i): (0 if left[i] else float("inf"), None) for i in sources} | {
            ("t", j): (float("inf"), None) for j in targets}
        changed = True
        while changed:
            changed = False
            for (i, j), f in flow.items():
                step = int(i != j)
                if cost["s", i][0] + step < cost["t", j][0]:
                    cost["t", j], changed = (cost["s", i][0] + step, i), True
                if f and cost["t", j][0] - step < cost["s", i][0]:
                    cost["s", i], changed = (cost["t", j][0] - step, j), True
        end = min((j for j in targets if room[j]), key=lambda j: cost["t", j][0])
        path, node = [], ("t", end)
        while cost[node][1] is not None:
            before = ("s" if node[0] == "t" else "t", cost[node][1])
            path.append((before, node))
            node = before
        back = [flow[b[1], a[1]] for a, b in path if a[0] == "t"]
        amount = min([left[node[1]], room[end], *back])
        for a, b in path:
            if a[0] == "s":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[node[1]] -= amount
        room[end] -= amount
    return [(i, j, f) for (i, j), f in flow.items() if f]


def place(id_col: Column) -> Column:
    """A document's place in the order within its shard."""
    return F.coalesce(F.xxhash64(id_col.cast("string")), F.lit(0))


def _step(col: str) -> Column:
    return F.shiftright(F.col(col), 52) + STEPS // 2


def cut_points(rows: DataFrame, transfers: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(old shard, first place, new shard): from each place on, a shard's documents go to the new shard.

    ``rows`` has old, place and size. A document goes where the middle of its
    bytes falls, so a run is off by less than one document. Sizes are summed by steps of the order, and
    only the steps in which a cut falls are read row by row.
    """
    steps = rows.groupBy("old", _step("place").alias("step")).agg(F.sum("size").alias("size"))
    before: dict[tuple[int, int], int] = {}
    ends: dict[int, int] = {}
    for r in sorted(steps.collect()):  # at most STEPS rows for each old shard
        before[r.old, r.step] = ends.get(r.old, 0)
        ends[r.old] = ends.get(r.old, 0) + r.size
    cuts, inner, at = [], [], {}
    for old, new, size in sorted(transfers, key=lambda t: (t[0], t[0] != t[1], t[1])):
        start = at.get(old, 0)
        at[old] = start + size
        if start == 0:
            cuts.append((old, -(1 << 63), new))
        else:
            step = max(s for (o, s), b in before.items() if o == old and b <= start)
            inner.append((old, new, start, step, before[old, step]))
    if inner:
        wanted = rows.sparkSession.createDataFrame(inner, "cut_old int, new int, start long, cut_step long, base long")
        order = Window.partitionBy("old", "new").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
        near = rows.join(F.broadcast(wanted), (F.col("old") == F.col("cut_old")) & (_step("place") == F.col("cut_step")))
        reached = near.withColumn("sum", F.col("base") + F.coalesce(F.sum("size").over(order), F.lit(0)))
        found = {(r.old, r.new): r.first for r in reached.where(F.col("sum") + F.col("size") / 2 >= F.col("start"))
                 .groupBy("old", "new").agg(F.min("place").alias("first")).collect()}
        # Where no document of the step reaches the cut, it lies at the end of the step.
        cuts += [(old, found.get((old, new), (step + 1 - STEPS // 2 << 52) if step + 1 < STEPS else (1 << 63) - 1), new)
                 for old, new, _, step, _ in inner]
    return sorted(cuts)


def new_shard(old: Column, at: Column, cuts: list[tuple[int, int, int]]) -> Column:
    """The shard that the cut points give a document."""
    shard = F.lit(None).cast("int")
    for o, first, new in cuts:  # of several that apply, the last counts
        shard = F.when((old == o) & (at >= F.lit(first)), F.lit(new)).otherwise(shard)
    return shard


def reshard(docs: DataFrame, old: Column, shards: int, folder: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Spread documents over ``shards`` shards of nearly equal bytes, and write those shards that change.

    ``old`` gives each document's present shard, from 0 on. A document's size
    is the bytes of its text plus one. ``folder`` gets a folder
    ``shard=<n>`` for each shard that gains or loses documents. Returns all
    documents with ``shard``, the changed shards read back from the folder. Null texts
    count as empty; rows with equal ids go together. An empty table stays as it is.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    rows = written(docs.select(old.cast("int").alias("old"), place(F.col(id_col)).alias("place"), size.alias("size")),
                   "shard-rows")
    sizes = {r.old: r.size for r in rows.groupBy("old").agg(F.sum("size").alias("size")).collect()}
    total = sum(sizes.values())
    if not total:
        return docs.withColumn("shard", F.lit(0))
    held = [sizes.get(i, 0) for i in range(max(max(sizes) + 1, shards))]
    transfers = cheapest_transfers(held, [total * (k + 1) // shards - total * k // shards for k in range(shards)])
    changed = sorted({s for i, j, _ in transfers if i != j for s in (i, j)})
    at = place(F.col(id_col))
    shard = new_shard(old, at, cut_points(rows, transfers))
    placed = docs.withColumn("shard", shard)
    moved = F.col("shard").isin(changed)
    if not changed:
        return placed
    # Most documents stay in their shard and are written by the tasks that read them. Those that come from another
    # one are gathered first, so that few tasks write to each shard, each with a stretch of its order.
    staying = docs.where(shard == old).withColumn("shard", shard).where(moved)
    coming = docs.where(shard != old).withColumn("shard", shard).repartition("shard", F.shiftright(at, 60))
    staying.unionByName(coming).write.partitionBy("shard").parquet(folder)
    schema = placed.schema
    back = docs.sparkSession.read.schema(schema).parquet(folder).select(*schema.names)
    if set(range(shards)) <= set(changed):  # no document is left to take from where it was
        return back
    return back.unionByName(placed.where(~moved))


def slots(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``slot``, a document's position in its shard, from 0 without gaps.

    ``rows`` has shard and the id. Rows are counted by steps of the order first,
    so that no task numbers a whole shard.
    """
    stepped = rows.withColumn("place", place(F.col(id_col))).withColumn("step", _step("place"))
    before = Window.partitionBy("shard").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    counts = stepped.groupBy("shard", "step").count().select(
        F.col("shard").alias("s"), F.col("step").alias("t"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("shard", "step").orderBy("place", id_col))
    return (stepped.withColumn("within", within)
            .join(counts, (F.col("shard") == F.col("s")) & (F.col("step") == F.col("t")))
            .withColumn("slot", F.col("base") + F.col("within") - 1).drop("place", "step", "within", "s", "t", "base"))
