"""Start and end detection over scored frames: the two-threshold endpointing rule.

The rule, per recording in ``frame_idx`` order (missing indexes are simply
absent, and distances are measured in indexes):

* a frame is *hot* when ``score >= on`` and *cold* when ``score < off``;
* a hot frame opens an utterance when none is open;
* while an utterance is open, the silence clock starts at the first cold
  frame after the latest hot frame, and the utterance closes at the first
  cold frame whose index is at least ``clock start + hang``; that frame is
  the (excluded) end frame.

The state at a frame depends only on the latest hot frame at or before it
and on the cold frames after that hot frame. That makes the rule a set of
running window aggregates rather than a loop, so it stays in the JVM.

Scale: a single recording may be a large share of all frames, so windows are
never partitioned by recording alone. Frames are cut into chunks of
``chunk_frames`` indexes and all per-frame windows run per (recording,
chunk). Each chunk is summarised in one row; a small window over those
summary rows carries the open utterance, the silence clock and the
utterance count from chunk to chunk, and is joined back on (recording,
chunk). Only narrow rows (key, index, score) are shuffled, never samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframes.functions.audio import DEFAULT_OFF, DEFAULT_ON
from speechframes.session import checkpoint_root

# Indexes per chunk: about 35 minutes of 16 kHz audio. Large enough that the
# per-chunk summary table stays tiny next to the frames, small enough that
# one long recording spreads over many tasks.
DEFAULT_CHUNK_FRAMES = 1 << 16

REC = "recording_id"
IDX = "frame_idx"

_UNB = Window.unboundedPreceding
_CUR = Window.currentRow
_UNF = Window.unboundedFollowing


def _first_true(c):
    return F.coalesce(c, F.lit(False))


def frame_states(scored: DataFrame, on: float = DEFAULT_ON, off: float = DEFAULT_OFF,
                 chunk_frames: int = DEFAULT_CHUNK_FRAMES, materialize: bool = True) -> DataFrame:
    """Endpointing state of every frame.

    ``scored`` holds one row per (recording_id, frame_idx) with ``score``
    (double) and ``hang`` (long: cold frames needed to close). Extra columns
    are carried through. Returns the input columns plus:

    * ``active``: the frame belongs to an open utterance;
    * ``kind``: 'start' on an opening frame, 'end' on a closing frame, else null;
    * ``utterance_idx``: starts at or before the frame minus 1 (null before the first start).

    With ``materialize`` (the default) the per-chunk pass is checkpointed
    under ``spark.checkpoint.dir`` when this is called, which runs a job.
    """
    if off > on:
        raise ValueError("the off threshold must not exceed the on threshold")
    chunk_frames = int(chunk_frames)
    if chunk_frames < 1:
        raise ValueError("chunk_frames must be positive")

    idx = F.col(IDX)
    hot = F.col("score") >= F.lit(float(on))
    cold = F.col("score") < F.lit(float(off))

    base = (scored
            .withColumn("_chunk", F.floor(idx / F.lit(chunk_frames)).cast("long"))
            .withColumn("_hot_idx", F.when(hot, idx))
            .withColumn("_cold_idx", F.when(cold, idx)))

    # --- per-chunk pass, independent of anything before the chunk -----------
    wc = Window.partitionBy(REC, "_chunk").orderBy(IDX)
    wc_run = wc.rowsBetween(_UNB, _CUR)
    wc_all = Window.partitionBy(REC, "_chunk")
    a = base.withColumn("_llh", F.max("_hot_idx").over(wc_run))
    # A local group is the run of frames from one hot frame up to the next;
    # the prefix before the chunk's first hot frame has _llh null.
    wg_run = Window.partitionBy(REC, "_chunk", "_llh").orderBy(IDX).rowsBetween(_UNB, _CUR)
    a = (a
         .withColumn("_lfc", F.min("_cold_idx").over(wg_run))
         .withColumn("_pmc", F.max("_cold_idx").over(wg_run))
         .withColumn("_cand", F.when(cold & (idx >= F.col("_lfc") + F.col("hang")), F.lit(1)))
         .withColumn("_lclosed", _first_true(F.max("_cand").over(wg_run) == 1))
         .withColumn("_first", F.lag(IDX).over(wc).isNull())
         .withColumn("_prev_llh", F.lag("_llh").over(wc))
         .withColumn("_prev_pmc", F.lag("_pmc").over(wc))
         .withColumn("_prev_lclosed", F.lag("_lclosed").over(wc))
         .withColumn("_lstart", hot & ~F.col("_first") & F.col("_prev_llh").isNotNull()
                     & _first_true(F.col("_prev_lclosed")))
         .withColumn("_lstarts_upto", F.sum(F.col("_lstart").cast("long")).over(wc_run))
         .withColumn("_lh_chunk", F.max("_hot_idx").over(wc_all)))
    if materialize:
        # Both the chunk summary and the per-frame result read ``a``. Written
        # once to the checkpoint folder (narrow rows, partitioned by recording
        # and chunk), the frames table is scanned and shuffled once, and the
        # summary and the join back need no further shuffle of the rows.
        checkpoint_root(a.sparkSession)
        a = a.checkpoint(eager=True)

    post = F.col("_llh") == F.col("_lh_chunk")
    pre = F.col("_llh").isNull()
    summary = a.groupBy(REC, "_chunk").agg(
        F.max("_hot_idx").alias("lh"),
        F.min("_hot_idx").alias("first_hot"),
        F.min(F.when(post, F.col("_cold_idx"))).alias("fc_post"),
        F.max(F.when(post, F.col("_cold_idx"))).alias("mc_post"),
        F.min(F.when(pre, F.col("_cold_idx"))).alias("pre_fc"),
        F.max(F.when(pre, F.col("_cold_idx"))).alias("pre_mc"),
        _first_true(F.max(F.when(pre, F.col("_lclosed")))).alias("pre_lclosed"),
        F.sum(F.col("_lstart").cast("long")).alias("local_starts"),
        F.max("hang").alias("c_hang"),
    )

    # --- carry from chunk to chunk (one row per chunk) ------------------------
    wr = Window.partitionBy(REC).orderBy("_chunk")
    has_hot = F.col("lh").isNotNull()
    s = (summary
         .withColumn("G", F.max("lh").over(wr.rowsBetween(_UNB, _CUR)))
         .withColumn("contrib_fc", F.when(has_hot, F.col("fc_post")).otherwise(F.col("pre_fc")))
         .withColumn("contrib_mc", F.when(has_hot, F.col("mc_post")).otherwise(F.col("pre_mc"))))
    wgrp = Window.partitionBy(REC, "G").orderBy("_chunk").rowsBetween(_UNB, _CUR)
    s = (s
         .withColumn("fc_run", F.min("contrib_fc").over(wgrp))
         .withColumn("closed_run", _first_true(F.max(F.when(
             F.col("contrib_mc") >= F.col("fc_run") + F.col("c_hang"), F.lit(1))).over(wgrp) == 1))
         .withColumn("G_in", F.lag("G").over(wr))
         .withColumn("fc_in", F.lag("fc_run").over(wr))
         .withColumn("closed_in", _first_true(F.lag("closed_run").over(wr))))
    active_in = F.col("G_in").isNotNull() & ~F.col("closed_in")
    pre_closed_all = F.col("closed_in") | F.when(
        F.col("fc_in").isNotNull(), _first_true(F.col("pre_mc") >= F.col("fc_in") + F.col("c_hang"))
    ).otherwise(F.col("pre_lclosed"))
    s = (s
         .withColumn("active_in", active_in)
         .withColumn("first_start", has_hot & (F.col("G_in").isNull() | pre_closed_all))
         .withColumn("starts", F.col("local_starts") + F.col("first_start").cast("long"))
         .withColumn("start_offset", F.coalesce(F.sum("starts").over(wr.rowsBetween(_UNB, -1)), F.lit(0)))
         .withColumn("active_out", F.col("G").isNotNull() & ~F.col("closed_run")))
    rec_all = Window.partitionBy(REC)
    s = (s
         .withColumn("rec_starts", F.sum("starts").over(rec_all))
         .withColumn("rec_open_at_end",
                     F.max(F.struct(F.col("_chunk"), F.col("active_out"))).over(rec_all)["active_out"]))
    carry = s.select(REC, "_chunk", "G_in", "fc_in", "closed_in", "active_in", "first_hot", "first_start",
                     "start_offset", "rec_starts", "rec_open_at_end")

    # --- per-frame result: a projection once the carry is joined --------------
    j = a.join(carry, [REC, "_chunk"], "inner")
    fc_in = F.col("fc_in")
    closed_in = F.col("closed_in")

    def prefix_closed(pmc, lclosed):
        return closed_in | F.when(fc_in.isNotNull(), _first_true(pmc >= fc_in + F.col("hang"))).otherwise(
            _first_true(lclosed))

    closed = F.when(pre, prefix_closed(F.col("_pmc"), F.col("_lclosed"))).otherwise(F.col("_lclosed"))
    last_hot = F.coalesce(F.col("_llh"), F.col("G_in"))
    active = last_hot.isNotNull() & ~closed
    prev_active = (F.when(F.col("_first"), F.col("active_in"))
                   .when(F.col("_prev_llh").isNotNull(), ~_first_true(F.col("_prev_lclosed")))
                   .otherwise(F.col("G_in").isNotNull()
                              & ~prefix_closed(F.col("_prev_pmc"), F.col("_prev_lclosed"))))
    starts_upto = (F.col("start_offset") + F.col("_lstarts_upto")
                   + F.when(F.col("first_start") & (idx >= F.col("first_hot")), F.lit(1)).otherwise(F.lit(0)))
    out = (j
           .withColumn("active", active)
           .withColumn("_prev_active", prev_active)
           .withColumn("kind", F.when(F.col("active") & ~F.col("_prev_active"), F.lit("start"))
                       .when(~F.col("active") & F.col("_prev_active"), F.lit("end")))
           .withColumn("utterance_idx", F.when(starts_upto > 0, starts_upto - 1).cast("long"))
           .withColumn("utterance_closed",
                       F.when(F.col("utterance_idx").isNotNull(),
                              ~(F.col("rec_open_at_end") & (F.col("utterance_idx") == F.col("rec_starts") - 1)))))
    keep = [c for c in scored.columns] + ["active", "kind", "utterance_idx", "utterance_closed"]
    return out.select(*keep)


def speech_events(states: DataFrame) -> DataFrame:
    """One row per start or end event: recording_id, frame_idx, kind, utterance_idx."""
    return states.where(F.col("kind").isNotNull()).select(REC, IDX, "kind", "utterance_idx")


def utterance_spans(states: DataFrame, extra_first: list[str] | None = None) -> DataFrame:
    """One row per utterance: recording_id, utterance_idx, start_frame, end_frame (null if open).

    Built from the events alone, grouped by (recording, utterance), so no
    group holds more than two rows. ``extra_first`` columns are taken from the
    start event's row (e.g. sample_rate).
    """
    extra_first = extra_first or []
    ev = states.where(F.col("kind").isNotNull())
    is_start = F.col("kind") == "start"
    aggs = [F.min(F.when(is_start, F.col(IDX))).alias("start_frame"),
            F.min(F.when(~is_start, F.col(IDX))).alias("end_frame")]
    aggs += [F.max(F.when(is_start, F.col(c))).alias(c) for c in extra_first]
    return ev.groupBy(REC, "utterance_idx").agg(*aggs)
