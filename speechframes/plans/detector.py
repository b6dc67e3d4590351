"""Jobs that read an outside voice-activity detector's event feed (``detector_events``).

The feed is dirty: redelivered events (same event_id), kinds in odd case or
padded, null kinds, repeated starts, ends without a start. Events count once
per event_id and kinds are trimmed and lower-cased.

After any start the detector is open and after any end it is closed, so the
effect of an event depends only on the kind of the previous usable event of
the same (recording, detector). That previous kind is a lag carried across
frame-index chunks (:mod:`speechframes.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframes.functions.audio import event_kind, idiv
from speechframes.operators.prefix import keyed_prefix_sum
from speechframes.operators.sequence import lag_by_chunks
from speechframes.operators.utterances import detect
from speechframes.sources.frames import distinct_frames
from speechframes.tables import read_detector_events, read_frames

REC = "recording_id"
IDX = "frame_idx"
DET = "detector"
KINDS = ("start", "end")
MATCH_FRAMES = 3
RANGE_BUCKET = 64


def clean_events(events: DataFrame) -> DataFrame:
    """Once per event_id, kind trimmed and lower-cased (null stays null)."""
    return (events.dropDuplicates(["event_id"])
            .withColumn("kind", event_kind(F.col("kind"))))


def usable(events: DataFrame) -> DataFrame:
    return clean_events(events).where(F.col("kind").isin(*KINDS))


def detector_spans(events: DataFrame, chunk: int = 1 << 16) -> DataFrame:
    """Closed utterances per (recording, detector): utterance_idx, start_frame, end_frame (exclusive).

    In frame order (at equal frame an end before a start, then event_id), a
    start opens an utterance when none is open and an end closes an open
    one; other events are ignored.
    """
    ev = usable(events).withColumn("_kord", F.when(F.col("kind") == "end", F.lit(0)).otherwise(F.lit(1)))
    order = [IDX, "_kord", "event_id"]
    ev = lag_by_chunks(ev, [REC, DET], IDX, order, "kind", "_prev", chunk=chunk)
    eff_start = (F.col("kind") == "start") & (F.col("_prev").isNull() | (F.col("_prev") == "end"))
    eff_end = (F.col("kind") == "end") & (F.col("_prev") == "start")
    eff = ev.where(eff_start | eff_end).withColumn("_s", (F.col("kind") == "start").cast("long"))
    eff = keyed_prefix_sum(eff, [REC, DET], IDX, "_s", "_starts_before", chunk=chunk,
                           tie_cols=("_kord", "event_id"))
    eff = eff.withColumn("_n", F.col("_starts_before") + F.col("_s"))
    spans = eff.groupBy(REC, DET, "_n").agg(
        F.min(F.when(F.col("kind") == "start", F.col(IDX))).alias("start_frame"),
        F.min(F.when(F.col("kind") == "end", F.col(IDX))).alias("end_frame"))
    return (spans.where(F.col("end_frame").isNotNull())
            .select(REC, DET, (F.col("_n") - 1).alias("utterance_idx"), "start_frame", "end_frame"))


def frames_in_spans(spans: DataFrame, frames: DataFrame, keys: list[str], bucket: int = RANGE_BUCKET) -> DataFrame:
    """Frames (recording_id, frame_idx) with start_frame <= frame_idx < end_frame, as a bucketed range join.

    Each span is listed once per bucket of ``bucket`` indexes it touches and
    joined to frames on (recording, bucket), so a long recording spreads
    over its buckets and each frame meets only the few spans near it.
    """
    b = F.lit(int(bucket)).cast("long")
    s = spans.withColumn("_bk", F.explode(F.sequence(idiv(F.col("start_frame"), b),
                                                      idiv(F.col("end_frame") - 1, b))))
    f = frames.select(REC, IDX).withColumn("_bk", idiv(F.col(IDX), b))
    j = s.join(f, [REC, "_bk"]).where((F.col(IDX) >= F.col("start_frame")) & (F.col(IDX) < F.col("end_frame")))
    return j.select(*keys, IDX)


def detector_utterance_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames inside each closed utterance that the outside detector marked."""
    spans = detector_spans(read_detector_events(spark, folder))
    frames = distinct_frames(read_frames(spark, folder).select(REC, IDX))
    return frames_in_spans(spans, frames, [REC, DET, "utterance_idx"])


def detector_event_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with what is wrong with it: bad_kind, unknown_recording, repeated_start,
    end_without_start, or ok."""
    ev = clean_events(read_detector_events(spark, folder))
    known = read_frames(spark, folder).select(REC).distinct().withColumn("_known", F.lit(True))
    ev = ev.join(known, REC, "left")
    bad_kind = F.col("kind").isNull() | ~F.col("kind").isin(*KINDS)
    unknown = F.col("_known").isNull()
    pre = F.when(bad_kind, F.lit("bad_kind")).when(unknown, F.lit("unknown_recording"))
    ev = ev.withColumn("_pre", pre)
    valid = ev.where(F.col("_pre").isNull())
    valid = lag_by_chunks(valid, [REC, DET], IDX, [IDX, "event_id"], "kind", "_prev")
    status = (F.when((F.col("kind") == "start") & (F.col("_prev") == "start"), F.lit("repeated_start"))
              .when((F.col("kind") == "end") & (F.col("_prev").isNull() | (F.col("_prev") == "end")),
                    F.lit("end_without_start"))
              .otherwise(F.lit("ok")))
    cols = ["event_id", REC, DET, IDX]
    return (valid.select(*cols, status.alias("status"))
            .unionByName(ev.where(F.col("_pre").isNotNull()).select(*cols, F.col("_pre").alias("status"))))


def detector_agreement(spark: SparkSession, folder: str, within: int = MATCH_FRAMES) -> DataFrame:
    """Our start frames against the detector's, matched within a few frames, per recording.

    Each start is widened into the 2 x within + 1 frames it may match, and
    matches are equi-joins on (recording, frame): no range join.
    """
    ours = (detect(read_frames(spark, folder), keep=()).where(F.col("kind") == "start")
            .select(REC, IDX).distinct())
    theirs = (usable(read_detector_events(spark, folder)).where(F.col("kind") == "start")
              .select(REC, IDX).distinct())
    offsets = F.sequence(F.lit(-int(within)).cast("long"), F.lit(int(within)).cast("long"))

    def matched(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
        wide = a.select(REC, IDX, F.explode(offsets).alias("_d")).withColumn("_t", F.col(IDX) + F.col("_d"))
        hits = wide.join(b.select(REC, F.col(IDX).alias("_t")), [REC, "_t"], "left_semi").select(REC, IDX).distinct()
        return hits.groupBy(REC).agg(F.count(F.lit(1)).alias(name))

    n_ours = ours.groupBy(REC).agg(F.count(F.lit(1)).alias("ours"))
    n_theirs = theirs.groupBy(REC).agg(F.count(F.lit(1)).alias("theirs"))
    out = (n_ours.join(n_theirs, REC, "full_outer")
           .join(matched(ours, theirs, "ours_matched"), REC, "left")
           .join(matched(theirs, ours, "theirs_matched"), REC, "left"))
    return out.select(REC, *[_zero_if_null(c) for c in ("ours", "theirs", "ours_matched", "theirs_matched")])


def _zero_if_null(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def detector_frame_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Frames both we and each outside detector call speech, per recording and detector, with IoU."""
    frames = read_frames(spark, folder)
    st = detect(frames, keep=())
    ours = st.where(F.col("active") & F.col("utterance_closed")).select(REC, IDX)
    theirs = frames_in_spans(detector_spans(read_detector_events(spark, folder)),
                             distinct_frames(frames.select(REC, IDX)), [REC, DET]).distinct()
    n_ours = ours.groupBy(REC).agg(F.count(F.lit(1)).alias("ours"))
    # one pass over the detector's frames gives both its count and the shared count
    counts = (theirs.join(ours.withColumn("_ours", F.lit(1)), [REC, IDX], "left")
              .groupBy(REC, DET).agg(F.count(F.lit(1)).alias("theirs"), F.count("_ours").alias("both")))
    out = (counts.join(n_ours, REC, "left")
           .withColumn("ours", F.coalesce("ours", F.lit(0)).cast("long"))
           .withColumn("both", F.col("both").cast("long")))
    denom = F.col("ours") + F.col("theirs") - F.col("both")
    return out.select(REC, DET, "ours", "theirs", "both",
                      F.when(denom != 0, F.col("both") / denom.cast("double")).alias("iou"))
