"""Speech detection jobs over the frames table (``pcm_frames``).

Each function takes a session and the folder holding the tables, and returns
a lazy DataFrame. The shared steps are: drop frames without samples,
deduplicate by (recording_id, frame_idx), score each frame with the energy
scorer, and run the endpointing rule (1000 ms of silence closes an
utterance unless stated otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechframes.functions.audio import (MAP_MIN_SILENCE_MS, PROCESS_MIN_SILENCE_MS, frame_size, idiv,
                                          silence_frames, utc_hour)
from speechframes.operators.endpointing import frame_states
from speechframes.operators.endpointing import speech_events as events_of
from speechframes.operators.length_limit import limited_utterances
from speechframes.operators.utterances import (assemble_utterances, closed_spans, detect, duration_ms, duration_s,
                                               spans)
from speechframes.operators.prefix import keyed_prefix_sum
from speechframes.sources.frames import scored_frames
from speechframes.tables import read_frames

REC = "recording_id"
IDX = "frame_idx"

# Duration buckets for the utterance length histogram: (label, lower bound in seconds), upper bound is the next one.
LENGTH_BUCKETS = [("0-1s", 0.0), ("1-2s", 1.0), ("2-5s", 2.0), ("5-10s", 5.0), ("10-30s", 10.0), ("30s+", 30.0)]

QUANTILES = [0.5, 0.9, 0.99]


def energy_speech_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Energy score of every distinct frame with samples: min(1, RMS / 0.05) over the padded frame."""
    return scored_frames(read_frames(spark, folder), keep=()).select(REC, IDX, "score")


def speech_events(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end events of every recording under the 1000 ms rule."""
    return events_of(detect(read_frames(spark, folder))).select(REC, IDX, "kind")


def utterance_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames inside utterances, with the utterance number and whether it closed."""
    st = detect(read_frames(spark, folder))
    return st.where(F.col("active")).select(REC, IDX, "utterance_idx", F.col("utterance_closed").alias("closed"))


def utterance_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Audio of each closed utterance: its frames' samples in order, each frame once."""
    frames = read_frames(spark, folder)
    st = detect(frames)
    audio = assemble_utterances(frames, st)
    sp = closed_spans(st, extra=())
    return (sp.join(audio, [REC, "utterance_idx"], "inner")
            .select(REC, "utterance_idx", "start_frame", "end_frame",
                    (F.col("start_frame") * frame_size("sample_rate")).cast("long").alias("start_sample"),
                    "n_frames", "sample_rate", "channels", "samples"))


def utterance_audio_as_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Utterance audio in the frame-by-frame buffer layout: padded frames, the start frame twice."""
    frames = read_frames(spark, folder)
    audio = assemble_utterances(frames, detect(frames), repeat_first_frame=True, pad_frames=True)
    return audio.select(REC, "utterance_idx", "n_frames", "samples")


def speech_activity_per_recording(spark: SparkSession, folder: str) -> DataFrame:
    """Frames, audio seconds, speech seconds, speech share and utterance count per recording."""
    st = detect(read_frames(spark, folder))
    agg = st.groupBy(REC).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.col("n_valid") / F.col("sample_rate").cast("double")).alias("audio_s"),
        F.count(F.when(F.col("active"), F.lit(1))).alias("speech_frames"),
        F.max("sample_rate").alias("_sr"),
        F.count(F.when(F.col("kind") == "start", F.lit(1))).alias("utterances"))
    return agg.select(
        REC, "frames", "audio_s", "speech_frames",
        (F.col("speech_frames") * frame_size("_sr") / F.col("_sr").cast("double")).alias("speech_s"),
        (F.col("speech_frames") / F.col("frames").cast("double")).alias("speech_share"),
        "utterances")


def utterance_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Closed utterances per duration bucket, with the bucket's total seconds."""
    sp = closed_spans(detect(read_frames(spark, folder)), extra=("sample_rate",))
    d = F.col("duration_s")
    top_name, top_lower = LENGTH_BUCKETS[-1]
    label = F.when(d >= top_lower, F.lit(top_name))
    for name, lower in reversed(LENGTH_BUCKETS[:-1]):
        label = label.when(d >= lower, F.lit(name))
    return (sp.withColumn("duration_s", duration_s())
            .groupBy(label.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("utterances"), F.sum("duration_s").alias("total_s")))


def longest_utterances_top10(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k longest closed utterances, ranked by duration, then recording and start frame.

    Spark keeps a bounded top-k per partition and merges them, so only k
    rows per task ever move.
    """
    sp = closed_spans(detect(read_frames(spark, folder)), extra=("sample_rate",))
    top = (sp.withColumn("duration_ms", duration_ms())
           .orderBy(F.col("duration_ms").desc(), F.col(REC).asc(), F.col("start_frame").asc())
           .limit(k))
    w = Window.orderBy(F.col("duration_ms").desc(), F.col(REC).asc(), F.col("start_frame").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), REC, "utterance_idx", "start_frame",
                      "end_frame", "duration_ms")


def silent_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Recordings with frames but no start event, with their loudest frame's score."""
    st = detect(read_frames(spark, folder))
    agg = st.groupBy(REC).agg(F.count(F.lit(1)).alias("frames"), F.max("score").alias("max_score"),
                              F.count(F.when(F.col("kind") == "start", F.lit(1))).alias("_starts"))
    return agg.where(F.col("_starts") == 0).select(REC, "frames", "max_score")


def inter_utterance_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pause between each closed utterance and the next closed one.

    A self-join on (recording, utterance number + 1) pairs neighbours, so no
    window ever holds a whole recording.
    """
    sp = closed_spans(detect(read_frames(spark, folder)), extra=("sample_rate",))
    left = sp.select(REC, "utterance_idx", F.col("end_frame").alias("_end"), "sample_rate")
    right = sp.select(REC, (F.col("utterance_idx") - 1).alias("utterance_idx"), F.col("start_frame").alias("_next"))
    j = left.join(right, [REC, "utterance_idx"], "inner")
    gap = F.col("_next") - F.col("_end")
    return j.select(REC, "utterance_idx", gap.alias("gap_frames"),
                    duration_ms("_end", "_next").alias("gap_ms"))


def open_utterances_at_end(spark: SparkSession, folder: str) -> DataFrame:
    """Utterances still open when a recording's frames run out."""
    frames = read_frames(spark, folder)
    st = detect(frames)
    per_rec = st.groupBy(REC).agg(
        F.max(IDX).alias("last_frame"),
        F.count(F.when(F.col("active") & ~F.col("utterance_closed"), F.lit(1))).alias("n_frames"))
    ended = frames.groupBy(REC).agg(F.max(F.col("is_last").cast("int")).alias("_ended"))
    open_sp = spans(st, extra=()).where(F.col("end_frame").isNull())
    return (open_sp.join(per_rec, REC).join(ended, REC)
            .select(REC, "utterance_idx", "start_frame", "last_frame", "n_frames",
                    (F.col("_ended") == 1).alias("ended")))


def min_silence_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Closed and open utterances per recording at 1000 ms and at 500 ms of minimum silence.

    Each scored frame is listed once per setting, under a key that names
    both the recording and the setting, so one detection pass serves both.
    """
    settings = F.explode(F.array(*[F.struct(F.lit(ms).alias("ms"), silence_frames(ms).alias("hang"))
                                   for ms in (MAP_MIN_SILENCE_MS, PROCESS_MIN_SILENCE_MS)]))
    scored = (scored_frames(read_frames(spark, folder), keep=("sample_rate",))
              .select(REC, IDX, "score", settings.alias("setting"))
              .select(F.struct(REC, "setting.ms").alias(REC), IDX, "score", "setting.hang"))
    is_open = F.col("active") & ~F.col("utterance_closed")
    columns = {}
    for ms in (MAP_MIN_SILENCE_MS, PROCESS_MIN_SILENCE_MS):
        here = F.col(f"{REC}.ms") == ms
        columns[f"closed_{ms}ms"] = F.count(F.when(here & (F.col("kind") == "end"), F.lit(1)))
        columns[f"open_{ms}ms"] = F.max(F.when(here & is_open, F.lit(1)).otherwise(F.lit(0)))
    counts = frame_states(scored).groupBy(F.col(f"{REC}.{REC}").alias(REC)).agg(
        *[c.alias(name) for name, c in columns.items()])
    return counts.select(REC, "closed_1000ms", "closed_500ms", "open_1000ms", "open_500ms")


def approx_utterance_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of closed utterance duration, in one pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, with a
    rank error of at most n / accuracy; its answers are actual durations.
    """
    sp = closed_spans(detect(read_frames(spark, folder)), extra=("sample_rate",))
    agg = sp.select(duration_ms().alias("d")).agg(
        F.count(F.lit(1)).alias("utterances"),
        F.percentile_approx("d", QUANTILES, accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in QUANTILES])
    return (agg.where(F.col("utterances") > 0)
            .select(F.col("utterances"), F.posexplode(ps).alias("_i", "p"), F.col("_q"))
            .select("p", "utterances", F.element_at("_q", F.col("_i") + 1).cast("long").alias("duration_ms")))


def speech_minutes_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Closed speech per UTC hour of the start frame's capture time."""
    st = detect(read_frames(spark, folder), keep=("sample_rate", "capture_ts"))
    sp = spans(st, extra=("sample_rate", "capture_ts")).where(F.col("end_frame").isNotNull())
    return (sp.withColumn("hour", utc_hour(F.col("capture_ts")))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("utterances"), F.sum(duration_s()).alias("speech_s"),
                 F.countDistinct(REC).alias("recordings")))


def utterance_wallclock(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed utterance with the capture times of its start and end frames."""
    st = detect(read_frames(spark, folder), keep=("sample_rate", "capture_ts"))
    ev = st.where(F.col("kind").isNotNull())
    is_start = F.col("kind") == "start"
    sp = ev.groupBy(REC, "utterance_idx").agg(
        F.min(F.when(is_start, F.col(IDX))).alias("start_frame"),
        F.min(F.when(~is_start, F.col(IDX))).alias("end_frame"),
        F.max(F.when(is_start, F.col("capture_ts"))).alias("start_time"),
        F.max(F.when(~is_start, F.col("capture_ts"))).alias("end_time"),
        F.max(F.when(is_start, F.col("sample_rate"))).alias("sample_rate"))
    return (sp.where(F.col("end_frame").isNotNull())
            .select(REC, "utterance_idx", "start_time", "end_time", duration_ms().alias("duration_ms")))


HOUR_US = 3_600_000_000


def concurrent_speech(utterances: DataFrame) -> DataFrame:
    """Per UTC hour: utterances in progress, the most at one instant, and the first such instant.

    Each utterance (start_time, end_time) adds one at its start and takes one
    away at its end, in every hour it touches. The changes are summed per
    instant and then run up minute by minute, so no task holds an hour's
    utterances.
    """
    u = utterances.select(F.unix_micros("start_time").alias("_s"), F.unix_micros("end_time").alias("_e"))
    hour = F.lit(HOUR_US)
    u = u.where("_e > _s").select("_s", "_e", F.explode(F.sequence(idiv(F.col("_s"), hour),
                                                                   idiv(F.col("_e") - 1, hour))).alias("_h"))
    begin = F.greatest(F.col("_s") - F.col("_h") * hour, F.lit(0).cast("long"))
    end = F.least(F.col("_e") - F.col("_h") * hour, hour)
    changes = u.select("_h", F.explode(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")))).alias("_c"))
    instants = (changes.groupBy("_h", F.col("_c.at").alias("_at"))
                .agg(F.sum("_c.change").alias("_change"), F.sum("_c.begun").alias("_begun")))
    running = keyed_prefix_sum(instants, ["_h"], "_at", "_change", "_before", chunk=60_000_000)
    hours = running.groupBy("_h").agg(
        F.sum("_begun").alias("utterances"),
        F.max(F.struct((F.col("_before") + F.col("_change")).alias("n"), (-F.col("_at")).alias("at"))).alias("_peak"))
    return hours.select(F.timestamp_micros(F.col("_h") * hour).alias("hour"), "utterances",
                        F.col("_peak.n").alias("peak"),
                        F.timestamp_micros(F.col("_h") * hour - F.col("_peak.at")).alias("peak_time"))


def peak_concurrent_speech(spark: SparkSession, folder: str) -> DataFrame:
    """How many recogniser slots live transcription needs: the most utterances at once in each hour."""
    return concurrent_speech(utterance_wallclock(spark, folder))


def write_event_lines(events: DataFrame, folder: str, max_lines: int = 10_000) -> None:
    """Speech events as JSON text lines in part files of at most ``max_lines`` lines."""
    from speechframes.sinks.outputs import write_json_lines

    write_json_lines(events.select(REC, IDX, "kind"), folder, max_lines)


def event_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Speech events written as JSON lines to rolling part files, then read back from the folder."""
    from speechframes.session import scratch_path
    from speechframes.sinks.outputs import read_json_lines

    out = scratch_path(spark, "event-lines")
    write_event_lines(speech_events(spark, folder), out)
    return read_json_lines(spark, out, "recording_id string, frame_idx bigint, kind string")


def length_limited_utterances(spark: SparkSession, folder: str, max_seconds: float = 4) -> DataFrame:
    """Audio of every closed utterance, those over ``max_seconds`` in pieces that end at quiet moments."""
    frames = read_frames(spark, folder)
    return limited_utterances(frames, detect(frames), max_seconds).drop("sample_rate", "channels")
