"""Reference SQL (DuckDB dialect) for the speech detection jobs.

These state each job's result directly over the ``pcm_frames`` table, with
one unchunked window per recording, and serve as an independent check of
the Spark jobs in :mod:`speechframes.plans.speech`.
"""

from __future__ import annotations


def frame_states_sql(min_silence_ms: int = 1000, level: float = 0.05, on: float = 0.5, off: float = 0.35) -> str:
    """A WITH clause ending in ``states``: one row per remaining frame with its endpointing state."""
    return f"""
WITH f AS (
  SELECT DISTINCT ON (recording_id, frame_idx)
         recording_id, frame_idx, sample_rate, channels, n_valid, samples, capture_ts
  FROM pcm_frames WHERE samples IS NOT NULL
), s AS (
  SELECT recording_id, frame_idx, sample_rate, channels, n_valid, capture_ts,
         CASE WHEN sample_rate = 16000 THEN 512 ELSE 256 END AS fs,
         least(1.0, sqrt(coalesce(list_sum(list_transform(samples, lambda x: x::DOUBLE * x::DOUBLE)), 0.0)
               / ((CASE WHEN sample_rate = 16000 THEN 512 ELSE 256 END) * channels)) / {level}) AS score
  FROM f
), h AS (
  SELECT *, ({min_silence_ms} * sample_rate + 1000 * fs - 1) // (1000 * fs) AS hang,
         max(CASE WHEN score >= {on} THEN frame_idx END)
           OVER (PARTITION BY recording_id ORDER BY frame_idx ROWS UNBOUNDED PRECEDING) AS last_hot
  FROM s
), c AS (
  SELECT *, min(CASE WHEN score < {off} THEN frame_idx END)
              OVER (PARTITION BY recording_id, last_hot ORDER BY frame_idx ROWS UNBOUNDED PRECEDING) AS first_cold
  FROM h
), d AS (
  SELECT *, min(CASE WHEN score < {off} AND frame_idx >= first_cold + hang THEN frame_idx END)
              OVER (PARTITION BY recording_id, last_hot ORDER BY frame_idx ROWS UNBOUNDED PRECEDING) AS closed_at
  FROM c
), e AS (
  SELECT *, (last_hot IS NOT NULL AND closed_at IS NULL) AS active FROM d
), g AS (
  SELECT *, coalesce(lag(active) OVER (PARTITION BY recording_id ORDER BY frame_idx), false) AS prev_active FROM e
), states AS (
  SELECT *,
         CASE WHEN active AND NOT prev_active THEN 'start'
              WHEN prev_active AND NOT active THEN 'end' END AS kind,
         sum(CASE WHEN active AND NOT prev_active THEN 1 ELSE 0 END)
           OVER (PARTITION BY recording_id ORDER BY frame_idx ROWS UNBOUNDED PRECEDING) - 1 AS utterance_idx
  FROM g
), spans AS (
  SELECT recording_id, utterance_idx,
         min(CASE WHEN kind = 'start' THEN frame_idx END) AS start_frame,
         min(CASE WHEN kind = 'end' THEN frame_idx END) AS end_frame,
         max(CASE WHEN kind = 'start' THEN sample_rate END) AS sample_rate,
         max(CASE WHEN kind = 'start' THEN capture_ts END) AS start_time,
         max(CASE WHEN kind = 'end' THEN capture_ts END) AS end_time
  FROM states WHERE kind IS NOT NULL GROUP BY recording_id, utterance_idx
)
"""


_STATES = frame_states_sql()

SPEECH_EVENTS_SQL = _STATES + """
SELECT recording_id, frame_idx, kind FROM states WHERE kind IS NOT NULL
"""

ENERGY_SPEECH_SCORES_SQL = _STATES + """
SELECT recording_id, frame_idx, score FROM s
"""

UTTERANCE_FRAMES_SQL = _STATES + """
SELECT st.recording_id, st.frame_idx, st.utterance_idx, sp.end_frame IS NOT NULL AS closed
FROM states st JOIN spans sp USING (recording_id, utterance_idx)
WHERE st.active
"""

SPEECH_ACTIVITY_PER_RECORDING_SQL = _STATES + """
SELECT recording_id, count(*) AS frames, sum(n_valid / sample_rate) AS audio_s,
       count(*) FILTER (WHERE active) AS speech_frames,
       count(*) FILTER (WHERE active) * max(fs) / max(sample_rate) AS speech_s,
       count(*) FILTER (WHERE active) / count(*) AS speech_share,
       count(*) FILTER (WHERE kind = 'start') AS utterances
FROM states GROUP BY recording_id
"""

UTTERANCE_LENGTH_HISTOGRAM_SQL = _STATES + """
, dur_s AS (
  SELECT (end_frame - start_frame) * (CASE WHEN sample_rate = 16000 THEN 512 ELSE 256 END) / sample_rate AS dur
  FROM spans WHERE end_frame IS NOT NULL
)
SELECT CASE WHEN dur >= 30 THEN '30s+' WHEN dur >= 10 THEN '10-30s' WHEN dur >= 5 THEN '5-10s'
            WHEN dur >= 2 THEN '2-5s' WHEN dur >= 1 THEN '1-2s' ELSE '0-1s' END AS bucket,
       count(*) AS utterances, sum(dur) AS total_s
FROM dur_s GROUP BY 1
"""

LONGEST_UTTERANCES_TOP10_SQL = _STATES + """
, ranked AS (
  SELECT recording_id, utterance_idx, start_frame, end_frame,
         (end_frame - start_frame) * (CASE WHEN sample_rate = 16000 THEN 512 ELSE 256 END) * 1000 // sample_rate
           AS duration_ms
  FROM spans WHERE end_frame IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC, recording_id, start_frame) AS INTEGER) AS rank,
       recording_id, utterance_idx, start_frame, end_frame, duration_ms
FROM ranked ORDER BY rank LIMIT 10
"""

SILENT_RECORDINGS_SQL = _STATES + """
SELECT recording_id, count(*) AS frames, max(score) AS max_score
FROM states GROUP BY recording_id HAVING count(*) FILTER (WHERE kind = 'start') = 0
"""

INTER_UTTERANCE_GAPS_SQL = _STATES + """
SELECT a.recording_id, a.utterance_idx, b.start_frame - a.end_frame AS gap_frames,
       (b.start_frame - a.end_frame) * (CASE WHEN a.sample_rate = 16000 THEN 512 ELSE 256 END) * 1000
         // a.sample_rate AS gap_ms
FROM spans a JOIN spans b ON a.recording_id = b.recording_id AND b.utterance_idx = a.utterance_idx + 1
WHERE a.end_frame IS NOT NULL AND b.end_frame IS NOT NULL
"""

OPEN_UTTERANCES_AT_END_SQL = _STATES + """
, r AS (SELECT recording_id, max(frame_idx) AS last_frame FROM states GROUP BY recording_id),
  en AS (SELECT recording_id, bool_or(is_last) AS ended FROM pcm_frames GROUP BY recording_id)
SELECT sp.recording_id, sp.utterance_idx, sp.start_frame, r.last_frame,
       (SELECT count(*) FROM states st WHERE st.recording_id = sp.recording_id
          AND st.frame_idx >= sp.start_frame) AS n_frames,
       en.ended
FROM spans sp JOIN r USING (recording_id) JOIN en USING (recording_id)
WHERE sp.end_frame IS NULL
"""

UTTERANCE_WALLCLOCK_SQL = _STATES + """
SELECT recording_id, utterance_idx, start_time, end_time,
       (end_frame - start_frame) * (CASE WHEN sample_rate = 16000 THEN 512 ELSE 256 END) * 1000 // sample_rate
         AS duration_ms
FROM spans WHERE end_frame IS NOT NULL
"""

SPEECH_MINUTES_PER_HOUR_SQL = _STATES + """
SELECT date_trunc('hour', start_time) AS hour, count(*) AS utterances,
       sum((end_frame - start_frame) * (CASE WHEN sample_rate = 16000 THEN 512 ELSE 256 END) / sample_rate)
         AS speech_s,
       count(DISTINCT recording_id) AS recordings
FROM spans WHERE end_frame IS NOT NULL GROUP BY 1
"""

_STATES_500 = frame_states_sql(min_silence_ms=500)

MIN_SILENCE_SWEEP_SQL = """
WITH a AS (""" + _STATES + """
  SELECT recording_id, count(*) FILTER (WHERE kind = 'end') AS closed,
         max(CASE WHEN active AND frame_idx = (SELECT max(frame_idx) FROM states s3
                                               WHERE s3.recording_id = states.recording_id)
                  THEN 1 ELSE 0 END) AS open_
  FROM states GROUP BY recording_id
), b AS (""" + _STATES_500 + """
  SELECT recording_id, count(*) FILTER (WHERE kind = 'end') AS closed,
         max(CASE WHEN active AND frame_idx = (SELECT max(frame_idx) FROM states s3
                                               WHERE s3.recording_id = states.recording_id)
                  THEN 1 ELSE 0 END) AS open_
  FROM states GROUP BY recording_id
)
SELECT recording_id, a.closed AS closed_1000ms, b.closed AS closed_500ms,
       CAST(a.open_ AS INTEGER) AS open_1000ms, CAST(b.open_ AS INTEGER) AS open_500ms
FROM a JOIN b USING (recording_id)
"""
