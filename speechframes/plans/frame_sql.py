"""Reference SQL (DuckDB dialect) for the frame-quality and time-window jobs.

Each constant states a job of :mod:`speechframes.plans.frame_quality` or
:mod:`speechframes.plans.time_windows` directly over ``pcm_frames``.
"""

from __future__ import annotations

_DISTINCT = """
WITH d AS (SELECT DISTINCT ON (recording_id, frame_idx) * FROM pcm_frames)
"""
_PRESENT = """
WITH d AS (SELECT DISTINCT ON (recording_id, frame_idx) * FROM pcm_frames WHERE samples IS NOT NULL)
"""
_FS = "(CASE WHEN sample_rate = 16000 THEN 512 ELSE 256 END)"

FRAME_TABLE_LOAD_SQL = _PRESENT + """
SELECT recording_id, frame_idx, start_sample, sample_rate, channels, n_valid, is_last, samples, capture_ts, arrival_ts
FROM d WHERE len(samples) = n_valid * channels
"""

PAD_SHORT_FRAMES_SQL = _PRESENT + f"""
SELECT recording_id, frame_idx, n_valid, len(samples) < {_FS} * channels AS padded,
       CASE WHEN len(samples) < {_FS} * channels THEN list_resize(samples, {_FS} * channels, 0::FLOAT)
            ELSE samples END AS samples
FROM d
"""

DROP_SHORT_FRAMES_SQL = _PRESENT + f"""
SELECT recording_id, frame_idx, n_valid, samples FROM d WHERE len(samples) >= {_FS} * channels
"""

LOUDNESS_PROFILE_SQL = _PRESENT + """
, v AS (SELECT recording_id, unnest(samples)::DOUBLE AS x FROM d)
SELECT recording_id, count(*) AS values, max(abs(x)) AS peak, sqrt(avg(x * x)) AS rms, avg(x) AS dc_offset,
       count(*) FILTER (WHERE abs(x) >= 32767.0 / 32768.0) AS clipped
FROM v GROUP BY recording_id
"""

CLIPPED_FRAMES_SQL = _PRESENT + """
, c AS (SELECT recording_id, frame_idx, capture_ts,
               len(list_filter(samples, lambda x: abs(x::DOUBLE) >= 32767.0 / 32768.0))::INTEGER AS clipped FROM d)
SELECT recording_id, frame_idx, clipped, capture_ts FROM c WHERE clipped > 0
"""

FORMAT_MIX_REPORT_SQL = _DISTINCT + """
SELECT sample_rate, channels, count(DISTINCT recording_id) AS recordings, count(*) AS frames,
       sum(n_valid / sample_rate) AS audio_s, (sample_rate = 16000 AND channels = 1) AS standard
FROM d GROUP BY sample_rate, channels
"""

FRAME_SEQUENCE_AUDIT_SQL = f"""
WITH k AS (
  SELECT recording_id, frame_idx, count(*) AS deliveries, bool_or(samples IS NULL) AS null_payload,
         bool_or(is_last) AS last, bool_or(n_valid < {_FS}) AS short
  FROM pcm_frames GROUP BY recording_id, frame_idx
)
SELECT recording_id, sum(deliveries)::BIGINT AS rows, count(*) AS frames, (sum(deliveries) - count(*))::BIGINT AS redelivered,
       min(frame_idx) AS first_idx, max(frame_idx) AS last_idx,
       max(frame_idx) - min(frame_idx) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE null_payload) AS null_payloads, bool_or(last) AS ended,
       count(*) FILTER (WHERE short) AS short_frames
FROM k GROUP BY recording_id
"""

FRAME_EVENT_TIME_SQL = _DISTINCT + """
SELECT recording_id, frame_idx, capture_ts AS event_time,
       (epoch_us(capture_ts) - min(epoch_us(capture_ts)) OVER (PARTITION BY recording_id)) // 1000 AS offset_ms
FROM d
"""

SLIDING_WINDOW_COUNTS_SQL = _DISTINCT + """
, s AS (SELECT recording_id, (epoch_us(capture_ts) // 5000000) * 5000000 AS w FROM d),
  both_ AS (SELECT recording_id, w FROM s UNION ALL SELECT recording_id, w - 5000000 FROM s)
SELECT recording_id, make_timestamptz(w) AS window_start, make_timestamptz(w + 10000000) AS window_end,
       count(*) AS frames
FROM both_ GROUP BY recording_id, w
"""

TUMBLING_ARRIVAL_COUNTS_SQL = """
WITH s AS (SELECT recording_id, (epoch_us(arrival_ts) // 5000000) * 5000000 AS w FROM pcm_frames)
SELECT recording_id, make_timestamptz(w) AS window_start, make_timestamptz(w + 5000000) AS window_end,
       count(*) AS deliveries
FROM s GROUP BY recording_id, w
"""

WINDOW_COUNT_LABELS_SQL = _DISTINCT + """
, s AS (SELECT recording_id, (epoch_us(capture_ts) // 5000000) * 5000000 AS w FROM d),
  both_ AS (SELECT recording_id, w FROM s UNION ALL SELECT recording_id, w - 5000000 FROM s),
  c AS (SELECT recording_id, w, count(*) AS n FROM both_ GROUP BY recording_id, w)
SELECT recording_id, make_timestamptz(w) AS window_start,
       'Window: TimeWindow(start=' || (w // 1000) || ', end=' || ((w + 10000000) // 1000) || ') count: ' || n AS label
FROM c
"""

ARRIVAL_THROUGHPUT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', arrival_ts) AS minute, count(*) AS rows, count(DISTINCT recording_id) AS recordings,
       sum(n_valid / sample_rate) AS audio_s,
       count(*) - count(DISTINCT (recording_id, frame_idx)) AS copies
FROM pcm_frames GROUP BY 1
"""

# Exact distinct counts; the job's sketch must land within its stated error of these.
APPROX_ACTIVE_RECORDINGS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', capture_ts) AS minute, count(DISTINCT recording_id)::DOUBLE AS recordings_est,
       count(DISTINCT (recording_id, frame_idx)) AS frames
FROM pcm_frames GROUP BY 1
"""

INGEST_LATENCY_STATS_SQL = _DISTINCT + """
, l AS (SELECT recording_id, epoch_us(arrival_ts) - epoch_us(capture_ts) AS lat FROM d),
  r AS (SELECT recording_id, lat, row_number() OVER (PARTITION BY recording_id ORDER BY lat) AS rn,
               count(*) OVER (PARTITION BY recording_id) AS n FROM l)
SELECT recording_id, any_value(n) AS frames,
       min(lat) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50_us,
       min(lat) FILTER (WHERE rn = (n * 95 + 99) // 100) AS p95_us,
       max(lat) AS max_us, count(*) FILTER (WHERE lat > 5000000) AS late
FROM r GROUP BY recording_id
"""

LATE_FRAME_REPORT_SQL = _DISTINCT + """
, w AS (SELECT recording_id, frame_idx, capture_ts, arrival_ts,
               max(epoch_us(capture_ts)) OVER (ORDER BY arrival_ts, recording_id, frame_idx
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
        FROM d)
SELECT recording_id, frame_idx, capture_ts, arrival_ts, wm - epoch_us(capture_ts) AS behind_us
FROM w WHERE epoch_us(capture_ts) < wm
"""
