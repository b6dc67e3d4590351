"""Reference SQL (DuckDB dialect) for the outside-detector jobs of :mod:`speechframes.plans.detector`."""

from __future__ import annotations

from speechframes.plans.speech_sql import frame_states_sql

_SPANS = """
  e0 AS (SELECT DISTINCT ON (event_id) event_id, recording_id, detector, frame_idx, lower(trim(kind)) AS kind
         FROM detector_events),
  u0 AS (SELECT *, CASE WHEN kind = 'end' THEN 0 ELSE 1 END AS kord FROM e0 WHERE kind IN ('start', 'end')),
  l0 AS (SELECT *, lag(kind) OVER (PARTITION BY recording_id, detector ORDER BY frame_idx, kord, event_id) AS prev
         FROM u0),
  eff AS (SELECT * FROM l0 WHERE (kind = 'start' AND (prev IS NULL OR prev = 'end'))
                             OR (kind = 'end' AND prev = 'start')),
  num AS (SELECT *, sum(CASE WHEN kind = 'start' THEN 1 ELSE 0 END)
                      OVER (PARTITION BY recording_id, detector ORDER BY frame_idx, kord, event_id
                            ROWS UNBOUNDED PRECEDING) AS n FROM eff),
  dsp AS (SELECT recording_id, detector, n - 1 AS utterance_idx,
                 min(frame_idx) FILTER (WHERE kind = 'start') AS s, min(frame_idx) FILTER (WHERE kind = 'end') AS e
          FROM num GROUP BY recording_id, detector, n),
  dframes AS (SELECT d.recording_id, d.detector, d.utterance_idx, f.frame_idx
              FROM dsp d JOIN (SELECT DISTINCT recording_id, frame_idx FROM pcm_frames) f
                ON f.recording_id = d.recording_id AND f.frame_idx >= d.s AND f.frame_idx < d.e
              WHERE d.e IS NOT NULL)
"""

DETECTOR_UTTERANCE_FRAMES_SQL = "WITH" + _SPANS + """
SELECT recording_id, detector, utterance_idx, frame_idx FROM dframes
"""

DETECTOR_EVENT_VALIDATION_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, recording_id, detector, frame_idx, lower(trim(kind)) AS kind
           FROM detector_events),
  k AS (SELECT DISTINCT recording_id FROM pcm_frames),
  c AS (SELECT e.*, CASE WHEN kind IS NULL OR kind NOT IN ('start', 'end') THEN 'bad_kind'
                         WHEN k.recording_id IS NULL THEN 'unknown_recording' END AS pre
        FROM e LEFT JOIN k USING (recording_id)),
  v AS (SELECT *, lag(kind) OVER (PARTITION BY recording_id, detector ORDER BY frame_idx, event_id) AS prev
        FROM c WHERE pre IS NULL)
SELECT event_id, recording_id, detector, frame_idx,
       CASE WHEN kind = 'start' AND prev = 'start' THEN 'repeated_start'
            WHEN kind = 'end' AND (prev IS NULL OR prev = 'end') THEN 'end_without_start' ELSE 'ok' END AS status
FROM v
UNION ALL
SELECT event_id, recording_id, detector, frame_idx, pre FROM c WHERE pre IS NOT NULL
"""

DETECTOR_AGREEMENT_SQL = frame_states_sql() + """
, ours AS (SELECT DISTINCT recording_id, frame_idx FROM states WHERE kind = 'start'),
  theirs AS (SELECT DISTINCT recording_id, frame_idx FROM detector_events WHERE lower(trim(kind)) = 'start'),
  r AS (SELECT recording_id FROM ours UNION SELECT recording_id FROM theirs)
SELECT r.recording_id,
  (SELECT count(*) FROM ours o WHERE o.recording_id = r.recording_id) AS ours,
  (SELECT count(*) FROM theirs t WHERE t.recording_id = r.recording_id) AS theirs,
  (SELECT count(*) FROM ours o WHERE o.recording_id = r.recording_id AND EXISTS (
     SELECT 1 FROM theirs t WHERE t.recording_id = o.recording_id AND abs(t.frame_idx - o.frame_idx) <= 3))
     AS ours_matched,
  (SELECT count(*) FROM theirs t WHERE t.recording_id = r.recording_id AND EXISTS (
     SELECT 1 FROM ours o WHERE t.recording_id = o.recording_id AND abs(t.frame_idx - o.frame_idx) <= 3))
     AS theirs_matched
FROM r
"""

DETECTOR_FRAME_OVERLAP_SQL = frame_states_sql() + "," + _SPANS + """
, ours AS (SELECT st.recording_id, st.frame_idx FROM states st JOIN spans sp USING (recording_id, utterance_idx)
           WHERE st.active AND sp.end_frame IS NOT NULL),
  theirs AS (SELECT DISTINCT recording_id, detector, frame_idx FROM dframes),
  pairs AS (SELECT DISTINCT recording_id, detector FROM theirs),
  cnt AS (SELECT p.recording_id, p.detector,
                 (SELECT count(*) FROM ours o WHERE o.recording_id = p.recording_id) AS ours,
                 (SELECT count(*) FROM theirs t WHERE t.recording_id = p.recording_id
                    AND t.detector = p.detector) AS theirs,
                 (SELECT count(*) FROM theirs t JOIN ours o USING (recording_id, frame_idx)
                   WHERE t.recording_id = p.recording_id AND t.detector = p.detector) AS both_
          FROM pairs p)
SELECT recording_id, detector, ours, theirs, both_ AS both,
       CASE WHEN ours + theirs - both_ <> 0 THEN both_ / (ours + theirs - both_) END AS iou
FROM cnt
"""
