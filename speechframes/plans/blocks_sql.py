"""Reference SQL (DuckDB dialect) for the block jobs of :mod:`speechframes.plans.blocks`.

These build each recording's whole waveform as one list, which is fine for
checking on small tables and is exactly what the Spark jobs avoid.
"""

from __future__ import annotations

_BLOCKS = "WITH b AS (SELECT DISTINCT ON (recording_id, block_idx) * FROM pcm_blocks)\n"

_SCALE = """(CASE sample_width WHEN 1 THEN (((v % 256) + 256) % 256 - 128) / 128.0
                  WHEN 2 THEN v / 32768.0 ELSE v / 8388608.0 END)::FLOAT"""

INT_TO_FLOAT_SAMPLES_SQL = _BLOCKS + f"""
SELECT recording_id, block_idx, sample_width, list_transform(samples, lambda v: {_SCALE}) AS samples FROM b
"""

SPLIT_CHANNELS_SQL = _BLOCKS + """
, e AS (SELECT recording_id, block_idx, channels AS c, samples, unnest(generate_series(0, channels - 1)) AS channel FROM b)
SELECT recording_id, block_idx, channel::INTEGER AS channel,
       list_transform(generate_series(0, len(samples) // c - 1), lambda j: samples[j * c + channel + 1]) AS samples
FROM e
"""

DOWNMIX_MONO_SQL = _BLOCKS + """
SELECT recording_id, block_idx,
       list_transform(generate_series(0, len(samples) // channels - 1),
                      lambda t: (list_sum(list_transform(samples[t * channels + 1 : t * channels + channels],
                                                         lambda x: x::DOUBLE)) / channels)::FLOAT) AS samples
FROM b
"""

_WAVE = _BLOCKS + """
, w AS (SELECT recording_id, any_value(channels) AS c, any_value(sample_rate) AS sr,
               flatten(list(samples ORDER BY block_idx)) AS v FROM b GROUP BY recording_id),
  x AS (SELECT *, CASE WHEN sr = 16000 THEN 512 ELSE 256 END AS fs, len(v) // c AS n FROM w)
"""

FRAME_BY_SAMPLES_SQL = _WAVE + """
, f AS (SELECT *, unnest(generate_series(0, (n + fs - 1) // fs - 1)) AS i FROM x WHERE n > 0)
SELECT recording_id, i AS frame_idx, (least(n, (i + 1) * fs) - i * fs)::INTEGER AS n_valid,
       v[i * fs * c + 1 : least(n, (i + 1) * fs) * c] AS samples
FROM f
"""

FRAME_BY_DURATION_SQL = _WAVE + """
, k AS (SELECT *, (n * 1000 // sr) // 100 AS chunks FROM x),
  f AS (SELECT *, unnest(generate_series(0, chunks - 1)) AS i FROM k WHERE chunks > 0),
  g AS (SELECT *, (i * 100 * sr) // 1000 AS lo, ((i + 1) * 100 * sr) // 1000 AS hi FROM f)
SELECT recording_id, i AS chunk_idx, (hi - lo)::INTEGER AS n_valid, v[lo * c + 1 : hi * c] AS samples
FROM g
"""

BLOCKS_TO_STANDARD_FRAMES_SQL = _BLOCKS + f"""
, m AS (SELECT recording_id, block_idx, sample_rate,
               list_transform(generate_series(0, len(samples) // channels - 1),
                 lambda t: (list_sum(list_transform(samples[t * channels + 1 : t * channels + channels],
                                                    lambda v: ({_SCALE})::DOUBLE)) / channels)::FLOAT) AS mono
        FROM b WHERE sample_rate IN (16000, 8000)),
  w AS (SELECT recording_id, any_value(sample_rate) AS sr, flatten(list(mono ORDER BY block_idx)) AS v
        FROM m GROUP BY recording_id),
  x AS (SELECT *, CASE WHEN sr = 16000 THEN 512 ELSE 256 END AS fs, len(v) AS n FROM w),
  f AS (SELECT *, unnest(generate_series(0, (n + fs - 1) // fs - 1)) AS i FROM x WHERE n > 0)
SELECT recording_id, i AS frame_idx, i * fs AS start_sample, sr AS sample_rate, 1 AS channels,
       (least(n, (i + 1) * fs) - i * fs)::INTEGER AS n_valid, (i + 1) * fs >= n AS is_last,
       v[i * fs + 1 : least(n, (i + 1) * fs)] AS samples
FROM f
"""
