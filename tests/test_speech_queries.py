"""Speech detection jobs against their reference SQL, on regular and on odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of
from audio_tables import duck, table_dir
from speechframes.plans import speech, speech_sql

CASES = {
    "energy_speech_scores": (speech.energy_speech_scores, speech_sql.ENERGY_SPEECH_SCORES_SQL, 2),
    "speech_events": (speech.speech_events, speech_sql.SPEECH_EVENTS_SQL, 2),
    "utterance_frames": (speech.utterance_frames, speech_sql.UTTERANCE_FRAMES_SQL, 2),
    "speech_activity_per_recording": (speech.speech_activity_per_recording,
                                      speech_sql.SPEECH_ACTIVITY_PER_RECORDING_SQL, 1),
    "utterance_length_histogram": (speech.utterance_length_histogram, speech_sql.UTTERANCE_LENGTH_HISTOGRAM_SQL, 1),
    "longest_utterances_top10": (speech.longest_utterances_top10, speech_sql.LONGEST_UTTERANCES_TOP10_SQL, 1),
    "silent_recordings": (speech.silent_recordings, speech_sql.SILENT_RECORDINGS_SQL, 1),
    "inter_utterance_gaps": (speech.inter_utterance_gaps, speech_sql.INTER_UTTERANCE_GAPS_SQL, 2),
    "open_utterances_at_end": (speech.open_utterances_at_end, speech_sql.OPEN_UTTERANCES_AT_END_SQL, 1),
    "utterance_wallclock": (speech.utterance_wallclock, speech_sql.UTTERANCE_WALLCLOCK_SQL, 2),
    "speech_minutes_per_hour": (speech.speech_minutes_per_hour, speech_sql.SPEECH_MINUTES_PER_HOUR_SQL, 1),
    "min_silence_sweep": (speech.min_silence_sweep, speech_sql.MIN_SILENCE_SWEEP_SQL, 1),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, tables):
    fn, sql, key_len = CASES[name]
    folder = table_dir(tables)
    df = fn(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(rows_of(df), expected, key_len=key_len)
