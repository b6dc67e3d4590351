"""Column expressions over sample arrays.

Everything here is a built-in Spark expression, so it runs inside the JVM
next to the scan and never ships samples to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The detector's frame: 512 samples per channel at 16 kHz, 256 at any other rate.
DETECTOR_RATE = 16000
FRAME_AT_DETECTOR_RATE = 512
FRAME_OTHERWISE = 256

# Default energy scorer: RMS over the zero-padded frame, divided by this level.
DEFAULT_LEVEL = 0.05
# Endpointing thresholds: hot at or above ON, cold below OFF.
DEFAULT_ON = 0.5
DEFAULT_OFF = 0.35
# Minimum silence that closes an utterance: map variant 1000 ms, process variant 500 ms.
MAP_MIN_SILENCE_MS = 1000
PROCESS_MIN_SILENCE_MS = 500

# A float sample is clipped when its magnitude reaches full scale of 16-bit audio.
CLIP_LEVEL = 32767.0 / 32768.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frame_size(sample_rate="sample_rate") -> Column:
    """Samples per channel in one detector frame for this rate."""
    return F.when(_col(sample_rate) == DETECTOR_RATE, F.lit(FRAME_AT_DETECTOR_RATE)).otherwise(
        F.lit(FRAME_OTHERWISE))


def silence_frames(min_silence_ms: int, sample_rate="sample_rate") -> Column:
    """Frames of silence that close an utterance: ceil(ms * rate / (1000 * frame size)).

    1000 ms gives 32 at 16 and 8 kHz and 173 at 44.1 kHz; 500 ms gives 16.
    Integer arithmetic, so no rounding error decides a boundary.
    """
    num = F.lit(int(min_silence_ms)).cast("long") * _col(sample_rate).cast("long")
    den = F.lit(1000).cast("long") * frame_size(sample_rate).cast("long")
    return idiv(num + den - F.lit(1), den)


def idiv(a: Column, b: Column) -> Column:
    """Exact floor division of integers (SQL ``div`` for non-negative operands)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def sum_of_squares(samples="samples") -> Column:
    return F.aggregate(_col(samples), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def energy_score(samples="samples", channels="channels", sample_rate="sample_rate",
                 level: float = DEFAULT_LEVEL) -> Column:
    """min(1, RMS / level) over a frame zero-padded to the detector's size.

    Padding adds only zeros, so it changes the divisor and not the sum: the
    mean square is the sum of squares over frame size x channels.
    """
    n = frame_size(sample_rate) * _col(channels)
    rms = F.sqrt(sum_of_squares(samples) / n.cast("double"))
    return F.least(F.lit(1.0), rms / F.lit(float(level)))


def clipped_count(samples="samples") -> Column:
    """Number of values whose magnitude is at least 32767/32768."""
    return F.size(F.filter(_col(samples), lambda x: F.abs(x.cast("double")) >= F.lit(CLIP_LEVEL)))


def pad_to(samples: Column, n: Column) -> Column:
    """Right-pad a float array with float zeros up to n values; longer arrays are unchanged."""
    missing = n - F.size(samples)
    return F.when(missing > 0, F.concat(samples, F.array_repeat(F.lit(0.0).cast("float"), missing))) \
        .otherwise(samples)


def int_to_float(values: Column, sample_width: Column) -> Column:
    """Integer PCM values of a given byte width to float32 in [-1, 1).

    Width 1 holds unsigned bytes that were read as signed, so they are
    re-centred: (v mod 256 - 128) / 128. Widths 2 and 3 divide by 2^15 and 2^23.
    All results are exact in float32.
    """
    w = sample_width
    return F.transform(values, lambda v: F.when(
        w == 1, ((F.pmod(v, F.lit(256)) - 128).cast("double") / 128.0)
    ).when(
        w == 2, v.cast("double") / 32768.0
    ).when(
        w == 3, v.cast("double") / 8388608.0
    ).otherwise(
        v.cast("double") / F.pow(F.lit(2.0), w.cast("double") * 8 - 1)
    ).cast("float"))


def downmix(values: Column, channels: Column) -> Column:
    """Mean across channels per time step; a trailing incomplete group is dropped.

    ``values`` is read once per time step inside the lambda, so pass a column
    that is already computed (a projected column), not an expression over the
    whole array, or that expression runs once per sample.
    """
    steps = F.floor(F.size(values) / channels).cast("int")
    return F.when(steps <= 0, F.array().cast("array<float>")).when(
        channels == 1, F.transform(values, lambda x: x.cast("float"))).otherwise(
        F.transform(F.sequence(F.lit(0), steps - 1), lambda t: (
            F.aggregate(F.slice(values, t * channels + 1, channels), F.lit(0.0).cast("double"),
                        lambda acc, x: acc + x.cast("double")) / channels.cast("double")
        ).cast("float")))


def channel_values(values: Column, channels: Column, channel: Column) -> Column:
    """Values of one channel (0-based) from an interleaved array, whole groups only."""
    steps = F.floor(F.size(values) / channels).cast("int")
    return F.when(steps <= 0, F.slice(values, 1, 0)).otherwise(
        F.transform(F.sequence(F.lit(0), steps - 1), lambda t: F.element_at(values, t * channels + channel + 1)))


def event_kind(kind: Column) -> Column:
    """A detector event's kind without white space around it, in lower case."""
    return F.lower(F.regexp_replace(kind, r"^\s+|\s+$", ""))


def utc_hour(ts: Column) -> Column:
    """The start of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """A timestamp's UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
